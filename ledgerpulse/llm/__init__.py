"""Operators that prepare a text corpus for training language models.

They take a DataFrame of documents with an integer ``doc_id`` and a ``text``, and share these rules:

* Null texts are treated as empty, and texts are never truncated.
* ``doc_id`` may be null or non-unique. Rows with the same id and text are *copies* of one document.
* Extra columns may have any names. Functions that return documents pass them through; functions
  that add a column replace any existing column of the same name.
* Empty input produces an empty result with the usual schema.

Intermediate tables are written to ``spark.checkpoint.dir``, so results survive executor loss.
Nothing else in the library imports this package.
"""
