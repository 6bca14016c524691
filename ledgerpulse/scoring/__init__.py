"""Per-event model scoring with a user-supplied scorer.

* ``events``: the twelve model inputs and the fallback for rows that fail scoring
* ``scorers``: scorers backed by SQL, a Python function or an HTTP service
* ``calls``, ``service``: executor-side code
* ``stand_in``: a stub scorer for dry runs
"""
