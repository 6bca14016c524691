"""The point-in-time customer profile.

A profile is a set of *features*, each a few running aggregates over the customer's history. A job
selects the features it needs; only their feeds are read, and they share a single shuffle.

* ``build``: the feature abstraction and how features are combined into one row per event
* ``weeks``, ``baseline``, ``money``, ``app``, ``master``: feature definitions
* ``snapshot``: the features and columns of the standard flat profile
* ``state``: resuming from saved state, for streaming and incremental runs
"""
