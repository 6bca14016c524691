"""Customer signals for retail banking on Apache Spark.

Consumes change feeds and produces a point-in-time profile, detected patterns, model scores and a
next action for every transaction and app event, in batch or streaming mode.
"""

__version__ = "0.3.0"
