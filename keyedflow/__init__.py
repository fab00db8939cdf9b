"""keyedflow: keyed event-stream operators on Spark.

Every operator is a plain ``DataFrame -> DataFrame`` function built from
Spark SQL expressions, so the same call works on a table and on a
Structured Streaming source, and Catalyst plans, prunes and pushes down
through it.  Jobs in :mod:`keyedflow.plans` compose the operators over the
record tables of a mobile news feed (bus messages, user actions, feed
exposures, consumer commits and job configurations).
"""

__version__ = "0.1.0"
