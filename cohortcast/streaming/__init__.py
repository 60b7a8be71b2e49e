"""Structured Streaming jobs over the event log.

Each job reads the event stream, and in every micro-batch merges the batch into
keyed tables with plain DataFrame operations (``foreachBatch``).  The tables
are the state: a replayed micro-batch after a restart adds nothing twice, and
Spark's checkpoint records which input has been processed.
"""
