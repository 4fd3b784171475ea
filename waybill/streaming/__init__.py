"""Structured Streaming jobs over the scanner and order feeds.

Every job reads its feed with ``readStream``, keeps per-key state in Spark's
state store (``dropDuplicates``, streaming aggregations) and publishes
results with ``foreachBatch`` into versioned keyed tables, so a restart from
the checkpoint replays a batch idempotently and readers always see a
complete version.
"""
