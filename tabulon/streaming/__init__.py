"""Incremental versions of the jobs on Structured Streaming.

Every stream keeps its progress (and, for aggregations, its state) in a
checkpoint folder, so a restarted query neither loses nor double-counts rows.
Outputs written from ``foreachBatch`` are keyed by the micro-batch id and
overwritten when a batch is replayed after a stop, which makes them
exactly-once.
"""
