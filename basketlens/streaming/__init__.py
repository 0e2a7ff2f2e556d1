"""Structured Streaming jobs: ingest the raw feed and keep rankings, buyer counts and tables current.

Every job reads a file-source stream, keeps its progress in a checkpoint folder
(restarts resume exactly), and either keeps exact counts in Spark's state store
or merges each micro-batch into a stored table through ``foreachBatch`` with
batch-id-keyed, idempotent writes.
"""
