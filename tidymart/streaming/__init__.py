"""Structured Streaming versions of the cleaning, audit and ingest jobs.

Each ``start_*`` function takes streaming DataFrames from any source and a directory for its output and
checkpoints. Late data is always accepted, so no watermarks are used. See :func:`.runtime.start` for
``interval`` and ``state_partitions``. Each ``stream_*`` function backfills the corresponding job from a stored
table and returns the result.
"""
