"""Structured Streaming jobs.

Each ``start_...`` function starts a job on streaming sources and returns the running query. Each
``stream_...`` function runs that job over all available landing data and returns the stored result.

A duplicate sale may arrive months late, so no job uses a watermark, which would drop it. Unbounded
state is kept in tables instead of the state store. These tables track the batches they have
committed, so retrying a batch after a failure is idempotent.
"""
