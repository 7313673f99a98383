"""Structured Streaming versions of planning and auditing.

Each stream keeps its progress in a checkpoint folder, so a restarted query
resumes where it stopped and never emits or counts a record twice: file sinks
commit exactly once per micro-batch, and keyed upserts from ``foreachBatch``
are idempotent when a micro-batch is replayed.
"""
