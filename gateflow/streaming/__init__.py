"""Structured Streaming jobs: continuous ingest, fan-out, live counters, visits.

Every job reads a folder as a file stream with an explicit schema, keeps its
progress in a checkpoint folder, and writes through sinks that are either
exactly-once (file sinks) or idempotent per micro-batch (`foreachBatch`
writers that skip rows already stored, or overwrite the batch's own output),
so a job stopped at any point and restarted neither loses nor repeats rows.
"""
