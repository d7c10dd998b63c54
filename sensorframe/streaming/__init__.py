"""Structured Streaming jobs: alerting, ingestion and scoring.

Every job reads with a declared schema, keeps its progress in a checkpoint
below ``spark.checkpoint.dir`` and writes each micro-batch idempotently, so
a stop and restart neither loses nor repeats rows.
"""
