"""Structured Streaming jobs.

Each job takes a streaming DataFrame and its target tables and returns a writer; the caller sets the
trigger and checkpoint location. No job uses a watermark, because late readings must never be dropped.
Spark may replay the last micro-batch after a failure, so every write is idempotent.
"""
