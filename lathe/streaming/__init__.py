"""Structured Streaming jobs: capture ingest, sampling, traffic windows and monitors.

Streams read files with a fixed schema, keep only bounded state (watermarked
de-duplication, per-window counts) and write through exactly-once file sinks
or idempotent complete-mode tables, so a restart from the checkpoint gives
the same result.
"""
