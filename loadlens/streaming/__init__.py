"""Structured Streaming implementations of the collectors.

Each takes a stream from :func:`loadlens.sources.landed.stream_table`, writes to a store and returns the running query.
Progress is checkpointed in the store and writes are idempotent, so jobs restart without data loss or duplicates.
No job sets a watermark on poll or event time, so late-arriving telemetry is always processed.
"""
