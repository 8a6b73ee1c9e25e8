"""Structured Streaming jobs.

Each module provides functions that take streaming DataFrames and return a writer that can be
started with any trigger, plus named jobs that replay the input tables through those writers.

Captures can arrive days late and must still be processed, so no stream uses a watermark. Per-key
state is kept in the state store, which ``postweir.session.STREAM_SETTINGS`` configures to use disk.
"""
