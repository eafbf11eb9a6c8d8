"""Structured Streaming jobs that incrementally update materialized views as records arrive."""
