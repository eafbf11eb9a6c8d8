"""Batch jobs: each reads a data directory, composes operators and returns a DataFrame."""
