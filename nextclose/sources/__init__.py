"""Readers for input tables and writers for output files and stored tables."""
