"""Structured Streaming jobs over delivered batches and export files."""
