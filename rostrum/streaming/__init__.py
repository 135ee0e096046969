"""Structured Streaming jobs that update stored results as records arrive."""
