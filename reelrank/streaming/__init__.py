"""Structured Streaming jobs that incrementally update tables as clicks arrive."""
