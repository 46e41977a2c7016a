"""Structured Streaming jobs that incrementally update study tables as records arrive."""
