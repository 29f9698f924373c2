"""Structured Streaming jobs that keep rollups current as payment lines arrive."""
