"""Structured Streaming jobs for data that arrives as files."""
