"""Structured Streaming jobs over trips arriving as files."""
