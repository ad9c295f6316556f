"""Structured Streaming jobs that keep report tables current as extract files land."""
