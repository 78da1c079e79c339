"""Structured Streaming jobs and their exactly-once table state."""
