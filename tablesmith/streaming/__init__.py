"""Structured Streaming jobs over delivered lines landing as files."""
