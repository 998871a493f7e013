"""Structured Streaming jobs over arriving transaction drops."""
