"""Structured Streaming jobs over arriving new posts."""
