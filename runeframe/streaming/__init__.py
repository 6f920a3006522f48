"""Structured Streaming jobs over arriving client-log segments."""
