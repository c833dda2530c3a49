"""Structured Streaming jobs over delivered readings."""
