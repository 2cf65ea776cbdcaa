"""Structured Streaming jobs over the submission and request feeds."""
