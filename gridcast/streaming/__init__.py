"""Structured Streaming jobs over the results feed."""
