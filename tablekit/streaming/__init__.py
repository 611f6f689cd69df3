"""Structured Streaming jobs over order-line export files as they arrive."""
