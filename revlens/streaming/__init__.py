"""Structured Streaming jobs over the usage event stream."""
