"""Structured Streaming jobs: the posting stream, its counters and the serving load."""
