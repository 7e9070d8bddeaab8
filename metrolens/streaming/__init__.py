"""Structured Streaming jobs over landed arrival-feed responses."""
