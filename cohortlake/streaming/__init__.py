"""Structured Streaming jobs over landed files arriving in a folder."""
