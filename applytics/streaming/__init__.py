"""Structured Streaming jobs over files that land in a folder."""
