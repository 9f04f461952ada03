"""Structured Streaming jobs over capture files."""
