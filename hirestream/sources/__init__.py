"""Readers and extractors: stored tables and captured responses to rows."""
