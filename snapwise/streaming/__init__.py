"""Structured Streaming jobs over the raw tables and delivered files."""
