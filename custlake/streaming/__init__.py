"""Structured Streaming jobs over landed files and captured change events."""
