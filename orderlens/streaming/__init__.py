"""Structured Streaming jobs over order rows that arrive as files."""
