"""Structured Streaming jobs over landing tables that grow as feed files land."""
