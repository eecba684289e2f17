"""Structured Streaming ingest of dump lines and running counts."""
