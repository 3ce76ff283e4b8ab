"""Structured Streaming ingest of landed quote documents."""
