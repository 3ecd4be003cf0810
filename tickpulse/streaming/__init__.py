"""Structured Streaming jobs for trade ingestion and incremental updates to downstream tables."""
