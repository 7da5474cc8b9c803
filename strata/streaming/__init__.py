"""Structured Streaming jobs: incremental file ingestion and silver upkeep."""
