"""Structured Streaming jobs: file ingestion and model scoring."""
