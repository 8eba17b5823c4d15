"""Structured Streaming jobs: continuous ingestion and incrementally maintained tables."""
