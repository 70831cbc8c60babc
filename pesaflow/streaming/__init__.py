"""Structured Streaming jobs: continuous ingestion and the live dashboard."""
