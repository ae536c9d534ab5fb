"""Structured Streaming jobs: resumable page ingestion and quote refresh."""
