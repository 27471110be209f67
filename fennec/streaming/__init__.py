"""Structured Streaming jobs: spend ingestion, running totals and continuous scoring."""
