"""Structured Streaming queries: ingestion, live pricing and topic monitors."""
