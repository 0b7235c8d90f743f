"""Structured Streaming jobs: micro-batch decisions, topic processing and post ingestion."""
