"""Structured Streaming jobs: bronze ingestion, streaming dedupe and streaming scoring."""
