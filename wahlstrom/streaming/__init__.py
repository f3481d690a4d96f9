"""Structured Streaming jobs: exactly-once ingestion of landed files and stream deduplication."""
