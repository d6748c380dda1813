"""Structured Streaming jobs that ingest payloads and incrementally maintain derived tables."""
