"""Structured Streaming jobs: landing ingest and state maintenance."""
