"""Structured Streaming forms of the ingest and current-state jobs."""
