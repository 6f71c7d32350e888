"""Structured Streaming jobs over landed payloads: incremental ingest and rolling results."""
