"""Structured Streaming ingest of link-line files as they arrive."""
