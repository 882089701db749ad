"""Continuous ingest of card transactions with Structured Streaming."""
