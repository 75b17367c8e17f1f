"""Readers of the feed tables and the CSV drop ingest."""
