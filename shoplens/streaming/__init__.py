"""Streaming ingest and live reports over files landing in folders."""
