"""Streaming ingest and the star kept current from streams."""
