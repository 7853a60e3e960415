"""Inputs: Parquet tables, NDJSON snapshot folders and paginated REST collections."""
