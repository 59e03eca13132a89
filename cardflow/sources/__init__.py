"""Readers: Parquet tables, JSON-lines folders, message topics, a synthetic feed."""
