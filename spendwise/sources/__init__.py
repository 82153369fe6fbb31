"""Readers and writers: Parquet tables, CSV exports and model artifacts."""
