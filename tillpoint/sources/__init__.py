"""Readers and writers: Parquet tables, text logs, CSV and JSON files."""
