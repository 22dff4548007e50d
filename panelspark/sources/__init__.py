"""Readers and writers: Parquet tables, comma and semicolon CSV exports."""
