"""Readers and writers: parquet tables, semicolon CSV, ZIP archives and keyed merges."""
