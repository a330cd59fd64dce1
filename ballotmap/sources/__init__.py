"""Readers and writers: parquet tables, typed CSV in named encodings, keyed JSON and map files."""
