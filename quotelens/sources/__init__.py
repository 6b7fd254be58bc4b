"""Readers and writers: Parquet tables, stored pages, service replies."""
