"""Readers for Parquet tables, ``::``-delimited text files and zip archives."""
