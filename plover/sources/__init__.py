"""Readers: declared-schema Parquet tables and raw delimited text files."""
