"""Readers and writers: Parquet tables, the XML export, delimited files."""
