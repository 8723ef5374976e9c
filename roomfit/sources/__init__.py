"""Readers and writers: Parquet tables, delimited files, feeds and JDBC."""
