"""Readers and writers: Parquet input tables and UTF-8 CSV folders."""
