"""Readers and writers: dump text files, review CSV, Parquet tables, CSV reports."""
