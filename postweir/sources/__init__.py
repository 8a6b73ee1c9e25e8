"""Readers and writers: input tables, capture logs, CSV staging and the Parquet store."""
