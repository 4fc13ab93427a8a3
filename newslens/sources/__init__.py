"""Readers and writers for landed feeds, topics, Parquet tables and databases."""
