"""Readers and writers for the CSV export, Parquet datasets and stored tables."""
