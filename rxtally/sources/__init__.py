"""Readers and writers for Parquet datasets, CSV files, catalog tables and versioned tables."""
