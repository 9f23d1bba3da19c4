"""Readers and writers for Parquet tables, CSV exports and versioned tables."""
