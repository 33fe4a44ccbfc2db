"""Readers and writers for the weather API, Parquet tables, CSV exports and the daily archive."""
