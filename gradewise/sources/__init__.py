"""Readers and writers: Parquet tables, CSV folders, JSON Lines outputs, exported CSV lines."""
