"""Readers and writers for delivery files, Parquet folders, catalog tables and snapshots."""
