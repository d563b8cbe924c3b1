"""Readers and writers for CSV deliveries, Parquet tables, databases and scratch storage."""
