"""Readers and writers: stored Parquet tables and CSV deliveries."""
