"""Readers and writers for CSV deliveries, Parquet datasets, stored tables and databases."""
