"""Readers and writers for Parquet tables, delimited files, file deliveries and job results."""
