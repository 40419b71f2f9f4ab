"""Readers and writers for CSV directories, file archives, Parquet tables and the warehouse."""
