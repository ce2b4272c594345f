"""Readers and writers for Parquet tables, stored pages, CSV files and SQL databases."""
