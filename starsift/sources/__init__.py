"""Readers and writers: Parquet tables, CSV datasets, JSON dumps, the warehouse and JDBC databases."""
