"""Readers and writers for Parquet tables, CSV, SQL databases, cached extracts and job outputs."""
