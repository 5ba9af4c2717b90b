"""Readers for Parquet tables, landing folders of CSV files and zip archives."""
