"""Sinks for Parquet data in the lake and for catalog tables."""
