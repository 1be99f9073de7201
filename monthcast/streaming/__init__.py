"""Structured Streaming jobs over a feed that lands as Parquet files in a folder."""
