"""Event sources and storage: the API, raw files and Parquet tables."""
