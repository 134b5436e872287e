"""Data sources and sinks: files, topics and Parquet tables."""
