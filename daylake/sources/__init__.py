"""Data sources: Parquet tables, partitioned feeds and folders of Parquet or text files."""
