"""I/O for raw feeds, Parquet tables with declared schemas, and shared scratch storage."""
