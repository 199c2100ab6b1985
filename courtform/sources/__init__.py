"""Data I/O: explicit schemas, season-partitioned Parquet and indexed CSV."""
