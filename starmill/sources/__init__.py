"""Data sources and sinks: explicit schemas, Parquet extracts, landed CSV files and stored tables."""
