"""Scans and sinks: Parquet, CSV text, paged JSON, JDBC and upsert targets."""
