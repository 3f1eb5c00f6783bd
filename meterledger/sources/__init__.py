"""Data sources and sinks: files, the readings service, and Parquet and SQL tables."""
