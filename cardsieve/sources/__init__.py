"""Data sources and sinks: Parquet tables, CSV files, the message topic and relational databases."""
