"""Data sources and sinks: input datasets, topics, Parquet tables and databases."""
