"""Data sources and sinks: Parquet tables, databases, files and the weather API."""
