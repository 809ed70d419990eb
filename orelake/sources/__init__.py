"""Data sources and sinks: raw files, Parquet tables and the serving database."""
