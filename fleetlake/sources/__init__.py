"""Readers and writers: Parquet tables, JSON-lines dumps, JDBC and streams."""
