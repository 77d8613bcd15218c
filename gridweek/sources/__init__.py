"""Readers and writers: Parquet tables, CSV exports, JDBC targets."""

from gridweek.sources.tables import read_table, table_path

__all__ = ["read_table", "table_path"]
