"""Readers and writers: declared schemas for every table, Parquet and CSV I/O,
SQL over registered views, append-only versioned tables, and tables in buckets
of which an update rewrites only some."""

from reelflow.sources.tables import SCHEMAS, read_table, read_tables, write_table

__all__ = ["SCHEMAS", "read_table", "read_tables", "write_table"]
