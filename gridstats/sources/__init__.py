"""Readers and writers with declared schemas."""

from gridstats.sources.tables import InputNotFoundError, read_path, read_table, table_path
from gridstats.sources.files import read_readings, write_table

__all__ = ["InputNotFoundError", "read_path", "read_readings", "read_table", "table_path", "write_table"]
