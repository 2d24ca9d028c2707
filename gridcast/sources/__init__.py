"""Sources and sinks: stored tables, stored web pages, workbooks, writers."""

from gridcast.sources.tables import read_table, write_table

__all__ = ["read_table", "write_table"]
