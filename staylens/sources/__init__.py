"""Readers and writers: landed Parquet tables, CSV dumps, text files, JDBC
databases, generic connectors and message feeds."""

from staylens.sources.tables import TABLE_NAMES, Tables, read_table, table_path

__all__ = ["TABLE_NAMES", "Tables", "read_table", "table_path"]
