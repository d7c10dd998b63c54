"""Readers with declared schemas: Parquet tables, CSV, JSON lines and streams."""

from sensorframe.sources.tables import SCHEMAS, read_table, stream_table, table_path

__all__ = ["SCHEMAS", "read_table", "stream_table", "table_path"]
