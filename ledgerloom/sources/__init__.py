"""Table sources: declared schemas, Parquet and JDBC readers, output sinks."""

from ledgerloom.sources.tables import SCHEMAS, Tables, read_jdbc, read_table, table_path

__all__ = ["SCHEMAS", "Tables", "read_jdbc", "read_table", "table_path"]
