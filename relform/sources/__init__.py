"""Sources: delivered Parquet tables and raw CSV deliveries."""

from relform.sources.tables import read_table, table_path

__all__ = ["read_table", "table_path"]
