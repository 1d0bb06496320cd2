"""Sources and sinks: lending tables, CSV customer files, monitoring JSON, curated outputs."""

from riskspark.sources.tables import Lending, read_table, table_path

__all__ = ["Lending", "read_table", "table_path"]
