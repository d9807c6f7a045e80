"""Table sources: declared schemas, batch and streaming readers."""

from cairn.sources.tables import CATEGORICAL_ACCESS_COLUMNS, SCHEMAS, load, stream, stream_table, table_path

__all__ = ["CATEGORICAL_ACCESS_COLUMNS", "SCHEMAS", "load", "stream", "stream_table", "table_path"]
