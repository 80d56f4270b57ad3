"""Declared schemas, readers and sinks for the retail tables."""

from shopcast.sources.readers import read_csv, read_table, read_tables
from shopcast.sources.schemas import RAW_INPUTS, RETAIL_TABLES, SCHEMAS
from shopcast.sources.sinks import store_table, write_csv, write_parquet

__all__ = [
    "RAW_INPUTS", "RETAIL_TABLES", "SCHEMAS", "read_csv", "read_table", "read_tables",
    "store_table", "write_csv", "write_parquet",
]
