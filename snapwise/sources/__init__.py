"""Sources and sinks: raw snapshot tables, delivered CSV files, table writers."""

from snapwise.sources.raw import RAW_MEASURE_TABLES, RAW_SNAPSHOT_TABLES, RawTables
from snapwise.sources.sinks import read_table, write_table

__all__ = [
    "RAW_MEASURE_TABLES",
    "RAW_SNAPSHOT_TABLES",
    "RawTables",
    "read_table",
    "write_table",
]
