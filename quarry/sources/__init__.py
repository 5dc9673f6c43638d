"""Readers and writers: Parquet tables, JSON Lines, header CSV, delimited text."""

from quarry.sources.files import (
    normalise_column_names,
    read_header_csv,
    read_headerless_delimited,
    read_json_lines,
)
from quarry.sources.sinks import write_table, write_tables
from quarry.sources.tables import read_table

__all__ = [
    "normalise_column_names",
    "read_header_csv",
    "read_headerless_delimited",
    "read_json_lines",
    "read_table",
    "write_table", "write_tables",
]
