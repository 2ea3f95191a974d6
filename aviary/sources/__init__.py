"""Readers and writers: raw exports, prepared tables and job outputs."""

from aviary.sources.tables import (
    bind_schema,
    read_documents,
    read_input,
    read_name_file,
    scan_csv,
    scan_delimited,
    scan_parquet,
)

__all__ = [
    "bind_schema", "read_documents", "read_input", "read_name_file", "scan_csv", "scan_delimited", "scan_parquet",
]
