"""Readers for source feeds, staging tables and the dimension."""

from tierflow.sources.tables import (
    Namespace,
    delete_table_name,
    read_deletes,
    read_source,
    read_table,
    stream_table,
)

__all__ = ["Namespace", "delete_table_name", "read_deletes", "read_source", "read_table", "stream_table"]
