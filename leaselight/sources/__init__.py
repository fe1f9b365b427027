"""Schemas and validating readers for the input tables."""

from leaselight.sources.tables import (
    InputError,
    Source,
    catalog_source,
    read_table,
    read_tables,
    require_unique,
    stream_table,
)

__all__ = [
    "InputError",
    "Source",
    "catalog_source",
    "read_table",
    "read_tables",
    "require_unique",
    "stream_table",
]
