"""Reading the sources and writing built tables."""

from ledgerflow.sources.catalog import publish_table
from ledgerflow.sources.tables import (
    current_version,
    SourceSet,
    load_extract,
    load_sources,
    publish_view,
    read_raw,
    read_source,
    read_current,
    read_sources,
    read_table,
    replace_source,
    write_table,
    write_version,
)

__all__ = [
    "current_version",
    "SourceSet",
    "load_extract",
    "load_sources",
    "publish_table",
    "publish_view",
    "read_raw",
    "read_source",
    "read_current",
    "read_sources",
    "read_table",
    "replace_source",
    "write_table",
    "write_version",
]
