"""Schemas, readers, ingestion and sinks."""

from carbonledger.sources.readers import (
    RawTables,
    SchemaMismatchError,
    load_region_lookup,
    read_export,
    read_raw,
    read_table,
    rename_columns,
    table_path,
)
from carbonledger.sources.sinks import (
    Scratch,
    Warehouse,
    materialize,
    passing_tables,
    publish_view,
    scratch_root,
    scratch_space,
    warehouse_root,
)

__all__ = [
    "RawTables",
    "SchemaMismatchError",
    "load_region_lookup",
    "read_export",
    "read_raw",
    "read_table",
    "rename_columns",
    "table_path",
    "Scratch",
    "Warehouse",
    "scratch_space",
    "materialize",
    "passing_tables",
    "publish_view",
    "scratch_root",
    "warehouse_root",
]
