"""Raw inputs (declared schemas, tolerant reads) and stored tables."""

from orderlife.sources.raw import (
    RawTables,
    apply_column_defaults,
    conform,
    read_raw,
    read_table,
    register_raw_views,
    table_path,
)
from orderlife.sources.schemas import RAW_TABLES, RULES, TABLE_COLUMNS, column_names, key_column, schema_of
from orderlife.sources.store import Warehouse, ensure_checkpoint_dir, shared_root

__all__ = [
    "RAW_TABLES",
    "RULES",
    "TABLE_COLUMNS",
    "RawTables",
    "Warehouse",
    "apply_column_defaults",
    "column_names",
    "conform",
    "ensure_checkpoint_dir",
    "key_column",
    "read_raw",
    "read_table",
    "register_raw_views",
    "schema_of",
    "shared_root",
    "table_path",
]
