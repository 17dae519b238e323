"""Importing text exports of the raw tables without losing a row.

An export holds every value as text. A row whose values can all be read becomes a row of a typed table. Any other row is kept whole, as
the text it was, and each value that could not be read is listed with the type that was expected. A formatting error in
an export therefore shows up as a count and a reason, not as missing data.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlife.operators.cleaning import parse_flag
from orderlife.sources.schemas import TABLE_COLUMNS, key_column, spark_type
from orderlife.sources.store import Warehouse

FLAGS = {"customer_support_tickets": ("resolved",)}
"""Text columns that hold a yes or no."""


def _read(name: str, column: str, declared: str) -> tuple[str, Column]:
    """The expected type of a column's values, and the value read from its text; null if it cannot be read."""
    text = F.col(column)
    if column in FLAGS.get(name, ()):
        return "boolean", parse_flag(text)
    if declared.startswith("decimal"):
        return "decimal", text.try_cast("decimal(38,12)")
    return {"string": "text", "date": "date"}.get(declared, "integer"), text.try_cast(spark_type(declared))


def read_export(export: DataFrame, name: str) -> DataFrame:
    """``export`` of table ``name`` with two more columns: ``_values``, its typed row, and ``_unreadable``, the values without one.

    Null is always readable, and so is a column that the export lacks: it is null.
    """
    found = export.select(*[(F.col(c) if c in export.columns else F.lit(None)).cast("string").alias(c) for c, _ in TABLE_COLUMNS[name]])
    expected, read = {}, []
    for column, declared in TABLE_COLUMNS[name]:
        expected[column], value = _read(name, column, declared)
        if expected[column] != "text":
            read.append(value.alias(f"_{column}"))
    # Made as a generated row, each text is parsed once. Spark would copy plain columns into every filter and value that uses them.
    parsed = found.select("*", F.inline(F.array(F.struct(*read))))
    values, unreadable = [], []
    for column, declared in TABLE_COLUMNS[name]:
        value = F.col(column if expected[column] == "text" else f"_{column}")
        if expected[column] == "decimal":
            # A cast would round away places that the column does not keep.
            kept = value.try_cast(spark_type(declared))
            value = F.when(kept == value, kept)
        values.append(value.alias(column))
        if expected[column] != "text":
            problem = F.struct(F.lit(column).alias("column_name"), F.col(column).alias("raw_value"), F.lit(expected[column]).alias("expected_type"))
            unreadable.append(F.when(F.col(column).isNotNull() & value.isNull(), problem))
    return parsed.select(*found.columns, F.struct(*values).alias("_values"), F.array_compact(F.array(*unreadable)).alias("_unreadable"))


def import_exports(exports: dict[str, DataFrame], wh: Warehouse) -> DataFrame:
    """Import the export of each table, all of them replaced by a rerun; return the unreadable values of all tables.

    Stores ``imported_<table>`` with typed rows, ``rejected_<table>`` with whole rows as text, and ``unreadable_values`` with one row per
    value. Imported and rejected rows together are the rows of the export, repeated ones included.
    """
    listed = []
    for name, export in exports.items():
        read = read_export(export, name)
        wh.write(read.where(F.size("_unreadable") == 0).select("_values.*"), f"imported_{name}")
        rejected = wh.write(read.where(F.size("_unreadable") > 0).drop("_values"), f"rejected_{name}")
        key = F.col(key_column(name)).try_cast("bigint").alias("row_id")
        listed.append(rejected.select(F.lit(name).alias("table_name"), key, F.inline("_unreadable")))
    return wh.write(reduce(DataFrame.unionAll, listed), "unreadable_values")
