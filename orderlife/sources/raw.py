"""Reading the raw shop tables under their declared schemas.

Parquet files are read as stored and conformed with ``try_cast``; CSV files are
read as text and conformed the same way, so a value that cannot be read as its
declared type becomes NULL instead of failing the load. Column selection and
filters applied later still reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlife.sources.schemas import DEFAULTED_COLUMNS, RAW_TABLES, TABLE_COLUMNS, spark_type


def table_path(data_dir: str, name: str, fmt: str = "parquet") -> str:
    """Location of a raw table inside an input folder: ``<data_dir>/<name>.<fmt>``."""
    return f"{data_dir.rstrip('/')}/{name}.{fmt}"


def apply_column_defaults(df: DataFrame, name: str) -> DataFrame:
    """Add each defaulted money column the input lacks, with 0 on every row.

    A column that is present is left as it is: an explicit NULL is not replaced.
    """
    present = set(df.columns)
    missing = [c for c in DEFAULTED_COLUMNS.get(name, ()) if c not in present]
    if not missing:
        return df
    types = dict(TABLE_COLUMNS[name])
    return df.withColumns({c: F.lit(0).cast(types[c]) for c in missing})


def conform(df: DataFrame, name: str) -> DataFrame:
    """Select the declared columns in declared order, each cast to its declared type.

    Defaulted columns missing from the input become 0; any other missing column
    becomes NULL. Values that do not fit their type become NULL.
    """
    df = apply_column_defaults(df, name)
    present = set(df.columns)
    cols = []
    for col, ddl in TABLE_COLUMNS[name]:
        dtype = spark_type(ddl)
        if col in present:
            cols.append(F.col(col).try_cast(dtype).alias(col))
        else:
            cols.append(F.lit(None).cast(dtype).alias(col))
    return df.select(cols)


def read_table(spark: SparkSession, path: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one raw table from ``path`` and conform it to its declared schema."""
    if fmt == "parquet":
        df = spark.read.parquet(path)
    elif fmt == "csv":
        df = spark.read.option("header", "true").option("inferSchema", "false").csv(path)
    else:
        raise ValueError(f"unsupported format {fmt!r}; use 'parquet' or 'csv'")
    return conform(df, name)


def read_raw(spark: SparkSession, data_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read raw table ``name`` from the input folder ``data_dir``."""
    return read_table(spark, table_path(data_dir, name, fmt), name, fmt)


class RawTables:
    """Lazy access to the seven raw tables of one input folder."""

    def __init__(self, spark: SparkSession, data_dir: str, fmt: str = "parquet"):
        self.spark = spark
        self.data_dir = data_dir
        self.fmt = fmt

    def __getitem__(self, name: str) -> DataFrame:
        return read_raw(self.spark, self.data_dir, name, self.fmt)

    @property
    def customers(self) -> DataFrame:
        return self["customers"]

    @property
    def products(self) -> DataFrame:
        return self["products"]

    @property
    def orders(self) -> DataFrame:
        return self["shop_orders"]

    @property
    def items(self) -> DataFrame:
        return self["order_items"]

    @property
    def refunds(self) -> DataFrame:
        return self["refunds"]

    @property
    def discounts(self) -> DataFrame:
        return self["discounts"]

    @property
    def tickets(self) -> DataFrame:
        return self["customer_support_tickets"]


def register_raw_views(spark: SparkSession, data_dir: str, prefix: str = "raw_", fmt: str = "parquet") -> list[str]:
    """Register each raw table of ``data_dir`` as a temporary view ``<prefix><name>`` for SQL users.

    The views are lazy reads under the declared schemas; returns the view names.
    """
    names = []
    for name in RAW_TABLES:
        read_raw(spark, data_dir, name, fmt).createOrReplaceTempView(f"{prefix}{name}")
        names.append(f"{prefix}{name}")
    return names
