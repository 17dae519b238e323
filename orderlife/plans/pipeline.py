"""The stored batch pipeline: raw files -> raw tables -> audit -> staging -> fact -> star schema.

Each step reads the stored output of the step before it and overwrites its
own tables. After a step's tables are complete a marker records it; a rerun
with the same input skips marked steps and recomputes from the first unmarked
one onward, so a run stopped at any point and started again ends with the
same tables as one clean run: nothing appended twice, nothing half written
left in place.
"""

from __future__ import annotations

import hashlib
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlife.operators import cleaning, dimensions, fact as fact_ops, quality, retention, rfm, value
from orderlife.sources.raw import read_raw
from orderlife.sources.schemas import RAW_TABLES, key_column
from orderlife.sources.store import Warehouse

# Bumped whenever a step's output changes, so markers left by older code are not trusted.
PIPELINE_VERSION = "3"

STAR_TABLES = (
    "dim_customers",
    "dim_products",
    "dim_date",
    "retention_by_month",
    "churn_by_order_number",
    "cohort_retention",
    "rfm_segments",
    "ltv_by_order_bucket",
    "channel_rfm_breakdown",
)


def _raw_name(name: str) -> str:
    return f"raw_{name}"


def ingest_raw_files(spark: SparkSession, data_dir: str, wh: Warehouse) -> DataFrame:
    """Store each raw input unchanged under its declared schema; report rows, distinct and NULL keys."""
    reports = []
    for name in RAW_TABLES:
        stored = wh.write(read_raw(spark, data_dir, name), _raw_name(name))
        key = F.col(key_column(name))
        reports.append(
            stored.agg(
                F.lit(name).alias("table_name"),
                F.count("*").alias("rows_read"),
                F.count_distinct(key).alias("distinct_keys"),
                F.count_if(key.isNull()).cast("bigint").alias("null_keys"),
            )
        )
    return reduce(DataFrame.unionByName, reports)


def _raw(wh: Warehouse) -> dict[str, DataFrame]:
    return {name: wh.read(_raw_name(name)) for name in RAW_TABLES}


def audit(wh: Warehouse) -> DataFrame:
    return wh.write(quality.audit_raw_tables(_raw(wh)), "audit_report")


def stage(wh: Warehouse) -> None:
    raw = _raw(wh)
    wh.write(cleaning.stage_customers(raw["customers"], raw["shop_orders"]), "stg_customers")
    wh.write(cleaning.stage_orders(raw["shop_orders"]), "stg_orders")
    wh.write(cleaning.stage_discounts(raw["discounts"]), "stg_discounts")
    wh.write(cleaning.stage_tickets(raw["customer_support_tickets"]), "stg_tickets")


def store_fact(wh: Warehouse, raw: Mapping[str, DataFrame]) -> DataFrame:
    """Store the fact built from raw tables; orders are stored once on the way, dealt by customer and day."""
    orders = wh.write_bucketed(fact_ops.orders_by_group(raw["shop_orders"]), "orders_by_customer", fact_ops.GROUP)
    fact = fact_ops.fact_of_stored_orders(orders, raw["customers"], raw["order_items"], raw["products"])
    return wh.write(fact, "fact_customer_orders")


def build_fact(wh: Warehouse) -> DataFrame:
    return store_fact(wh, _raw(wh))


STAR_SCHEMA = "star_schema"


def publish_star_schema(wh: Warehouse, fact: DataFrame | None = None, customers: DataFrame | None = None, products: DataFrame | None = None) -> DataFrame:
    """Publish three dimensions and six marts as one release; report each table's row count.

    By default they are made from the stored fact, staged customers and raw products. ``read_star_schema`` returns the last complete
    release at any time, also while the next one is being written or after a stop.
    """
    fact = wh.read("fact_customer_orders") if fact is None else fact
    customers = wh.read("stg_customers") if customers is None else customers
    built = {
        "dim_customers": dimensions.dim_customers(customers),
        "dim_products": dimensions.dim_products(wh.read(_raw_name("products")) if products is None else products),
        "dim_date": dimensions.dim_date_for(fact),
        "retention_by_month": retention.retention_by_month(fact),
        "churn_by_order_number": retention.churn_by_order_number(fact),
        "cohort_retention": retention.cohort_retention(fact),
        "rfm_segments": rfm.rfm_segments(fact),
        "ltv_by_order_bucket": value.ltv_by_order_bucket(fact),
    }
    release = wh.new_release(STAR_SCHEMA)
    counts = [(name, release.write(df, name).count()) for name, df in built.items()]
    breakdown = release.write(rfm.channel_rfm_breakdown(release.read("rfm_segments"), customers), "channel_rfm_breakdown")
    counts.append(("channel_rfm_breakdown", breakdown.count()))
    wh.publish(STAR_SCHEMA, release)
    return wh.spark.createDataFrame(counts, "table_name string, row_count bigint")


def read_star_schema(wh: Warehouse) -> dict[str, DataFrame]:
    """The nine tables of the last release."""
    release = wh.released(STAR_SCHEMA)
    return {name: release.read(name) for name in STAR_TABLES}


def input_key(spark: SparkSession, data_dir: str) -> str:
    """Changes when any raw file is added, removed or replaced: path, length and modification time count."""
    files = [f for name in RAW_TABLES for f in read_raw(spark, data_dir, name).inputFiles()]
    # Only the listing is read, not the files.
    listed = spark.read.format("binaryFile").load(files).select("path", "length", "modificationTime").collect()
    digest = hashlib.sha1("\n".join(sorted(map(str, listed))).encode()).hexdigest()[:16]
    return f"v{PIPELINE_VERSION}-{digest}"


def open_step(spark: SparkSession, data_dir: str, step: str) -> Warehouse:
    """The warehouse of ``data_dir``, to write tables of ``step`` outside a full refresh.

    The step's mark is cleared first: should the write stop midway, the next refresh builds the table anew.
    """
    wh = Warehouse.for_input(spark, data_dir)
    wh.clear_mark(step)
    return wh


def lifecycle_full_refresh(spark: SparkSession, data_dir: str, wh: Warehouse, run_key: str | None = None) -> DataFrame:
    """Run ingest, audit, staging, fact and star schema in order; resume after a stop; return the stored fact.

    ``run_key`` identifies the input; a different key recomputes every step. By
    default it is the pipeline version plus a digest of the input files' paths, lengths and times.
    """
    key = run_key or input_key(spark, data_dir)
    steps = [
        ("ingest", lambda: ingest_raw_files(spark, data_dir, wh).collect()),
        ("audit", lambda: audit(wh)),
        ("stage", lambda: stage(wh)),
        ("fact", lambda: build_fact(wh)),
        ("publish", lambda: publish_star_schema(wh).collect()),
    ]
    rerun = False
    for step, run in steps:
        if rerun or not wh.is_done(step, key):
            rerun = True
            wh.clear_mark(step)
            run()
            wh.mark_done(step, key)
    return wh.read("fact_customer_orders").select(fact_ops.FACT_COLUMNS)
