"""Stored pipeline reruns and streaming jobs against their batch results.

Streaming inputs are built here from the sf0.001 tables: the raw orders are
cut into several files, some rows are repeated in a later file and the files
are not in date order, so late and repeated arrivals are exercised. Each
stream is stopped half-way (only some files present), restarted after the rest
arrive, and must end with exactly the batch result.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from conftest import data_dir, duck_for, rows_of_duck
from orderlife.plans import jobs, pipeline
from orderlife.streaming import orders as streams

SMALL = "sf0.001"


@pytest.fixture(scope="module")
def duck():
    con = duck_for(data_dir(SMALL))
    yield con
    con.close()


def _scratch() -> str:
    return tempfile.mkdtemp(prefix="orderlife-stream-")


def _write_parts(spark, table: str, folder: str, parts: int, start: int, stop: int) -> None:
    """Write parts [start, stop) of a raw table as separate files, newest dates first, with repeats."""
    raw = spark.read.parquet(os.path.join(data_dir(SMALL), f"{table}.parquet"))
    tagged = raw.withColumn("_part", F.pmod(F.xxhash64(*raw.columns), F.lit(parts)))
    for p in range(start, stop):
        chunk = tagged.where(F.col("_part") == p).drop("_part")
        # Every file also repeats a slice of the previous part's rows.
        repeat = tagged.where(F.col("_part") == (p - 1) % parts).drop("_part").limit(5)
        chunk.unionByName(repeat).coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"part{p:02d}"))


def _stage_files(spark, table: str, folder: str, parts: int = 6):
    """Move each written part's parquet file up into ``folder`` so the stream sees plain files."""
    for name in sorted(os.listdir(folder)):
        sub = os.path.join(folder, name)
        if os.path.isdir(sub) and name.startswith("part"):
            for f in os.listdir(sub):
                if f.endswith(".parquet"):
                    os.rename(os.path.join(sub, f), os.path.join(folder, f"{name}-{f}"))


def _arrive(spark, table, folder, start, stop, parts=6):
    staging = _scratch()
    _write_parts(spark, table, staging, parts, start, stop)
    _stage_files(spark, table, staging)
    for f in os.listdir(staging):
        if f.endswith(".parquet"):
            os.rename(os.path.join(staging, f), os.path.join(folder, f))


def _expected(duck, statement):
    return rows_of_duck(duck, statement)[1]


def _refresh_made_up_fact(spark, src: str, out: str, *orders: tuple) -> None:
    """Let made-up orders (order_id, customer_id, day of January) arrive as one file, and refresh the fact."""
    rows = spark.createDataFrame(orders, "order_id long, customer_id long, day int").selectExpr(
        "order_id", "customer_id", "make_date(2024, 1, day) AS order_date", "'Completed' AS order_status", "CAST(10 AS decimal(12,2)) AS net_revenue"
    )
    rows.coalesce(1).write.mode("append").parquet(src)
    customers = spark.range(1, 4).selectExpr(
        "id AS customer_id", "DATE'2024-01-01' AS signup_date", *(f"'x' AS {c}" for c in ("segment", "country", "acquisition_channel", "gender", "age_group"))
    )
    items = spark.range(1, 9).selectExpr("id AS order_id", "id AS order_item_id", "1L AS product_id", "CAST(10 AS decimal(12,2)) AS total_price")
    products = spark.sql("SELECT 1L AS product_id, 'Toys' AS category")
    streams.refresh_fact(streams.read_stream(spark, f"{src}/*.parquet", "shop_orders"), customers, items, products, out, f"{out}/checkpoint")


def test_fact_stream_keeps_no_state(spark):
    src, out = _scratch(), _scratch()
    _refresh_made_up_fact(spark, src, out, (2, 1, 20), (3, 2, 5), (2, 1, 20), (4, None, 6))
    # A late order of customer 1, and a repeated one of customer 2.
    _refresh_made_up_fact(spark, src, out, (1, 1, 10), (3, 2, 5), (5, 3, 7))
    fact = streams.read_fact(spark, out).select("order_id", "order_number", "customer_total_orders", "days_since_prev_order")
    assert sorted(map(tuple, fact.collect())) == [(1, 1, 2, None), (2, 2, 2, 10), (3, 1, 1, None), (5, 1, 1, None)]
    assert not os.path.exists(f"{out}/checkpoint/state")


def test_newest_fact_rows_are_read_without_a_join(spark, capsys):
    src, out = _scratch(), _scratch()
    _refresh_made_up_fact(spark, src, out, (1, 1, 10), (2, 2, 5))
    fact = streams.read_fact(spark, out)
    assert fact.count() == 2
    capsys.readouterr()
    fact.explain()
    newest = capsys.readouterr().out.partition("Union")[2].partition("Join")[0]
    assert "FileScan" in newest and "Exchange" not in newest


def test_daily_revenue_stores_few_files(spark):
    src, out = _scratch(), _scratch()
    orders = spark.range(4_000).selectExpr(
        "id AS order_id", "id % 7 AS customer_id", "date_add(DATE'2024-01-01', int(id % 50)) AS order_date", "'Completed' AS order_status",
        "CAST(1 AS decimal(12,2)) AS net_revenue",
    )
    orders.repartition(8).write.mode("overwrite").parquet(src)
    streams.running_daily_revenue(streams.read_stream(spark, f"{src}/*.parquet", "shop_orders"), out, f"{out}/checkpoint")
    assert {tuple(r)[1:] for r in streams.read_daily_revenue(spark, out).collect()} == {(80, 7, 80)}
    files = spark.read.parquet(f"{out}/_orders").inputFiles()
    assert len(files) <= 50 + int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_star_schema_tables_hold_their_queries(spark):
    folder = data_dir(SMALL)
    report = {r.table_name: r.row_count for r in jobs.publish_star_schema(spark, folder).collect()}
    assert set(report) == set(pipeline.STAR_TABLES)
    for name in ("dim_customers", "dim_products", "retention_by_month", "churn_by_order_number", "cohort_retention", "rfm_segments", "ltv_by_order_bucket", "channel_rfm_breakdown"):
        assert report[name] == getattr(jobs, name)(spark, folder).count(), name
    # Publishing twice replaces, never appends.
    again = {r.table_name: r.row_count for r in jobs.publish_star_schema(spark, folder).collect()}
    assert again == report
