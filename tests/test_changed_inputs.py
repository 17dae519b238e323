"""Stored tables and streams over inputs that change: replaced files, folders of parts, files that arrive later."""

from __future__ import annotations

import os
import shutil
import tempfile
from datetime import date

import pytest

from conftest import data_dir
from orderlife.plans import jobs
from orderlife.sources.schemas import RAW_TABLES
from orderlife.sources.store import Warehouse
from pyspark.sql import functions as F


@pytest.fixture
def folder():
    """A copy of the smallest input that a test may change."""
    copy = tempfile.mkdtemp(prefix="orderlife-input-")
    for name in RAW_TABLES:
        shutil.copyfile(f"{data_dir('sf0.001')}/{name}.parquet", f"{copy}/{name}.parquet")
    return copy


def _replace_orders(spark, folder, orders):
    """Put ``orders`` as one file in the place of the raw order file."""
    made = tempfile.mkdtemp(prefix="orderlife-made-")
    orders.coalesce(1).write.mode("overwrite").parquet(made)
    part = next(f for f in os.listdir(made) if f.endswith(".parquet"))
    os.replace(f"{made}/{part}", f"{folder}/shop_orders.parquet")


def test_late_order_recomputes_only_its_customer(spark, folder):
    jobs.streaming_fact_refresh(spark, folder)
    fact = jobs.lifecycle_fact(spark, folder)
    customer = fact.where("customer_total_orders > 1").agg(F.min("customer_id")).first()[0]
    late = spark.read.parquet(f"{folder}/shop_orders.parquet").where(F.col("customer_id") == customer).limit(1)
    late = late.withColumns({"order_id": F.lit(10**9), "order_date": F.lit("2022-12-31").cast("date"), "order_status": F.lit("Completed")})
    late.write.parquet(f"{folder}/shop_orders_late.parquet")
    after = jobs.streaming_fact_refresh(spark, folder)
    versions = spark.read.parquet(f"{Warehouse.for_input(spark, folder).path('streams/fact_refresh/out')}/fact")
    assert {r[0] for r in versions.where("batch = 1").select("customer_id").distinct().collect()} == {customer}
    assert after.where("order_id = 1000000000").first().order_number == 1
    assert after.count() == fact.count() + 1


def test_lifecycle_answers_equal_the_single_queries(spark):
    folder = data_dir("sf0.001")
    rows = {(r.analysis, r.row_key, r.measure): r.value for r in jobs.lifecycle_answers(spark, folder).collect()}
    assert {a for a, _, _ in rows} == set(jobs.LIFECYCLE_ANSWERS)
    for name, (_, key) in jobs.LIFECYCLE_ANSWERS.items():
        want = {}
        for row in getattr(jobs, name)(spark, folder).collect():
            label = None if key is None or row[key] is None else str(row[key])
            want |= {(name, label, c): v for c, v in row.asDict().items() if c != key}
        assert {k: v for k, v in rows.items() if k[0] == name} == want
    some = jobs.lifecycle_answers(spark, folder, ["one_and_done_rate"]).collect()
    assert [r.measure for r in some] == ["customer_pct"]


def test_type_bounds(spark):
    from orderlife.operators.quality import audit_type_bounds

    made = spark.createDataFrame([("x" * 21, "ok"), ("12345", None), (None, None)], "gender string, age_group string").selectExpr(
        "*", "'a' AS segment", "'b' AS country", "cast(NULL AS string) AS acquisition_channel"
    )
    found = {r.column_name: (r.values_checked, r.widest, r.violations) for r in audit_type_bounds(made, "customers").collect()}
    assert found == {"gender": (2, 21, 1), "age_group": (1, 2, 0), "segment": (3, 1, 0), "country": (3, 1, 0), "acquisition_channel": (0, None, 0)}
    rates = spark.sql("SELECT 'a' discount_type, 'b' campaign_name, explode(array(0.5, -9.99996, 12.0)) discount_rate")
    assert audit_type_bounds(rates, "discounts").collect()[2][3:] == (3, 2, 2)
    assert jobs.audit_type_bounds(spark, data_dir("sf0.001")).count() == 25


def test_date_dimension_and_signed_ratio(spark):
    from orderlife.functions.expressions import ratio

    days = jobs.dim_date(spark, data_dir("sf0.001")).collect()
    assert [d.date.toordinal() for d in days] == list(range(days[0].date.toordinal(), days[-1].date.toordinal() + 1))
    sunday = next(d for d in days if d.date == date(2024, 3, 10))
    assert (sunday.day_of_week, sunday.month_name, sunday.year_month, sunday.quarter) == (0, "March    ", "2024-03", 1)
    values = spark.sql("SELECT explode(array(-3.00, 3.00)) AS d").withColumn("d", F.col("d").cast("decimal(10,2)"))
    one = F.lit(1).cast("decimal(10,2)")
    assert [float(r[0]) for r in values.select(ratio(one, F.col("d"))).collect()] == [-0.33, 0.33]
