"""Physical plans: no Python evaluation, no single-task windows over order data, pruned scans."""

from __future__ import annotations

import contextlib
import io
import re

from conftest import data_dir
from orderlife.operators.quality import order_rule_reasons
from orderlife.plans import jobs
from orderlife.sources.imports import read_export

FOLDER = "sf0.001"


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def _read_schemas(plan: str) -> dict[str, list[str]]:
    found: dict[str, list[str]] = {}
    pattern = r"Location: InMemoryFileIndex \[[^\]]*/(\w+)\.parquet\]\n(?:PushedFilters: [^\n]*\n)?ReadSchema: struct<([^\n]*)>"
    for table, schema in re.findall(pattern, plan):
        found.setdefault(table, []).append(schema)
    return found


def test_fact_runs_without_python_or_single_partition(spark):
    plan = _plan(jobs.lifecycle_fact(spark, data_dir(FOLDER)))
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    assert "SinglePartition" not in plan


def test_analyses_read_only_needed_columns(spark):
    plan = _plan(jobs.one_and_done_rate(spark, data_dir(FOLDER)))
    schemas = _read_schemas(plan)
    assert schemas["customers"] == ["customer_id:bigint"]
    for schema in schemas["shop_orders"]:
        assert "gross_revenue" not in schema and "payment_fee" not in schema
    assert all("category" not in s for s in schemas.get("products", []))


def test_status_filter_and_aggregates_stay_in_the_jvm(spark):
    for name in ("cohort_retention", "retention_by_region", "kpi_summary", "audit_raw_tables", "approx_monthly_active_customers"):
        plan = _plan(getattr(jobs, name)(spark, data_dir(FOLDER)))
        assert "EvalPython" not in plan, name


def test_customer_windows_run_on_day_rows_not_order_rows(spark):
    plan = _plan(jobs.lifecycle_fact(spark, data_dir(FOLDER)))
    nodes = re.findall(r"\(\d+\) Window\nInput \[\d+\]: \[([^\n]*)\]\nArguments: ([^\n]*)", plan)
    assert nodes
    for inputs, arguments in nodes:
        partition = re.search(r"\) AS [\w#]+\], \[([^\]]*)\]", arguments).group(1)
        keys = [k.split("#")[0] for k in partition.split(", ")]
        if keys == ["customer_id"]:
            # A window keyed by customer alone runs over one row per buying day, not per order.
            assert "order_id" not in inputs


def test_screening_orders_never_sorts_them(spark):
    raw = jobs.raw_tables(spark, data_dir(FOLDER))
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(order_rule_reasons(raw.customers.select("customer_id").distinct(), raw.orders))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "ShuffledHashJoin" in plan and "Sort" not in plan


def test_an_import_parses_each_text_once(spark):
    export = spark.range(1).selectExpr("string(id) AS customer_id", "string(date_add(DATE'2024-01-01', int(id))) AS signup_date")
    read = read_export(export.repartition(1), "customers")
    plan = _plan(read.where("size(_unreadable) = 0").select("_values.*"))
    assert plan.count("as date)") == 1
