"""Approximate queries stay within their error bounds; derived reports agree with their inputs."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from orderlife.operators import cleaning, fact as fact_ops
from orderlife.plans import jobs

FOLDER = "sf0.01"


@pytest.fixture(scope="module")
def fact(spark):
    return jobs.build_fact_customer_orders(spark, data_dir(FOLDER))


def test_approx_channel_counts_within_two_percent(spark, fact):
    approx = {r.acquisition_channel: r for r in jobs.approx_one_and_done_by_channel(spark, data_dir(FOLDER)).collect()}
    exact = (
        fact_ops.customer_rows(fact)
        .groupBy("acquisition_channel")
        .agg(F.count("*").alias("n"), F.count_if(F.col("customer_total_orders") == 1).alias("one"))
        .collect()
    )
    assert set(approx) == {r.acquisition_channel for r in exact}
    for r in exact:
        got = approx[r.acquisition_channel]
        assert abs(got.customers - r.n) <= 0.02 * r.n
        assert abs(got.one_and_done_customers - r.one) <= max(0.02 * r.one, 0.0)


def test_approx_monthly_active_within_two_percent(spark):
    raw = jobs.raw_tables(spark, data_dir(FOLDER)).orders
    staged = cleaning.stage_orders(raw).where(
        (F.col("order_status") == "Completed") & F.col("order_date").isNotNull() & F.col("customer_id").isNotNull()
    )
    exact = {
        r.m: r.n
        for r in staged.groupBy(F.date_format("order_date", "yyyy-MM").alias("m"))
        .agg(F.count_distinct("customer_id").alias("n"))
        .collect()
    }
    approx = {r.year_month: r.active_customers for r in jobs.approx_monthly_active_customers(spark, data_dir(FOLDER)).collect()}
    assert set(approx) == set(exact)
    for month, n in exact.items():
        assert abs(approx[month] - n) <= 0.02 * n, month


def test_approx_rfm_cut_points_are_close_quantiles(spark, fact):
    cuts = jobs.approx_rfm_boundaries(spark, data_dir(FOLDER)).collect()
    customers = fact_ops.customer_rows(fact)
    latest = customers.agg(F.max("last_order_date")).first()[0]
    values = {
        "recency": [(latest - r.last_order_date).days for r in customers.collect() if r.last_order_date is not None],
        "frequency": [r.customer_total_orders for r in customers.collect()],
        "monetary": [float(r.customer_ltv) for r in customers.collect()],
    }
    assert len(cuts) == 9
    for row in cuts:
        vals = values[row.metric]
        share = sum(v <= row.value for v in vals) / len(vals)
        assert row.value in {float(v) for v in vals}
        # The share at or below a value jumps over ties; require q to fall within the jump, widened by 0.01.
        below = sum(v < row.value for v in vals) / len(vals)
        assert below - 0.01 <= row.quantile <= share + 0.01, row


def test_cohort_maturity_masks_unobserved_months(spark):
    mature = jobs.cohort_maturity(spark, data_dir(FOLDER)).collect()
    full = {r.cohort_month: r for r in jobs.cohort_retention(spark, data_dir(FOLDER)).collect()}
    assert len(mature) == len(full)
    for r in mature:
        base = full[r.cohort_month]
        assert r.total_customers == base.total_customers
        if r.months_observed is None:
            # Customers whose completed orders are all undated form a cohort without a month.
            assert r.is_mature is None
            assert all(r[f"month_{k}"] is None for k in (1, 2, 3, 6))
            continue
        assert r.is_mature == (r.months_observed >= 4)
        for k in (1, 2, 3, 6):
            expected = base[f"month_{k}"] if k <= r.months_observed else None
            assert r[f"month_{k}"] == expected


def test_revenue_opportunity_is_size_times_rate_times_uplift(spark):
    rows = {r.audience: r for r in jobs.revenue_opportunity(spark, data_dir(FOLDER)).collect()}
    kpi = jobs.kpi_summary(spark, data_dir(FOLDER)).first()
    scores = jobs.rfm_customer_scores(spark, data_dir(FOLDER))
    sizes = {
        "one_and_done": kpi.one_and_done_customers,
        "at_risk": scores.where("customer_segment = 'At Risk'").count(),
        "potential": scores.where("customer_segment = 'Potential'").count(),
    }
    rates = {"one_and_done": Decimal("0.10"), "at_risk": Decimal("0.50"), "potential": Decimal("0.20")}
    total = Decimal(0)
    for name, size in sizes.items():
        r = rows[name]
        value = (Decimal(size) * rates[name] * kpi.ltv_gap).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
        assert (r.audience_size, r.conversion_rate, r.uplift, r.estimated_value) == (size, rates[name], kpi.ltv_gap, value)
        total += value
    assert rows["total"].audience_size == sum(sizes.values())
    assert rows["total"].estimated_value == total
    assert rows["total"].conversion_rate is None and rows["total"].uplift is None
