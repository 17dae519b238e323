"""Reporting dimensions and calendar-month activity."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlife.operators.cleaning import COMPLETED, clean_status


def dim_customers(staged_customers: DataFrame) -> DataFrame:
    """Distinct staged customers, buyers or not."""
    return staged_customers.select(
        "customer_id", "signup_date", "segment", "country", "acquisition_channel", "gender", "age_group"
    ).distinct()


def dim_products(products: DataFrame) -> DataFrame:
    """Distinct products with their five columns unchanged."""
    return products.select("product_id", "product_name", "category", "subcategory", "cogs").distinct()


def dim_date_for(fact: DataFrame, start: date | None = None, end: date | None = None) -> DataFrame:
    """Calendar from ``start`` to ``end``, by default the fact's first and last order date; empty without either.

    With both given, for example a whole year, the fact is not read.
    """
    if start and end:
        bounds = fact.sparkSession.createDataFrame([(start, end)], "_lo date, _hi date")
    else:
        given = [F.lit(day).cast("date") for day in (start, end)]
        bounds = fact.agg(F.coalesce(given[0], F.min("order_date")).alias("_lo"), F.coalesce(given[1], F.max("order_date")).alias("_hi"))
    # A calendar never runs backwards, also where a given day lies beyond the fact's.
    bounds = bounds.where("_lo <= _hi")
    days = bounds.select(
        F.explode(F.sequence("_lo", "_hi", F.expr("INTERVAL 1 DAY"))).alias("date")
    )
    d = F.col("date")
    return days.select(
        d,
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        F.month(d).alias("month"),
        F.rpad(F.date_format(d, "MMMM"), 9, " ").alias("month_name"),
        F.date_format(d, "yyyy-MM").alias("year_month"),
        F.dayofmonth(d).alias("day"),
        (F.dayofweek(d) - 1).alias("day_of_week"),
    )


def approx_monthly_active_customers(raw_orders: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct buyers of completed orders per calendar month ('yyyy-MM').

    Repeated raw rows do not change a distinct count, so the raw orders are not
    deduplicated first: HyperLogLog sketches merge map-side and only one small
    sketch per month is shuffled.
    """
    completed = raw_orders.where(
        (clean_status("order_status") == F.lit(COMPLETED))
        & F.col("order_date").isNotNull()
        & F.col("customer_id").isNotNull()
    )
    return (
        completed.groupBy(F.date_format("order_date", "yyyy-MM").alias("year_month"))
        .agg(F.approx_count_distinct("customer_id", rsd).cast("double").alias("active_customers"))
        .orderBy("year_month")
    )
