"""Cohort retention kept current from new orders alone.

What a cohort table needs to know of past orders is who bought in which month. That is kept as one bitmap of customers per month, and
new orders only add bits. A customer's cohort is the first month whose bitmap holds it, so an order that arrives late moves
its customer to an earlier cohort without any special care, and orders that arrive twice change nothing.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlife.functions import pct
from orderlife.operators.cleaning import is_completed
from orderlife.operators.retention import RETURN_MONTHS

UNDATED = -1
"""Stands for the month of orders without a date."""
SERVED = -2
"""Stands for a month in the bitmap of customers with a completed order that has a line of a known product; only they count."""


def customer_months(orders: DataFrame, customers: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """(month, bucket, customers): a bitmap of the buyers of each month, counted from year 0, for each bucket of customer ids.

    ``orders`` are raw orders and ``items`` at least their lines.
    """
    completed = orders.where(is_completed("order_status")).join(customers.select("customer_id"), "customer_id", "left_semi")
    lines = items.join(products.select("product_id"), "product_id", "left_semi").select("order_id")
    month = F.coalesce(F.year("order_date") * 12 + F.month("order_date") - 1, F.lit(UNDATED)).alias("month")
    bought = completed.select("customer_id", month).unionAll(completed.join(lines, "order_id", "left_semi").select("customer_id", F.lit(SERVED)))
    return bought.groupBy("month", F.bitmap_bucket_number("customer_id").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("customer_id")).alias("customers")
    )


def merge_months(earlier: DataFrame, new: DataFrame) -> DataFrame:
    """The bitmaps of both tables together."""
    return earlier.unionByName(new).groupBy("month", "bucket").agg(F.bitmap_or_agg("customers").alias("customers"))


def cohort_retention_of_months(bought: DataFrame, months: tuple[int, ...] = RETURN_MONTHS) -> DataFrame:
    """The rows of ``cohort_retention`` from the bitmaps of ``customer_months``.

    Buckets are counted by themselves. One holds 32,768 customers, four kilobytes a month.
    """

    def count(bucket: pd.DataFrame) -> pd.DataFrame:
        buyers = {month: np.unpackbits(np.frombuffer(bits, np.uint8)).astype(bool) for month, bits in zip(bucket["month"], bucket["customers"])}
        nobody = np.zeros_like(next(iter(buyers.values())))
        served, seen, rows = buyers.pop(SERVED, nobody), nobody, []
        # Customers without a dated order come last, so they are those not seen in any month.
        for month in sorted(buyers, key=lambda m: (m == UNDATED, m)):
            cohort = buyers[month] & served & ~seen
            seen = seen | buyers[month]
            back = [(cohort & buyers.get(month + k, nobody)).sum() if month != UNDATED else 0 for k in months]
            rows.append((month, cohort.sum(), *back))
        return pd.DataFrame(rows, columns=["month", "n", *hits])

    hits = [f"back_{k}" for k in months]
    counted = bought.groupBy("bucket").applyInPandas(count, f"month int, n long, {', '.join(f'{c} long' for c in hits)}")
    cohorts = counted.groupBy("month").agg(*[F.sum(c).alias(c) for c in ("n", *hits)]).where("n > 0")
    first_day = F.make_date(F.expr("month div 12").cast("int"), F.col("month") % 12 + 1, F.lit(1))
    name = F.when(F.col("month") != UNDATED, F.date_format(first_day, "yyyy-MM")).alias("cohort_month")
    shares = [pct(F.col(c), F.col("n")).alias(f"month_{k}") for k, c in zip(months, hits)]
    return cohorts.select(name, F.col("n").alias("total_customers"), *shares).orderBy("cohort_month")
