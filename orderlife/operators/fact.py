"""The order-level lifecycle fact and the tables derived directly from it.

One row per completed order of a known customer, carrying the customer's
attributes and lifecycle metrics (purchase sequence, gap to the previous
order, order count, first and last date, lifetime value, cohort and the
category of the first order).

Scale design. A per-customer window over order rows would put a customer with
a large share of all orders (a shared guest-checkout account, say) into one
task. Instead the sequence is built from counts per group, a group being a
customer, a day and a block of a million order ids:

1. completed orders are partitioned once by group and deduplicated there;
2. a table of groups holds each one's order count and revenue; the per-customer
   window runs over this table, which has about one row per day a customer
   bought, however many orders the customer has;
3. the orders are joined back on their group and numbered within it by order_id.

Steps 2 and 3 both read the orders of step 1. A lazy fact computes them twice, each time with the columns
that a query needs. ``fact_of_stored_orders`` reads them from a table in which they are already dealt by group, so raw orders
are read once and shuffled once.

An order's number is the orders in earlier groups plus its place in its own;
its gap is 0 within a group and the distance to the day of the group before
otherwise. Every aggregate (first category, totals) is a partial aggregate that
combines map-side before shuffling.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlife.operators.cleaning import COMPLETED, clean_orders, drop_copies, is_completed, stage_customers

# Orders without a date sort after every dated order.
_NO_DATE = "9999-12-31"

FACT_COLUMNS: list[str] = [
    "order_id",
    "customer_id",
    "order_date",
    "signup_date",
    "segment",
    "country",
    "acquisition_channel",
    "gender",
    "age_group",
    "region",
    "channel",
    "order_status",
    "gross_revenue",
    "discount_amount",
    "net_revenue",
    "shipping_cost",
    "payment_fee",
    "order_number",
    "customer_total_orders",
    "first_order_date",
    "last_order_date",
    "customer_ltv",
    "days_since_prev_order",
    "cohort_month",
    "first_order_category",
]

CUSTOMER_COLUMNS = ["signup_date", "segment", "country", "acquisition_channel", "gender", "age_group"]


def _day_key() -> Column:
    return F.coalesce(F.col("order_date"), F.lit(_NO_DATE).cast("date"))


def dominant_category(items: DataFrame, products: DataFrame) -> DataFrame:
    """Category of each order's single most valuable line: ``order_id, dominant_category``.

    Lines of unknown products are ignored. A NULL total_price ranks above every
    price; equal prices go to the smaller order_item_id. One partial aggregate
    per order; no window and no sort of whole orders.
    """
    lines = items.select("order_id", "order_item_id", "product_id", "total_price").join(
        products.select("product_id", "category"), "product_id"
    )
    rank_key = F.struct(
        F.col("total_price").isNotNull().alias("priced"),
        (-F.col("total_price")).alias("neg_price"),
        F.col("order_item_id"),
    )
    return lines.groupBy("order_id").agg(F.min_by("category", rank_key).alias("dominant_category"))


# Orders of one customer and day are numbered in blocks of this many consecutive order ids. Ids are
# unique, so a block never holds more orders than that, however busy the account.
BLOCK_IDS = 1_000_000
GROUP = ["customer_id", "_day", "_block"]


def _grouped(orders: DataFrame) -> DataFrame:
    """Partition orders by customer, day and block of order ids; every later step shares this partitioning."""
    block = F.floor(F.col("order_id") / F.lit(BLOCK_IDS))
    return orders.withColumns({"_day": _day_key(), "_block": block}).repartition(*GROUP)


def completed_orders_by_day(raw_orders: DataFrame) -> DataFrame:
    """Distinct, cleaned completed orders. The raw status is tested first, so other orders are never shuffled."""
    return clean_orders(drop_copies(_grouped(raw_orders.where(is_completed("order_status"))), [*GROUP, "order_id"]))


def completed_from_staged(staged_orders: DataFrame) -> DataFrame:
    """Completed orders of an already staged (distinct, cleaned) order table."""
    return _grouped(staged_orders.where(F.col("order_status") == F.lit(COMPLETED)))


def orders_by_group(orders: DataFrame) -> DataFrame:
    """Distinct cleaned orders of any status with their group, to be stored for ``fact_of_stored_orders``."""
    return clean_orders(drop_copies(_grouped(orders), [*GROUP, "order_id"]))


def _customer_days(completed: DataFrame) -> DataFrame:
    """Per group: orders and revenue of the customer, orders in earlier groups and the day of the group before."""
    days = completed.groupBy(*GROUP).agg(F.count("*").alias("_n"), F.sum("net_revenue").alias("_net"))
    by_customer = Window.partitionBy("customer_id")
    ordered = by_customer.orderBy("_day", "_block")
    real_day = F.when(F.col("_day") != F.lit(_NO_DATE).cast("date"), F.col("_day"))
    return days.select(
        *GROUP,
        F.coalesce(
            F.sum("_n").over(ordered.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_before"),
        F.lag("_day").over(ordered).alias("_prev_day"),
        F.sum("_n").over(by_customer).cast("bigint").alias("customer_total_orders"),
        F.min(real_day).over(by_customer).alias("first_order_date"),
        F.max(real_day).over(by_customer).alias("last_order_date"),
        F.sum("_net").over(by_customer).cast("decimal(22,2)").alias("customer_ltv"),
    )


def _first_categories(order_keys: DataFrame, dominant: DataFrame) -> DataFrame:
    """Dominant category of each customer's earliest completed order that has one.

    ``order_keys`` holds (customer_id, order_id, _day) of completed orders;
    repeated rows do not change a minimum, so it need not be deduplicated.
    """
    order_key = F.struct(F.col("_day"), F.col("order_id"))
    return (
        order_keys.select("customer_id", "order_id", "_day")
        .join(dominant, "order_id")
        .groupBy("customer_id")
        .agg(F.min_by("dominant_category", order_key).alias("first_order_category"))
    )


def fact_from_parts(
    completed: DataFrame,
    staged_customers: DataFrame,
    dominant: DataFrame,
    order_keys: DataFrame | None = None,
) -> DataFrame:
    """Assemble the fact from completed orders (with ``_day``), staged customers and dominant categories.

    ``order_keys`` optionally gives (customer_id, order_id, _day) of the completed
    orders from a cheaper source than ``completed`` (no deduplication needed).
    """
    keys = completed if order_keys is None else order_keys
    per_day = (
        _customer_days(completed)
        .join(_first_categories(keys, dominant), "customer_id")
        .join(staged_customers.select("customer_id", *CUSTOMER_COLUMNS), "customer_id")
    )
    within = F.row_number().over(Window.partitionBy(*GROUP).orderBy("order_id"))
    joined = completed.withColumn("_within", within).join(per_day, GROUP)
    numbered = joined.withColumn("order_number", (F.col("_before") + F.col("_within")).cast("bigint"))
    gap = (
        F.when(F.col("order_number") == 1, F.lit(None))
        .when(F.col("order_date").isNull(), F.lit(None))
        .when(F.col("_within") > 1, F.lit(0))
        .otherwise(F.datediff(F.col("order_date"), F.col("_prev_day")))
        .cast("int")
    )
    return numbered.withColumns(
        {"days_since_prev_order": gap, "cohort_month": F.trunc("first_order_date", "month")}
    ).select(FACT_COLUMNS)


def build_fact(
    raw_orders: DataFrame, raw_customers: DataFrame, items: DataFrame, products: DataFrame
) -> DataFrame:
    """The lifecycle fact from the raw tables (staging included), one row per completed order."""
    order_keys = (
        raw_orders.where(is_completed("order_status"))
        .select("customer_id", "order_id", _day_key().alias("_day"))
    )
    return fact_from_parts(
        completed_orders_by_day(raw_orders),
        stage_customers(raw_customers, raw_orders),
        dominant_category(items, products),
        order_keys,
    )


def fact_of_stored_orders(orders: DataFrame, raw_customers: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """The lifecycle fact from ``orders_by_group``, stored in files dealt by ``GROUP``."""
    completed = orders.where(F.col("order_status") == F.lit(COMPLETED))
    return fact_from_parts(completed, stage_customers(raw_customers, orders), dominant_category(items, products))


def preview_fact(fact: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` fact rows with the smallest order_id, sorted; a repeatable sample to inspect."""
    return fact.orderBy("order_id").limit(n)


def customer_rows(fact: DataFrame) -> DataFrame:
    """One fact row per customer (its first order); customer-level columns repeat on every row.

    A filter on the fact, so it needs no shuffle.
    """
    return fact.where(F.col("order_number") == 1)


def customer_summary(fact: DataFrame) -> DataFrame:
    """One row per fact customer with its lifecycle figures and time to the second order.

    One pass over each customer's first two orders.
    """
    first = F.col("order_number") == 1
    kept = [
        "acquisition_channel",
        "customer_total_orders",
        "first_order_date",
        "last_order_date",
        "customer_ltv",
        "cohort_month",
        "first_order_category",
    ]
    return (
        fact.where(F.col("order_number") <= 2)
        .groupBy("customer_id")
        .agg(
            *[F.max(F.when(first, F.col(c))).alias(c) for c in kept],
            F.max(F.when(F.col("order_number") == 2, F.col("days_since_prev_order"))).alias("days_to_second_order"),
        )
        .withColumn("is_one_and_done", F.col("customer_total_orders") == 1)
    )


def fact_dropped_customers(
    raw_orders: DataFrame, raw_customers: DataFrame, items: DataFrame, products: DataFrame
) -> DataFrame:
    """Customers with completed orders who are missing from the fact because no such order has a usable line."""
    completed = clean_orders(drop_copies(raw_orders, ["order_id"])).where(F.col("order_status") == F.lit(COMPLETED))
    known = raw_customers.select("customer_id").distinct()
    usable_orders = items.select("order_id", "product_id").join(
        products.select("product_id"), "product_id", "left_semi"
    ).select("order_id").distinct()
    in_fact = completed.join(usable_orders, "order_id", "left_semi").select("customer_id").distinct()
    return (
        completed.join(known, "customer_id", "left_semi")
        .join(in_fact, "customer_id", "left_anti")
        .groupBy("customer_id")
        .agg(
            F.count_distinct("order_id").alias("completed_orders"),
            F.sum("net_revenue").cast("decimal(22,2)").alias("net_revenue"),
        )
    )
