"""Repeat-purchase, churn and cohort analyses over the lifecycle fact.

Customers are the distinct customer_ids of the fact. Most questions are "what
share of a group's customers meets a condition"; they reduce the fact to one
row per customer first (``customer_rows`` is a filter, not a shuffle) and then
count with ``count_if``, instead of several ``count(DISTINCT ...)`` that would
expand every row. Rates are exact percentages rounded half away from zero.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlife.functions import count_true, mean_2dp, mean_whole, month_offset, pct, ratio
from orderlife.operators.fact import customer_rows
from orderlife.sources.store import ensure_checkpoint_dir

RETURN_MONTHS: tuple[int, ...] = (1, 2, 3, 6)


def share_of_customers(customers: DataFrame, condition: Column, group_by: list[str], name: str) -> DataFrame:
    """Percentage of each group's rows (one per customer) meeting ``condition``."""
    grouped = customers.groupBy(*group_by) if group_by else customers.groupBy()
    return grouped.agg(pct(count_true(condition), F.count("*")).alias(name))


def one_and_done_rate(fact: DataFrame) -> DataFrame:
    """Share of customers with exactly one completed order; NULL on an empty fact."""
    return share_of_customers(customer_rows(fact), F.col("customer_total_orders") == 1, [], "customer_pct")


def one_and_done_by_channel(fact: DataFrame) -> DataFrame:
    """One-order share per acquisition channel, highest first."""
    return share_of_customers(
        customer_rows(fact), F.col("customer_total_orders") == 1, ["acquisition_channel"], "customer_pct"
    ).orderBy(F.desc("customer_pct"), F.asc_nulls_first("acquisition_channel"))


def churn_by_first_category(fact: DataFrame) -> DataFrame:
    """One-order share per category of the first purchase, highest first."""
    return share_of_customers(
        customer_rows(fact), F.col("customer_total_orders") == 1, ["first_order_category"], "churn_rate"
    ).orderBy(F.desc("churn_rate"), F.asc_nulls_first("first_order_category"))


def cohort_repeat_rate(fact: DataFrame) -> DataFrame:
    """Share of each first-purchase cohort that ever ordered again."""
    return share_of_customers(
        customer_rows(fact), F.col("customer_total_orders") >= 2, ["cohort_month"], "retention_rate"
    )


def retention_by_month(fact: DataFrame) -> DataFrame:
    """``cohort_repeat_rate`` with the month as 'yyyy-MM', sorted by month."""
    return (
        cohort_repeat_rate(fact)
        .orderBy("cohort_month")
        .select(F.date_format("cohort_month", "yyyy-MM").alias("cohort_month"), "retention_rate")
    )


def retention_by_region(fact: DataFrame) -> DataFrame:
    """Repeat-customer share per order region; a customer counts in every region they bought in."""
    pairs = fact.select("region", "customer_id", "customer_total_orders").dropDuplicates(["region", "customer_id"])
    return share_of_customers(pairs, F.col("customer_total_orders") >= 2, ["region"], "retention_rate").orderBy(
        F.desc("retention_rate"), F.asc_nulls_first("region")
    )


def retention_windows(fact: DataFrame, days: tuple[int, ...] = (30, 60, 90)) -> DataFrame:
    """Share of all customers whose second order came within N days of the first (inclusive).

    One pass over the first two orders of each customer. No row at all when
    nobody has a second order.
    """
    second = F.col("order_number") == 2
    counts = fact.where(F.col("order_number") <= 2).agg(
        count_true(F.col("order_number") == 1).alias("_customers"),
        count_true(second).alias("_seconds"),
        *[count_true(second & (F.col("days_since_prev_order") <= n)).alias(f"_within_{n}") for n in days],
    )
    return counts.where(F.col("_seconds") > 0).select(
        *[pct(F.col(f"_within_{n}"), F.col("_customers")).alias(f"retained_{n}d") for n in days]
    )


def _gap_bucket(gap: Column, edges: tuple[int, ...]) -> Column:
    expr = None
    low = 0
    for edge in edges:
        label = f"{low}-{edge}"
        cond = gap.between(low, edge)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
        low = edge + 1
    return expr.when(gap > edges[-1], F.lit(f"{edges[-1]}+"))


def second_purchase_distribution(fact: DataFrame, edges: tuple[int, ...] = (30, 60, 90)) -> DataFrame:
    """Second orders by waiting time ('0-30', '31-60', '61-90', '90+'), with the mean wait per bucket."""
    seconds = fact.where(F.col("order_number") == 2).withColumn(
        "periods", _gap_bucket(F.col("days_since_prev_order"), edges)
    )
    return seconds.groupBy("periods").agg(
        # order_number 2 occurs once per customer, so rows are customers.
        F.count("*").alias("numb_of_customers"),
        mean_whole(F.sum("days_since_prev_order"), F.count("days_since_prev_order")).alias("avg_time"),
    )


def avg_days_to_second_order(fact: DataFrame) -> DataFrame:
    """Mean first-to-second order gap in whole days; one row, NULL without second orders."""
    gap = F.col("days_since_prev_order")
    return (
        fact.where(F.col("order_number") == 2)
        .agg(mean_whole(F.sum(gap), F.count(gap)).alias("overall_avg_time_to_second_order"))
    )


def second_order_gap_signal(fact: DataFrame) -> DataFrame:
    """Mean wait for the second order: customers who stopped at two against those who went on."""
    gap = F.col("days_since_prev_order")
    total = F.col("customer_total_orders")
    stopped = F.when(total == 2, gap)
    continued = F.when(total >= 3, gap)
    return fact.where(F.col("order_number") == 2).agg(
        mean_2dp(F.sum(stopped), F.count(stopped)).alias("avg_churn_period"),
        mean_2dp(F.sum(continued), F.count(continued)).alias("avg_reached_period"),
    )


def order_number_churn(fact: DataFrame) -> DataFrame:
    """Per order number k: customers reaching k, those stopping at k, and their share. Sorted by k."""
    per_k = fact.groupBy("order_number").agg(
        F.count("*").alias("numb_of_customers"),
        count_true(F.col("customer_total_orders") == F.col("order_number")).alias("churned_customers"),
    )
    return per_k.select(
        "order_number",
        "numb_of_customers",
        "churned_customers",
        pct(F.col("churned_customers"), F.col("numb_of_customers")).alias("churn_rate"),
    ).orderBy("order_number")


def churn_by_order_number(fact: DataFrame) -> DataFrame:
    """Dashboard form of ``order_number_churn``."""
    return order_number_churn(fact).select(
        "order_number",
        F.col("numb_of_customers").alias("customers_reached"),
        F.col("churned_customers").alias("customers_churned"),
        "churn_rate",
    )


def order_funnel(fact: DataFrame) -> DataFrame:
    """Customers reaching each order number as a share of the first and previous step, with churn change.

    Each step is joined to the one before it. The steps are checkpointed, so the fact is built once.
    """
    ensure_checkpoint_dir(fact.sparkSession)
    steps = churn_by_order_number(fact).checkpoint()
    previous = steps.select(
        (F.col("order_number") + 1).alias("order_number"),
        F.col("customers_reached").alias("_prev_reached"),
        F.col("churn_rate").alias("_prev_churn"),
    )
    first = steps.where("order_number = 1").select(F.col("customers_reached").alias("_first"))
    return (
        steps.join(previous, "order_number", "left")
        .crossJoin(F.broadcast(first))
        .select(
            "order_number",
            "customers_reached",
            pct(F.col("customers_reached"), F.col("_first")).alias("pct_of_first"),
            pct(F.col("customers_reached"), F.col("_prev_reached")).alias("pct_of_previous"),
            "churn_rate",
            (F.col("churn_rate") - F.col("_prev_churn")).cast("decimal(6,2)").alias("churn_change"),
        )
        .orderBy("order_number")
    )


def _cohort_returns(fact: DataFrame, months: tuple[int, ...]) -> DataFrame:
    """Per cohort: its size, the customers with an order exactly k calendar months later, and the latest order date.

    One pass: first reduce to one row per customer (partial aggregation keeps a
    customer with many orders cheap), then count per cohort.
    """
    offset = month_offset(F.col("order_date"), F.col("cohort_month"))
    per_customer = fact.groupBy("customer_id", "cohort_month").agg(
        *[F.max(F.coalesce(offset == k, F.lit(False))).alias(f"_at_{k}") for k in months],
        F.max("order_date").alias("_latest"),
    )
    return per_customer.groupBy("cohort_month").agg(
        F.count("*").alias("total_customers"),
        *[count_true(F.col(f"_at_{k}")).alias(f"_hits_{k}") for k in months],
        F.max("_latest").alias("_latest"),
    )


def cohort_retention(fact: DataFrame, months: tuple[int, ...] = RETURN_MONTHS) -> DataFrame:
    """Cohort size and the share ordering in exactly the k-th calendar month after the first purchase."""
    joined = _cohort_returns(fact, months)
    return joined.orderBy("cohort_month").select(
        F.date_format("cohort_month", "yyyy-MM").alias("cohort_month"),
        "total_customers",
        *[pct(F.coalesce(F.col(f"_hits_{k}"), F.lit(0)), F.col("total_customers")).alias(f"month_{k}") for k in months],
    )


def cohort_return_rates(fact: DataFrame, months: tuple[int, ...] = RETURN_MONTHS) -> DataFrame:
    """``cohort_retention`` without the cohort size."""
    return cohort_retention(fact, months).drop("total_customers")


def cohort_maturity(
    fact: DataFrame, as_of: str | None = None, min_months: int = 4, months: tuple[int, ...] = RETURN_MONTHS
) -> DataFrame:
    """Cohort returns with months not yet observable hidden (NULL) and a maturity flag.

    ``as_of`` defaults to the latest order date in the fact.
    """
    joined = _cohort_returns(fact, months)
    if as_of is None:
        # One row per cohort, so an unpartitioned window is cheap.
        as_of_col = F.max("_latest").over(Window.partitionBy())
    else:
        as_of_col = F.lit(as_of).cast("date")
    observed = month_offset(F.col("_as_of"), F.col("cohort_month")).cast("int")
    rows = joined.withColumn("_as_of", as_of_col).withColumn("months_observed", observed)
    return rows.orderBy("cohort_month").select(
        F.date_format("cohort_month", "yyyy-MM").alias("cohort_month"),
        "total_customers",
        "months_observed",
        (F.col("months_observed") >= min_months).alias("is_mature"),
        *[
            F.when(
                F.lit(k) <= F.col("months_observed"),
                pct(F.coalesce(F.col(f"_hits_{k}"), F.lit(0)), F.col("total_customers")),
            ).alias(f"month_{k}")
            for k in months
        ],
    )


def channel_loyalty_gap(by_channel: DataFrame) -> DataFrame:
    """Each channel's one-order share against the best (lowest) channel, in points and as a ratio."""
    # One row per channel, so an unpartitioned window is cheap.
    return (
        by_channel.withColumn("best_pct", F.min("customer_pct").over(Window.partitionBy()))
        .select(
            "acquisition_channel",
            "customer_pct",
            "best_pct",
            (F.col("customer_pct") - F.col("best_pct")).cast("decimal(5,2)").alias("gap_points"),
            F.when(F.col("best_pct") != 0, ratio(F.col("customer_pct"), F.col("best_pct"))).alias("ratio"),
        )
        .orderBy(F.desc("gap_points"), F.asc_nulls_first("acquisition_channel"))
    )


def approx_one_and_done_by_channel(fact: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate customers and one-order customers per channel, straight from order rows.

    HyperLogLog sketches merge map-side, so no per-customer shuffle is needed;
    ``rsd`` is the sketch's relative standard deviation.
    """
    one = F.when(F.col("customer_total_orders") == 1, F.col("customer_id"))
    agg = fact.groupBy("acquisition_channel").agg(
        F.approx_count_distinct("customer_id", rsd).cast("double").alias("customers"),
        F.approx_count_distinct(one, rsd).cast("double").alias("one_and_done_customers"),
    )
    return agg.withColumn(
        "customer_pct",
        F.when(F.col("customers") > 0, 100.0 * F.col("one_and_done_customers") / F.col("customers")),
    )
