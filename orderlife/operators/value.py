"""Lifetime-value analyses and campaign audiences.

Every mean is the exact sum over the count, rounded half away from zero, taken
over one row per customer (``customer_rows`` of the fact, a filter).
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlife.functions import count_true, mean_money, pct, ratio, round_whole
from orderlife.operators.cleaning import NO_CAMPAIGN
from orderlife.operators.fact import customer_rows
from orderlife.sources.store import ensure_checkpoint_dir

BUCKET_CAP = 5

DEFAULT_CAMPAIGNS: dict[str, str] = {"At Risk": "win_back", "Potential": "nurture"}

# Audience -> default conversion rate for the revenue estimate.
DEFAULT_CONVERSION: dict[str, float] = {"one_and_done": 0.10, "at_risk": 0.50, "potential": 0.20}


def _ltv_mean(prefix: str = "") -> list:
    return [F.sum("customer_ltv").alias(f"{prefix}_ltv_sum"), F.count("customer_ltv").alias(f"{prefix}_ltv_n")]


def ltv_by_loyalty(fact: DataFrame) -> DataFrame:
    """Mean lifetime value of one-order ('one-and-done') against returning ('retained') customers."""
    label = F.when(F.col("customer_total_orders") == 1, F.lit("one-and-done")).otherwise(F.lit("retained"))
    return (
        customer_rows(fact)
        .groupBy(label.alias("loyalty_segment"))
        .agg(*_ltv_mean())
        .select("loyalty_segment", mean_money(F.col("_ltv_sum"), F.col("_ltv_n")).alias("avg_ltv"))
    )


def _bucketed(fact: DataFrame, cap: int) -> DataFrame:
    rank = F.least(F.col("customer_total_orders"), F.lit(cap)).cast("int")
    label = (
        F.when(rank == 1, F.lit("1 order"))
        .when(rank < cap, F.concat(rank.cast("string"), F.lit(" orders")))
        .otherwise(F.lit(f"{cap}+ orders"))
    )
    return (
        customer_rows(fact)
        .groupBy(rank.alias("_rank"), label.alias("order_bucket"))
        .agg(*_ltv_mean())
        .withColumn("avg_ltv", mean_money(F.col("_ltv_sum"), F.col("_ltv_n")))
    )


def ltv_by_order_bucket(fact: DataFrame, cap: int = BUCKET_CAP) -> DataFrame:
    """Mean lifetime value by completed-order count: '1 order' ... '5+ orders', in that order."""
    return _bucketed(fact, cap).orderBy("_rank").select("order_bucket", "avg_ltv")


def ltv_payoff_curve(fact: DataFrame, cap: int = BUCKET_CAP) -> DataFrame:
    """``ltv_by_order_bucket`` plus the step from the previous present bucket (rounded means, whole units).

    The window runs over at most ``cap`` aggregated rows.
    """
    step = F.col("avg_ltv") - F.lag("avg_ltv").over(Window.orderBy("_rank"))
    return (
        _bucketed(fact, cap)
        .withColumn("difference", round_whole(step))
        .orderBy("_rank")
        .select("order_bucket", "avg_ltv", "difference")
    )


def kpi_summary(fact: DataFrame) -> DataFrame:
    """Headline figures in one row: customers, one-and-done share, both mean LTVs, their gap and ratio."""
    return customer_kpis(customer_rows(fact))


def customer_kpis(customers: DataFrame) -> DataFrame:
    """``kpi_summary`` from one row per customer with its order count and lifetime value."""
    one = F.col("customer_total_orders") == 1
    back = F.col("customer_total_orders") >= 2
    agg = customers.agg(
        F.count("*").alias("total_customers"),
        count_true(one).alias("one_and_done_customers"),
        F.sum(F.when(one, F.col("customer_ltv"))).alias("_one_sum"),
        F.count(F.when(one, F.col("customer_ltv"))).alias("_one_n"),
        F.sum(F.when(back, F.col("customer_ltv"))).alias("_back_sum"),
        F.count(F.when(back, F.col("customer_ltv"))).alias("_back_n"),
    )
    with_means = agg.select(
        "total_customers",
        "one_and_done_customers",
        pct(F.col("one_and_done_customers"), F.col("total_customers")).alias("one_and_done_rate"),
        mean_money(F.col("_one_sum"), F.col("_one_n")).alias("avg_ltv_one_and_done"),
        mean_money(F.col("_back_sum"), F.col("_back_n")).alias("avg_ltv_retained"),
    )
    return with_means.select(
        "*",
        (F.col("avg_ltv_retained") - F.col("avg_ltv_one_and_done")).cast("decimal(22,2)").alias("ltv_gap"),
        F.when(
            F.col("avg_ltv_one_and_done") != 0, ratio(F.col("avg_ltv_retained"), F.col("avg_ltv_one_and_done"))
        ).alias("ltv_ratio"),
    )


def segment_audience(
    scores: DataFrame, staged_customers: DataFrame, campaigns: Mapping[str, str] = DEFAULT_CAMPAIGNS
) -> DataFrame:
    """Customers of the chosen per-customer segments with their campaign and contact attributes."""
    spark = scores.sparkSession
    mapping = spark.createDataFrame(list(campaigns.items()), "customer_segment string, campaign string")
    chosen = scores.join(F.broadcast(mapping), "customer_segment")
    attrs = staged_customers.select("customer_id", "acquisition_channel", "country", "segment")
    return chosen.join(attrs, "customer_id").select(
        "campaign",
        "customer_id",
        "customer_segment",
        "acquisition_channel",
        "country",
        "segment",
        "last_order_date",
        "customer_ltv",
    )


def reengagement_audience(
    fact: DataFrame, as_of: str | None = None, min_days: int = 60, max_days: int = 90
) -> DataFrame:
    """Customers with exactly one order up to ``as_of``, placed ``min_days`` to ``max_days`` days earlier.

    ``as_of`` defaults to the latest order date in the fact.
    """
    upto = fact.where(F.col("order_date").isNotNull() if as_of is None else F.col("order_date") <= F.lit(as_of).cast("date"))
    per_customer = upto.groupBy("customer_id").agg(
        F.count("*").alias("_n"),
        F.max(F.struct("order_date", "order_id", "net_revenue", "acquisition_channel")).alias("_o"),
    )
    # Checkpointed, so the fact is built once for the customers and for the latest date.
    ensure_checkpoint_dir(fact.sparkSession)
    per_customer = per_customer.checkpoint()
    latest = F.max("_o.order_date") if as_of is None else F.lit(as_of).cast("date")
    days = F.datediff(F.col("_as_of"), F.col("_o.order_date"))
    return per_customer.crossJoin(F.broadcast(per_customer.agg(latest.alias("_as_of")))).where((F.col("_n") == 1) & days.between(min_days, max_days)).select(
        "customer_id",
        F.col("_o.order_id").alias("order_id"),
        F.col("_o.order_date").alias("order_date"),
        days.cast("int").alias("days_since_order"),
        F.col("_o.net_revenue").alias("net_revenue"),
        F.col("_o.acquisition_channel").alias("acquisition_channel"),
    )


def revenue_opportunity(
    kpis: DataFrame,
    scores: DataFrame,
    rates: Mapping[str, float] | None = None,
    uplifts: Mapping[str, float] | None = None,
) -> DataFrame:
    """Audience size x conversion rate x LTV uplift per campaign audience, plus a total row.

    Audiences: one-order customers (from ``kpis``), 'At Risk' and 'Potential'
    per-customer segments (from ``scores``). The uplift defaults to the gap
    between returning and one-order mean lifetime value.
    """
    spark = kpis.sparkSession
    rates = {**DEFAULT_CONVERSION, **(rates or {})}
    uplifts = dict(uplifts or {})
    segment_of = {"at_risk": "At Risk", "potential": "Potential"}
    sizes = scores.agg(
        *[count_true(F.col("customer_segment") == seg).alias(aud) for aud, seg in segment_of.items()]
    ).crossJoin(kpis.select(F.col("one_and_done_customers").alias("one_and_done"), "ltv_gap"))
    audiences = list(rates)
    params = spark.createDataFrame(
        [(i, a, str(rates[a]), None if a not in uplifts else str(uplifts[a])) for i, a in enumerate(audiences)],
        "_order int, audience string, _rate string, _uplift string",
    )
    stacked = sizes.select(
        F.explode(
            F.array(*[F.struct(F.lit(a).alias("audience"), F.col(a).cast("bigint").alias("audience_size")) for a in audiences])
        ).alias("_a"),
        "ltv_gap",
    ).select("_a.*", "ltv_gap")
    rows = stacked.join(F.broadcast(params), "audience").select(
        "_order",
        "audience",
        "audience_size",
        F.col("_rate").cast("decimal(5,4)").alias("conversion_rate"),
        F.coalesce(F.col("_uplift").cast("decimal(22,2)"), F.col("ltv_gap")).cast("decimal(22,2)").alias("uplift"),
    )
    rows = rows.withColumn(
        "estimated_value",
        F.round(F.col("audience_size").cast("decimal(20,0)") * F.col("conversion_rate") * F.col("uplift"), 2).cast(
            "decimal(22,2)"
        ),
    )
    total = rows.agg(
        F.lit(len(audiences)).alias("_order"),
        F.lit("total").alias("audience"),
        F.sum("audience_size").cast("bigint").alias("audience_size"),
        F.lit(None).cast("decimal(5,4)").alias("conversion_rate"),
        F.lit(None).cast("decimal(22,2)").alias("uplift"),
        F.sum("estimated_value").cast("decimal(22,2)").alias("estimated_value"),
    )
    return rows.unionByName(total).orderBy("_order").drop("_order")


def campaign_orders(items: DataFrame, staged_discounts: DataFrame) -> DataFrame:
    """Distinct ``order_id`` of orders with at least one line discounted under a named campaign.

    A staged campaign name of 'No Campaign' (a missing name) or '' is not a campaign.
    """
    named = staged_discounts.where(~F.col("campaign_name").isin(NO_CAMPAIGN, "")).select("order_item_id")
    return items.select("order_item_id", "order_id").join(named, "order_item_id", "left_semi").select("order_id").distinct()


def discount_campaign_lift(fact: DataFrame, items: DataFrame, staged_discounts: DataFrame) -> DataFrame:
    """Repeat-purchase rate of customers whose first order carried a campaign discount against the rest.

    One row: customers and repeat share (percent ordering again) on each side,
    and the lift in points (campaign minus other). The campaign orders are
    matched to first orders only, by a join on order_id, so neither side is
    collected or broadcast beyond Spark's own size-based choice.
    """
    first = customer_rows(fact).select("order_id", "customer_total_orders")
    flagged = first.join(
        campaign_orders(items, staged_discounts).withColumn("_campaign", F.lit(True)), "order_id", "left"
    )
    campaign = F.coalesce(F.col("_campaign"), F.lit(False))
    repeat = F.col("customer_total_orders") > 1
    counts = flagged.agg(
        count_true(campaign).alias("campaign_customers"),
        count_true(campaign & repeat).alias("_campaign_repeat"),
        count_true(~campaign).alias("other_customers"),
        count_true(~campaign & repeat).alias("_other_repeat"),
    )
    campaign_pct = pct(F.col("_campaign_repeat"), F.col("campaign_customers"))
    other_pct = pct(F.col("_other_repeat"), F.col("other_customers"))
    return counts.select(
        "campaign_customers",
        campaign_pct.alias("campaign_repeat_pct"),
        "other_customers",
        other_pct.alias("other_repeat_pct"),
        (campaign_pct - other_pct).cast("decimal(6,2)").alias("lift_pts"),
    )


def customer_margin(fact: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Per fact customer: net revenue less product cost, shipping and payment fees.

    Product cost is quantity x cogs over the lines of the customer's fact orders;
    a line of an unknown product, or with a missing quantity or cogs, adds nothing
    and is counted in ``lines_without_cost``. Missing shipping or fees add
    nothing. Lines are costed and summed per order before meeting the fact, so
    the customer-level reduction is a partial aggregate that combines map-side
    (an account with a large share of orders never becomes one task).
    """
    line_cost = F.col("quantity") * F.col("cogs")
    per_order = (
        items.select("order_id", "product_id", "quantity")
        .join(products.select("product_id", "cogs"), "product_id", "left")
        .groupBy("order_id")
        .agg(F.sum(line_cost).alias("_cost"), F.count_if(line_cost.isNull()).alias("_uncosted"))
    )
    money = "decimal(22,2)"
    zero = F.lit(0).cast(money)
    totals = (
        fact.select("order_id", "customer_id", "net_revenue", "shipping_cost", "payment_fee")
        .join(per_order, "order_id", "left")
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("orders"),
            F.coalesce(F.sum("net_revenue").cast(money), zero).alias("net_revenue"),
            F.coalesce(F.sum("_cost").cast(money), zero).alias("product_cost"),
            F.coalesce(F.sum("shipping_cost").cast(money), zero).alias("shipping_cost"),
            F.coalesce(F.sum("payment_fee").cast(money), zero).alias("payment_fee"),
            F.coalesce(F.sum("_uncosted"), F.lit(0)).cast("bigint").alias("lines_without_cost"),
        )
    )
    margin = F.col("net_revenue") - F.col("product_cost") - F.col("shipping_cost") - F.col("payment_fee")
    return totals.select(
        "customer_id",
        F.col("orders").cast("bigint").alias("orders"),
        "net_revenue",
        "product_cost",
        "shipping_cost",
        "payment_fee",
        margin.cast(money).alias("margin"),
        "lines_without_cost",
    )
