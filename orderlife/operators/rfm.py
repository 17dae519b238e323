"""Recency, frequency and monetary (RFM) quartile scores and segments.

Two scorings are offered:

* ``rfm_segments`` scores every fact row (an order), as the dashboard mart
  does: frequent buyers weigh more, recency tile 1 holds the most recent
  buyers, and a customer whose rows straddle a tile boundary appears once per
  distinct score combination.
* ``rfm_customer_scores`` scores each customer once, 4 being best on every
  score (tile 4 holds the most recent buyers).

Both need exact ``NTILE(4)`` tiles of three global orders. No table is sorted
for them: the rows at which a tile begins are searched by histograms over the
customer-level table (``find_cuts``), and every customer is compared with them.
A customer's orders are next to each other in all three orders, so its scores can
only change inside its block where a tile begins there, which gives at most ten
rows per customer without expanding its orders.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlife.functions import mean_money, pct
from orderlife.operators.fact import customer_rows
from orderlife.operators.ranking import find_cuts, splits, tile_of
from orderlife.sources.store import ensure_checkpoint_dir

SEGMENTS: tuple[str, ...] = ("Champion", "Loyal", "At Risk", "Lost", "Potential")
TILES = 4
BEYOND_DAYS = 10_000_000
BEYOND_CENTS = 10**18
"""Further from 0 than any date's day number and any customer's revenue in cents."""


def segment_label(r: Column | str, f: Column | str, m: Column | str) -> Column:
    """Segment of a (recency, frequency, monetary) triple; the first matching rule wins."""
    r, f, m = (F.col(x) if isinstance(x, str) else x for x in (r, f, m))
    return (
        F.when((r == 4) & (f == 4) & (m == 4), F.lit("Champion"))
        .when((r >= 3) & (f >= 3) & (m >= 3), F.lit("Loyal"))
        .when((r <= 2) & (f >= 3), F.lit("At Risk"))
        .when((r == 1) & (f <= 2) & (m <= 2), F.lit("Lost"))
        .otherwise(F.lit("Potential"))
    )


SCORES = ("recency", "frequency", "monetary")


def _customer_metrics(fact: DataFrame, newest_first: bool) -> DataFrame:
    """One row per customer with its three metrics, checkpointed once so that all passes over it share it.

    The columns of ``SCORES`` hold the metrics as whole numbers that ascend with the tile. A customer without a dated order comes first
    by recency, one without revenue last by value.
    """
    ensure_checkpoint_dir(fact.sparkSession)
    metrics = customer_rows(fact).select("customer_id", "last_order_date", "customer_total_orders", "customer_ltv")
    day = F.unix_date("last_order_date")
    cents = (F.col("customer_ltv") * 100).cast("bigint")
    return metrics.withColumns({
        "recency": F.coalesce((-day if newest_first else day).cast("bigint"), F.lit(-BEYOND_DAYS)),
        "frequency": F.col("customer_total_orders"),
        "monetary": F.coalesce(cents, F.lit(BEYOND_CENTS)),
    }).checkpoint(eager=True)


def rfm_customer_scores(fact: DataFrame) -> DataFrame:
    """Per-customer RFM: one row per fact customer, scores 1-4 with 4 best, and the segment."""
    metrics = _customer_metrics(fact, newest_first=False).withColumn("_one", F.lit(1))
    cuts = find_cuts(metrics, list(SCORES), "customer_id", "_one", TILES)
    return metrics.select(
        "customer_id", *[tile_of(name, "customer_id", cuts[name]).alias(name) for name in SCORES],
        "last_order_date", "customer_total_orders", "customer_ltv",
    ).select(
        "customer_id", *SCORES, segment_label(*SCORES).alias("customer_segment"), "last_order_date", "customer_total_orders", "customer_ltv"
    )


def segment_migration(fact: DataFrame) -> DataFrame:
    """Customers by their segment at the end of each quarter and at the end of the one before (null if not yet scored then).

    Each customer's history up to every quarter end comes from one pass over the fact, and the tiles of all quarters are searched together.
    """
    ensure_checkpoint_dir(fact.sparkSession)
    dated = fact.where("order_date IS NOT NULL").select("customer_id", "order_date", "net_revenue")
    quarter = F.year("order_date") * 4 + F.quarter("order_date") - 1
    per_quarter = dated.groupBy("customer_id", quarter.alias("q")).agg(
        F.max("order_date").alias("last"), F.count("*").alias("n"), F.sum("net_revenue").alias("net")
    ).checkpoint()
    first, last = per_quarter.agg(F.min("q"), F.max("q")).first()
    quarters = [] if first is None else range(first, last + 1)
    columns, orders = [], []
    for q in quarters:
        past = F.col("q") <= q
        cents = (F.sum(F.when(past, F.col("net"))) * 100).cast("bigint")
        columns += [
            F.unix_date(F.max(F.when(past, F.col("last")))).cast("bigint").alias(f"recency_{q}"),
            F.sum(F.when(past, F.col("n"))).alias(f"frequency_{q}"),
            F.when(F.count_if(past) > 0, F.coalesce(cents, F.lit(BEYOND_CENTS))).alias(f"monetary_{q}"),
        ]
        orders += [f"{name}_{q}" for name in SCORES]
    history = per_quarter.groupBy("customer_id").agg(F.lit(1).alias("_one"), *columns).checkpoint()
    cuts = find_cuts(history, orders, "customer_id", "_one", TILES) if orders else {}
    moves, before = [], F.lit(None).cast("string")
    for q in quarters:
        scores = [tile_of(f"{name}_{q}", "customer_id", cuts[f"{name}_{q}"]) for name in SCORES]
        segment = F.when(F.col(f"frequency_{q}").isNotNull(), segment_label(*scores))
        end = F.last_day(F.make_date(F.lit(q // 4), F.lit(q % 4 * 3 + 3), F.lit(1)))
        moves.append(F.struct(end.alias("quarter_end"), before.alias("from_segment"), segment.alias("to_segment")))
        before = segment
    none = F.struct(F.lit(None).cast("date").alias("quarter_end"), before.alias("from_segment"), before.alias("to_segment"))
    moved = history.select(F.inline(F.array(*(moves or [none])))).where("to_segment IS NOT NULL")
    return moved.groupBy("quarter_end", "from_segment", "to_segment").agg(F.count("*").alias("customers"))


def rfm_segments(fact: DataFrame) -> DataFrame:
    """Order-weighted RFM as in the dashboard mart: distinct (customer, scores) rows with a segment.

    Recency sorts by last_order_date descending with NULL first, so tile 1 holds the
    most recent buyers; frequency and monetary sort ascending. Ties go by
    customer_id, then order_id.
    """
    metrics = _customer_metrics(fact, newest_first=True)
    cuts = find_cuts(metrics, list(SCORES), "customer_id", "customer_total_orders", TILES)
    blocks = metrics.withColumn("_position", F.explode(splits(cuts, "customer_id")))
    scored = blocks.select("customer_id", *[tile_of(name, "customer_id", cuts[name], F.col("_position")).alias(name) for name in SCORES])
    # Only a customer with a tile's beginning inside its block has several rows, and two of them can have equal scores.
    return scored.distinct().withColumn("customer_segment", segment_label(*SCORES))


def rfm_segment_counts(rfm: DataFrame) -> DataFrame:
    """Rows per segment of the order-weighted score table, largest first."""
    return rfm.groupBy("customer_segment").agg(F.count("*").alias("customer_count")).orderBy(
        F.desc("customer_count"), "customer_segment"
    )


def channel_rfm_breakdown(rfm: DataFrame, staged_customers: DataFrame) -> DataFrame:
    """Scored rows per (acquisition_channel, segment), sorted by both."""
    return (
        rfm.join(staged_customers.select("customer_id", "acquisition_channel"), "customer_id")
        .groupBy("acquisition_channel", "customer_segment")
        .agg(F.count("*").alias("customer_count"))
        .orderBy(F.asc_nulls_first("acquisition_channel"), "customer_segment")
    )


def channel_rfm_matrix(breakdown: DataFrame) -> DataFrame:
    """One row per channel, one count column per segment (0 where absent) and their total."""
    names = {"Champion": "champion", "Loyal": "loyal", "At Risk": "at_risk", "Lost": "lost", "Potential": "potential"}
    pivoted = breakdown.groupBy("acquisition_channel").pivot("customer_segment", list(names)).agg(
        F.sum("customer_count")
    )
    counts = {alias: F.coalesce(F.col(f"`{seg}`"), F.lit(0)).cast("bigint") for seg, alias in names.items()}
    out = pivoted.select("acquisition_channel", *[c.alias(a) for a, c in counts.items()])
    total = sum((F.col(a) for a in names.values()), F.lit(0))
    return out.withColumn("total", total.cast("bigint")).orderBy(F.asc_nulls_first("acquisition_channel"))


def rfm_segment_profile(scores: DataFrame) -> DataFrame:
    """Customers, share of all scored customers and mean lifetime value per segment."""
    per_segment = scores.groupBy("customer_segment").agg(
        F.count("*").alias("customers"), F.sum("customer_ltv").alias("_ltv"), F.count("customer_ltv").alias("_n")
    )
    # At most five segment rows, so an unpartitioned window is cheap.
    return (
        per_segment.withColumn("_all", F.sum("customers").over(Window.partitionBy()))
        .select(
            "customer_segment",
            "customers",
            pct(F.col("customers"), F.col("_all")).alias("share_pct"),
            mean_money(F.col("_ltv"), F.col("_n")).alias("avg_ltv"),
        )
        .orderBy(F.desc("customers"), "customer_segment")
    )


def metric_values(customers: DataFrame, with_tiles: bool = True) -> DataFrame:
    """Long form (metric, [tile,] value) of each customer's recency, frequency and monetary value.

    Recency is the days from the customer's last order to the latest last order
    of all customers (NULL when the customer has no dated order).
    """
    latest = customers.agg(F.max("last_order_date").alias("_latest"))
    values = {
        "recency": F.datediff("_latest", "last_order_date"),
        "frequency": F.col("customer_total_orders"),
        "monetary": F.col("customer_ltv"),
    }
    with_latest = customers.crossJoin(F.broadcast(latest))
    parts = []
    for metric, val in values.items():
        cols = [F.lit(metric).alias("metric")]
        if with_tiles:
            cols.append(F.col(metric).alias("tile"))
        cols.append(val.cast("decimal(22,2)").alias("value"))
        parts.append(with_latest.select(cols))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def rfm_quartile_boundaries(scores: DataFrame) -> DataFrame:
    """Exact value range of each per-customer tile of each metric (recency in days before the latest purchase)."""
    return (
        metric_values(scores)
        .groupBy("metric", "tile")
        .agg(F.count("*").alias("customers"), F.min("value").alias("min_value"), F.max("value").alias("max_value"))
        .orderBy("metric", "tile")
    )


def approx_rfm_boundaries(
    customers: DataFrame, quantiles: tuple[float, ...] = (0.25, 0.5, 0.75), accuracy: int = 10000
) -> DataFrame:
    """Approximate quartile cut points per metric from a mergeable quantile sketch instead of a sort.

    ``customers`` has one row per customer with last_order_date,
    customer_total_orders and customer_ltv. ``percentile_approx`` keeps a bounded
    summary per partition; with the default accuracy the rank error is at most
    1/10000 of the customers. NULL values are ignored. All metrics come from one
    aggregate: a quantile of recency is the opposite quantile of the last order's day.
    """

    def cuts(value: Column, levels: list[float]) -> Column:
        return F.percentile_approx(value, levels, accuracy)

    day = F.unix_date("last_order_date")
    found = customers.agg(
        F.max(day).alias("latest"),
        cuts(day, [1 - q for q in quantiles]).alias("recency"),
        cuts(F.col("customer_total_orders"), list(quantiles)).alias("frequency"),
        cuts(F.col("customer_ltv").cast("double"), list(quantiles)).alias("monetary"),
    )
    rows = []
    for i, q in enumerate(quantiles):
        for metric in ("recency", "frequency", "monetary"):
            cut = F.get(metric, F.lit(i))
            value = F.col("latest") - cut if metric == "recency" else cut
            rows.append(F.struct(F.lit(metric).alias("metric"), F.lit(float(q)).alias("quantile"), value.cast("double").alias("value")))
    return found.select(F.inline(F.array(*rows))).where("value IS NOT NULL")
