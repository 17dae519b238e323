"""After-sales views of the cleaned data: refunds by product category, support tickets by type.

Refunds and tickets are imported and cleaned with the rest but no lifecycle
measure reads them; these two summaries put them to use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlife.functions import count_true, mean_2dp, pct


def refund_rate_by_category(items: DataFrame, products: DataFrame, refunds: DataFrame) -> DataFrame:
    """Per product category: order lines, how many were refunded, the refund rate and refunded value.

    A line is an (order_id, product_id) pair on order_items of a known product;
    it counts as refunded when a refund names the same pair. Refund rows and
    amounts are attributed to the refunded product's category. NULL category
    is a group of its own.
    """
    category = products.select("product_id", "category")
    lines = items.select("order_id", "product_id").join(category, "product_id").dropDuplicates(["order_id", "product_id"])
    refunded = refunds.select("order_id", "product_id").distinct().withColumn("_refunded", F.lit(True))
    per_line = lines.join(refunded, ["order_id", "product_id"], "left").groupBy("category").agg(
        F.count("*").alias("order_lines"), count_true(F.col("_refunded")).alias("refunded_lines")
    )
    money = refunds.join(category, "product_id").groupBy("category").agg(
        F.count("*").alias("refunds"), F.sum("refund_amount").cast("decimal(22,2)").alias("refunded_amount")
    )
    l, m = per_line.alias("l"), money.alias("m")
    return (
        l.join(m, F.col("l.category").eqNullSafe(F.col("m.category")), "full")
        .select(
            F.coalesce(F.col("l.category"), F.col("m.category")).alias("category"),
            F.coalesce(F.col("order_lines"), F.lit(0)).cast("bigint").alias("order_lines"),
            F.coalesce(F.col("refunded_lines"), F.lit(0)).cast("bigint").alias("refunded_lines"),
            pct(F.coalesce(F.col("refunded_lines"), F.lit(0)), F.coalesce(F.col("order_lines"), F.lit(0))).alias("refund_rate"),
            F.coalesce(F.col("refunds"), F.lit(0)).cast("bigint").alias("refunds"),
            F.coalesce(F.col("refunded_amount"), F.lit(0).cast("decimal(22,2)")).alias("refunded_amount"),
        )
        .orderBy(F.desc_nulls_last("refund_rate"), F.asc_nulls_first("category"))
    )


def ticket_resolution_by_type(staged_tickets: DataFrame) -> DataFrame:
    """Per cleaned ticket type: tickets, the resolved share among readable flags, and mean days to resolve.

    Negative resolution days are data errors and are left out of the mean.
    """
    days = F.when(F.col("resolution_days") >= 0, F.col("resolution_days"))
    return (
        staged_tickets.groupBy("ticket_type")
        .agg(
            F.count("*").alias("tickets"),
            count_true(F.col("resolved_flag")).alias("resolved"),
            F.count("resolved_flag").alias("_flagged"),
            F.sum(days).alias("_days"),
            F.count(days).alias("_with_days"),
        )
        .select(
            "ticket_type",
            "tickets",
            "resolved",
            pct(F.col("resolved"), F.col("_flagged")).alias("resolved_pct"),
            mean_2dp(F.col("_days"), F.col("_with_days")).alias("avg_resolution_days"),
        )
        .orderBy(F.desc("tickets"), F.asc_nulls_first("ticket_type"))
    )
