"""Planning campaigns: who is held back to measure their effect, and which acquisition channels deserve less money."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlife.operators.fact import customer_rows
from orderlife.operators.value import customer_kpis
from orderlife.sources.store import ensure_checkpoint_dir

CONTROL_SHARE = Decimal("0.10")
SEED = 20240501
PARTS = 1_024


def campaign_test_groups(audience: DataFrame, share: Decimal = CONTROL_SHARE, seed: int = SEED) -> DataFrame:
    """Split each campaign's customers into 'treated' and 'control', alike in their acquisition channels.

    Of the customers of a campaign and channel exactly ``share`` are held back, rounded half up, chosen by a hash of ``seed`` and their id.
    A large channel is not ranked in one task: its customers are ranked in parts by hash, after those of the parts before.
    """
    stratum = ["campaign", "acquisition_channel"]
    people = audience.select("customer_id", *stratum).withColumn("_hash", F.xxhash64(F.lit(seed), "customer_id"))
    people = people.withColumn("_part", F.pmod("_hash", F.lit(PARTS)))
    earlier = Window.partitionBy(*stratum).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = people.groupBy(*stratum, "_part").agg(F.count("*").alias("_n")).select(
        *[F.col(c).alias(f"_{c}") for c in stratum], F.col("_part").alias("_of_part"),
        F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"),
        F.round(F.sum("_n").over(Window.partitionBy(*stratum)) * F.lit(share)).alias("_controls"),
    )
    place = F.row_number().over(Window.partitionBy(*stratum, "_part").orderBy("_hash", "customer_id"))
    same = [people[c].eqNullSafe(parts[f"_{c}"]) for c in stratum]
    return people.withColumn("_place", place).join(parts, [*same, F.col("_part") == F.col("_of_part")]).select(
        "customer_id", *stratum, F.when(F.col("_before") + F.col("_place") <= F.col("_controls"), "control").otherwise("treated").alias("test_group")
    )


def channel_reallocation_value(fact: DataFrame) -> DataFrame:
    """One-time buyers of each acquisition channel against those that its mix of cohorts and first categories explains.

    Customers of one cohort and first category are expected to stop after one order as often as all of them do, whatever their channel.
    The difference is valued at the gap in lifetime value between returning and one-time customers.
    """
    ensure_checkpoint_dir(fact.sparkSession)
    columns = ["cohort_month", "first_order_category", "acquisition_channel", "customer_total_orders", "customer_ltv"]
    customers = customer_rows(fact).select(columns).checkpoint()
    mix = Window.partitionBy("cohort_month", "first_order_category")
    groups = customers.groupBy(*columns[:3]).agg(F.count("*").alias("n"), F.count_if(F.col("customer_total_orders") == 1).alias("ones"))
    expected = F.col("n") * F.sum("ones").over(mix) / F.sum("n").over(mix)
    channels = groups.withColumn("expected", expected).groupBy("acquisition_channel").agg(
        F.sum("n").alias("customers"), F.sum("ones").alias("one_and_done_customers"), F.sum("expected").alias("expected_one_and_done")
    )
    ones, explained = F.col("one_and_done_customers"), F.col("expected_one_and_done")
    return channels.crossJoin(F.broadcast(customer_kpis(customers).select("ltv_gap"))).select(
        "acquisition_channel", "customers", "one_and_done_customers", "expected_one_and_done",
        F.when(explained != 0, ones / explained).alias("ratio"),
        F.round((ones - explained) * F.col("ltv_gap").cast("double"), 2).alias("excess_cost"),
    )
