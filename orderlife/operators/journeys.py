"""How customers go on after their first order: when they return, what they buy next and what they bring in.

Every result is reduced from the lifecycle fact in one pass. Windows run only over tables that have one row per
calendar day or month and label, never over orders or customers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlife.functions import count_true, mean_money, month_offset, pct
from orderlife.operators.fact import customer_rows

EXPERIENCE_DAYS = 30


def second_order_curve(fact: DataFrame) -> DataFrame:
    """Share of customers back for a second order by each day after their first, per acquisition channel.

    A Kaplan-Meier estimate: a customer without a second order counts as long as they were observed, up to the
    latest order in the fact. Customers whose first or second order has no date are left out.
    """
    returned_after = F.when(F.col("order_number") == 2, F.col("days_since_prev_order"))
    only_order = F.when(F.col("customer_total_orders") == 1, F.col("first_order_date"))
    # One row per channel and day. The latest date comes along, so the fact is built once.
    days = (
        fact.where((F.col("order_number") <= 2) & F.col("first_order_date").isNotNull())
        .groupBy("acquisition_channel", returned_after.alias("_gap"), only_order.alias("_only"))
        .agg(F.count("*").alias("_n"), F.max("last_order_date").alias("_latest"))
    )
    as_of = F.max("_latest").over(Window.partitionBy())
    observed = (
        days.withColumn("day", F.coalesce("_gap", F.datediff(as_of, "_only")).cast("int"))
        .where("day IS NOT NULL")
        .groupBy("acquisition_channel", "day")
        .agg(F.sum("_n").alias("_left"), F.coalesce(F.sum(F.when(F.col("_gap").isNotNull(), F.col("_n"))), F.lit(0)).alias("returned"))
    )
    by_channel = Window.partitionBy("acquisition_channel")
    upto = (Window.unboundedPreceding, Window.currentRow)
    stay = F.product(1 - F.col("returned") / F.col("at_risk")).over(by_channel.orderBy("day").rowsBetween(*upto))
    return (
        observed.withColumn("at_risk", F.sum("_left").over(by_channel.orderBy(F.desc("day")).rowsBetween(*upto)))
        .where("returned > 0")
        .select("acquisition_channel", "day", "at_risk", "returned", (1 - stay).alias("return_share"))
    )


def cohort_ltv_curve(fact: DataFrame) -> DataFrame:
    """Cumulative revenue per customer of each monthly cohort, month by month up to the latest order.

    Months without orders are listed with no revenue; orders without a date are left out.
    """
    money = "decimal(22,2)"
    months = (
        fact.where("order_date IS NOT NULL")
        .groupBy("cohort_month", month_offset(F.col("order_date"), F.col("cohort_month")).cast("int").alias("_month"), "customer_id")
        .agg(F.sum("net_revenue").alias("_net"))
        .groupBy("cohort_month", "_month")
        .agg(F.count("*").alias("_active"), F.sum("_net").cast(money).alias("_revenue"))
    )
    # From here on there is one row per cohort and month.
    cohort = Window.partitionBy("cohort_month").orderBy("_month")
    latest = F.max(F.add_months("cohort_month", F.col("_month"))).over(Window.partitionBy())
    until = F.coalesce(F.lead("_month").over(cohort) - 1, month_offset(latest, F.col("cohort_month")))
    here = F.col("month_offset") == F.col("_month")
    filled = months.withColumns(
        # Every customer orders in the month that gives the cohort its name.
        {"total_customers": F.first("_active").over(cohort), "_until": until}
    ).withColumn("month_offset", F.explode(F.sequence("_month", "_until")))
    so_far = F.sum("revenue").over(Window.partitionBy("cohort_month").orderBy("month_offset"))
    return filled.select(
        "cohort_month",
        "month_offset",
        "total_customers",
        F.when(here, F.col("_active")).otherwise(0).cast("bigint").alias("active_customers"),
        F.when(here, F.coalesce("_revenue", F.lit(0))).otherwise(0).cast(money).alias("revenue"),
    ).withColumn("cumulative_ltv", mean_money(so_far, F.col("total_customers")))


def purchase_path_value(fact: DataFrame, dominant: DataFrame) -> DataFrame:
    """Customers and their mean lifetime value by the categories of their first three orders.

    ``dominant`` holds each order's category (``dominant_category``). An order without one has a NULL category.
    """
    steps = ["first_category", "second_category", "third_category"]
    paths = (
        fact.where("order_number <= 3")
        .select("order_id", "customer_id", "order_number", "customer_total_orders", "customer_ltv")
        .join(dominant, "order_id", "left")
        .groupBy("customer_id")
        .agg(
            F.first("customer_total_orders").alias("_orders"),
            F.first("customer_ltv").alias("_ltv"),
            *[F.max(F.when(F.col("order_number") == n, F.col("dominant_category"))).alias(c) for n, c in enumerate(steps, 1)],
        )
    )
    return paths.groupBy(F.least("_orders", F.lit(3)).cast("int").alias("orders_in_path"), *steps).agg(
        F.count("*").alias("customers"),
        count_true(F.col("_orders") > 3).alias("continued_customers"),
        mean_money(F.sum("_ltv"), F.count("_ltv")).alias("avg_ltv"),
    )


def churn_by_first_experience(
    fact: DataFrame, refunds: DataFrame, staged_tickets: DataFrame, days: int = EXPERIENCE_DAYS
) -> DataFrame:
    """One-order share of customers with and without a refund or support ticket soon after their first order.

    Six rows: a refund of the first order, any ticket, and a ticket left unresolved, each had or not, within ``days`` days
    of the first order. Customers without a dated order are left out.
    """
    first = customer_rows(fact).where("first_order_date IS NOT NULL").select(
        "customer_id", "order_id", "first_order_date", (F.col("customer_total_orders") == 1).alias("_once")
    )
    refunded = refunds.select("order_id", F.col("refund_date").alias("_refunded")).distinct()
    # One row per customer and day: a customer may open many tickets, but has few days to open them on.
    tickets = staged_tickets.groupBy("customer_id", F.col("ticket_date").alias("_opened")).agg(
        F.max(F.coalesce(~F.col("resolved_flag"), F.lit(False))).alias("_open")
    )

    def soon(day: str) -> Column:
        return F.datediff(day, "first_order_date").between(0, days)

    had = {"refund": F.col("_refunded").isNotNull(), "ticket": F.col("_opened").isNotNull(), "unresolved_ticket": F.coalesce("_open", F.lit(False))}
    customers = (
        first.join(refunded.withColumnRenamed("order_id", "_order"), (F.col("order_id") == F.col("_order")) & soon("_refunded"), "left")
        .join(tickets.withColumnRenamed("customer_id", "_customer"), (F.col("customer_id") == F.col("_customer")) & soon("_opened"), "left")
        .groupBy("customer_id", "_once")
        .agg(*[F.max(flag).alias(name) for name, flag in had.items()])
    )
    sides = [(name, side, F.col(name) == side) for name in had for side in (True, False)]
    counts = customers.agg(
        *[count_true(of).alias(f"_all_{name}_{side}") for name, side, of in sides],
        *[count_true(of & F.col("_once")).alias(f"_once_{name}_{side}") for name, side, of in sides],
    )
    rows = [
        F.struct(
            F.lit(name).alias("experience"), F.lit(side).alias("had_experience"),
            F.col(f"_all_{name}_{side}").alias("customers"), F.col(f"_once_{name}_{side}").alias("one_and_done_customers"),
        )
        for name, side, _ in sides
    ]
    return counts.select(F.inline(F.array(*rows))).withColumn("churn_rate", pct(F.col("one_and_done_customers"), F.col("customers")))
