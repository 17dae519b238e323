"""Each customer's risk of not ordering again soon, learned from how earlier customers behaved.

The model looks one horizon back: it takes every customer as they stood then and learns who ordered in the days
since. It is then applied to the customers as they stand now, so no later order is ever used.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlife.operators.cleaning import is_completed
from orderlife.sources.store import ensure_checkpoint_dir

HORIZON_DAYS = 90
MOST_DAYS = 20
"""Buying days beyond this many no longer change the risk."""


def _standing(days: DataFrame, day: date, horizon: int) -> DataFrame:
    """Customers who had bought by ``day``: days since the last order, buying days, and whether no order followed in time."""
    upto = F.col("order_date") <= F.lit(day)
    next_days = F.col("order_date").between(F.lit(day + timedelta(1)), F.lit(day + timedelta(horizon)))
    return (
        days.groupBy("customer_id")
        .agg(
            F.datediff(F.lit(day), F.max(F.when(upto, F.col("order_date")))).alias("quiet"),
            F.least(F.count_if(upto), F.lit(MOST_DAYS)).alias("bought"),
            (F.count_if(next_days) == 0).alias("churned"),
        )
        .where("quiet IS NOT NULL")
    )


def _features() -> dict[str, Column]:
    quiet, bought = F.col("quiet") / 100, F.log("bought")
    return {"x_quiet": quiet, "x_bought": bought, "x_both": quiet * bought}


def _learn(standing: DataFrame) -> Column:
    """Fit a logistic regression and return the churn probability as a column of ``quiet`` and ``bought``."""
    # Customers who stand alike count together, so the fit sees a table of days, not of customers.
    alike = standing.groupBy("quiet", "bought", "churned").agg(F.count("*").cast("double").alias("weight"))
    # One made-up customer of each outcome lets the fit work where the history has none.
    made_up = standing.sparkSession.createDataFrame(
        [(0, 1, False, 1.0), (0, 1, True, 1.0)], "quiet int, bought long, churned boolean, weight double"
    )
    rows = alike.union(made_up).withColumns(_features()).withColumn("label", F.col("churned").cast("double"))
    rows = VectorAssembler(inputCols=list(_features()), outputCol="features").transform(rows)
    model = LogisticRegression(weightCol="weight", regParam=1e-4).fit(rows)
    margin = F.lit(float(model.intercept))
    for weight, feature in zip(model.coefficients, _features().values()):
        margin = margin + float(weight) * feature
    return 1 / (1 + F.exp(-margin))


def churn_risk_scores(
    raw_orders: DataFrame, customers: DataFrame, as_of: date | None = None, horizon: int = HORIZON_DAYS
) -> DataFrame:
    """Chance that each customer places no completed order in the ``horizon`` days after ``as_of``, and whether they did not.

    ``as_of`` defaults to ``horizon`` days before the latest order. Covers known customers with a completed, dated order by then.
    ``churned`` is NULL while the orders do not cover the horizon yet. Without orders there are no rows.
    """
    ensure_checkpoint_dir(raw_orders.sparkSession)
    # One row per customer and buying day, computed once for the date, the fit and the scores.
    days = (
        raw_orders.where(is_completed("order_status") & F.col("order_date").isNotNull())
        .select("customer_id", "order_date")
        .distinct()
        .join(customers.select("customer_id"), "customer_id", "left_semi")
        .checkpoint()
    )
    latest = days.agg(F.max("order_date")).first()[0] or date(1970, 1, 1)
    as_of = as_of or latest - timedelta(horizon)
    probability = _learn(_standing(days.where(F.col("order_date") <= F.lit(as_of)), as_of - timedelta(horizon), horizon))
    known = F.lit(latest >= as_of + timedelta(horizon))
    return _standing(days, as_of, horizon).select(
        "customer_id", probability.alias("churn_probability"), F.when(known, F.col("churned")).alias("churned")
    )
