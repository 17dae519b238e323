"""What customers do after the first order: return curve, re-engagement triggers over late files, and churn risk."""

from __future__ import annotations

import tempfile
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, data_dir, rows_of_spark
from orderlife.operators.churn_risk import churn_risk_scores
from orderlife.plans import jobs


def test_churn_risk_ranks_and_is_calibrated(spark):
    scores = jobs.churn_risk_scores(spark, data_dir("sf0.01")).toPandas()
    churned, risk = scores["churned"].astype(bool), scores["churn_probability"]
    assert scores["customer_id"].is_unique and len(scores) > 1_000 and risk.between(0, 1).all()
    ranks, n = risk.rank(), churned.sum()
    assert (ranks[churned].sum() - n * (n + 1) / 2) / (n * (~churned).sum()) > 0.7
    assert abs(risk.mean() - churned.mean()) < 0.05


def test_churn_risk_ignores_later_orders(spark):
    orders, customers = (spark.read.parquet(f"{data_dir('sf0.001')}/{t}.parquet") for t in ("shop_orders", "customers"))
    day = date(2024, 6, 1)
    full = churn_risk_scores(orders, customers, day)
    known = churn_risk_scores(orders.where(F.col("order_date") <= F.lit(day)), customers, day)
    assert full.where("churned IS NULL").count() == 0 and known.where("churned IS NOT NULL").count() == 0
    assert_same_rows(rows_of_spark(full.drop("churned")), rows_of_spark(known.drop("churned")))
    assert full.where("churned").count() > 0


def test_churn_risk_of_short_histories(spark):
    customers = spark.createDataFrame([(1,), (2,)], "customer_id long")
    schema = "order_id long, customer_id long, order_date date, order_status string"
    assert churn_risk_scores(spark.createDataFrame([], schema), customers).count() == 0
    first = date(2024, 1, 1)
    orders = [(1, 1, first, "Completed"), (1, 1, first, "Completed"), (2, 2, first + timedelta(100), "Completed"), (3, 9, first, "Completed"), (4, 1, None, None)]
    rows = churn_risk_scores(spark.createDataFrame(orders, schema), customers).collect()
    assert [(r["customer_id"], r["churned"]) for r in rows] == [(1, True)]
