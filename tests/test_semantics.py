"""Small hand-built inputs with the awkward cases, checked against hand-worked answers.

All rows below are made up for these tests.
"""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from orderlife.functions import pct, title_case
from orderlife.operators import cleaning, fact as fact_ops, retention, rfm, value
from orderlife.operators.ranking import find_cuts, tile_of
from orderlife.sources.raw import conform

D = Decimal


def _orders(spark, rows):
    cols = "order_id bigint, customer_id bigint, order_date date, region string, channel string, gross_revenue decimal(12,2), discount_amount decimal(12,2), net_revenue decimal(12,2), shipping_cost decimal(10,2), payment_fee decimal(10,2), order_status string"
    return spark.createDataFrame(rows, cols)


def _order(oid, cid, day, status="Completed", net="10.00", region="North", channel="web"):
    return (oid, cid, day, region, channel, D(net), D("0.00"), D(net), D("0.00"), D("0.00"), status)


@pytest.fixture()
def tiny(spark):
    customers = spark.createDataFrame(
        [
            (1, date(2024, 1, 10), "Consumer", "X", "paid_search", " male", "18_24"),
            (1, date(2024, 1, 10), "Consumer", "X", "paid_search", " male", "18_24"),  # exact repeat
            (2, None, "Corporate", "Y", "PAID SOCIAL", "non-binary", "45plus"),
            (3, date(2024, 3, 1), "Home Office", "Z", "", None, " 25-34"),
        ],
        "customer_id bigint, signup_date date, segment string, country string, acquisition_channel string, gender string, age_group string",
    )
    orders = _orders(
        spark,
        [
            _order(10, 1, date(2024, 1, 5), net="5.00"),  # before signup: repairs it
            _order(11, 1, date(2024, 1, 5), status=" completed ", net="7.00"),  # same day
            _order(12, 1, None, status="COMPLETED", net="1.00"),  # undated: numbered last
            _order(13, 1, date(2024, 2, 20), status="complete", net="99.00"),  # stays 'Complete'
            _order(13, 1, date(2024, 2, 20), status="complete", net="99.00"),  # exact repeat
            _order(20, 2, date(2024, 3, 31), net="3.00"),
            _order(21, 2, date(2024, 4, 1), status="Complete", net="4.00"),  # 'Complete' -> Completed
            _order(30, 3, date(2024, 3, 2), net="8.00"),  # its only line has an unknown product
            _order(40, 9, date(2024, 3, 2), net="8.00"),  # unknown customer
        ],
    )
    items = spark.createDataFrame(
        [
            (100, 10, 1, None),  # NULL price wins
            (101, 10, 2, D("50.00")),
            (110, 11, 2, D("5.00")),
            (111, 11, 1, D("5.00")),  # tie: smaller item id (110) wins
            (200, 20, 2, D("1.00")),
            (300, 30, 99, D("1.00")),
        ],
        "order_item_id bigint, order_id bigint, product_id bigint, total_price decimal(10,2)",
    )
    products = spark.createDataFrame(
        [(1, "Books"), (2, "Toys")], "product_id bigint, category string"
    )
    return customers, orders, items, products


def test_title_case(spark):
    df = spark.createDataFrame([("paid_search",), ("PAID SOCIAL",), (" organic",), ("non-binary",), ("",), (None,), ("18abc x",)], "s string")
    got = [r[0] for r in df.select(title_case("s")).collect()]
    assert got == ["Paid_Search", "Paid Social", "Organic", "Non-Binary", "", None, "18abc X"]


def test_status_cleaning_decides_once(spark):
    df = spark.createDataFrame([("cancel",), ("CANCEL",), ("Complete",), ("complete",), (" completed ",), (None,)], "s string")
    got = [r[0] for r in df.select(cleaning.clean_status("s")).collect()]
    assert got == ["Cancelled", "Cancel", "Completed", "Complete", "Completed", None]


def test_fact_on_awkward_rows(spark, tiny):
    customers, orders, items, products = tiny
    fact = fact_ops.build_fact(orders, customers, items, products)
    rows = {r.order_id: r for r in fact.collect()}
    # Customer 3 has no usable line and customer 9 is unknown; order 13 stays 'Complete'.
    assert sorted(rows) == [10, 11, 12, 20, 21]
    a, b, c = rows[10], rows[11], rows[12]
    assert (a.order_number, b.order_number, c.order_number) == (1, 2, 3)
    assert (a.days_since_prev_order, b.days_since_prev_order, c.days_since_prev_order) == (None, 0, None)
    assert a.customer_total_orders == 3 and a.customer_ltv == D("13.00")
    assert a.signup_date == date(2024, 1, 5)  # repaired from the earliest order of any status
    assert a.first_order_date == date(2024, 1, 5) and a.last_order_date == date(2024, 1, 5)
    assert a.cohort_month == date(2024, 1, 1)
    assert a.first_order_category == "Books"  # the NULL-priced line outranks the 50.00 one
    assert (a.acquisition_channel, a.gender, a.age_group) == ("Paid_Search", "Male", "18-24")
    assert rows[21].days_since_prev_order == 1 and rows[20].first_order_category == "Toys"
    assert rows[20].signup_date is None


def test_one_and_done_and_churn_laws(spark, tiny):
    customers, orders, items, products = tiny
    fact = fact_ops.build_fact(orders, customers, items, products)
    churn = [tuple(r) for r in retention.order_number_churn(fact).collect()]
    assert churn == [(1, 2, 0, D("0.00")), (2, 2, 1, D("50.00")), (3, 1, 1, D("100.00"))]
    assert retention.one_and_done_rate(fact).first()[0] == D("0.00")


def test_percentages_round_half_up(spark):
    df = spark.createDataFrame([(1, 8), (1, 3), (2, 3), (0, 0), (10, 2001)], "n long, d long")
    got = [r[0] for r in df.select(pct(F.col("n"), F.col("d"))).collect()]
    assert got == [D("12.50"), D("33.33"), D("66.67"), None, D("0.50")]


@pytest.mark.parametrize("n", [1, 2, 3, 4, 5, 7, 13, 101])
@pytest.mark.parametrize("bins", [2, 3, 8])
def test_distributed_tiles_equal_ntile(spark, n, bins):
    df = spark.range(n).select(
        F.col("id").alias("k"),
        F.when(F.col("id") % 5 == 0, F.lit(-1)).otherwise(F.col("id") % 3).alias("v"),
        F.lit(1).alias("w"),
    )
    expected = df.select("k", F.ntile(4).over(Window.orderBy("v", "k")).alias("t"))
    got = df.select("k", tile_of("v", "k", find_cuts(df, ["v"], "k", "w", 4, bins)["v"]).alias("t"))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))


def test_weighted_rfm_equals_row_level_ntile(spark):
    rows = []
    oid = 0
    for cid, count in [(1, 5), (2, 1), (3, 3), (4, 2), (5, 4)]:
        for j in range(count):
            oid += 1
            rows.append((oid, cid, date(2024, 1, cid), count, D(str(cid * 7 % 5)) + D(count), 1))
    fact = spark.createDataFrame(
        rows, "order_id bigint, customer_id bigint, last_order_date date, customer_total_orders bigint, customer_ltv decimal(22,2), order_number bigint"
    )
    # order_number only marks one row per customer as its first.
    fact = fact.withColumn("order_number", F.row_number().over(Window.partitionBy("customer_id").orderBy("order_id")))
    got = sorted(tuple(r)[:4] for r in rfm.rfm_segments(fact).collect())

    def w(*o):
        return Window.orderBy(*o, "customer_id", "order_id")

    brute = fact.select(
        "customer_id",
        F.ntile(4).over(w(F.col("last_order_date").desc_nulls_first())).alias("r"),
        F.ntile(4).over(w("customer_total_orders")).alias("f"),
        F.ntile(4).over(w("customer_ltv")).alias("m"),
    ).distinct()
    assert got == sorted(tuple(r) for r in brute.collect())


def test_conform_defaults_missing_money_columns(spark):
    df = spark.createDataFrame([(1, 2, D("5.00"), None)], "order_id long, customer_id long, gross_revenue decimal(12,2), net_revenue decimal(12,2)")
    row = conform(df, "shop_orders").first()
    assert row.discount_amount == D("0.00") and row.shipping_cost == D("0.00") and row.payment_fee == D("0.00")
    assert row.net_revenue is None and row.order_status is None


def test_raw_views_for_sql(spark):
    from conftest import data_dir
    from orderlife.sources import register_raw_views

    names = register_raw_views(spark, data_dir("sf0.001"))
    assert "raw_shop_orders" in names
    n = spark.sql("SELECT count(*) FROM raw_shop_orders").first()[0]
    assert n == spark.read.parquet(data_dir("sf0.001") + "/shop_orders.parquet").count()


def test_csv_input_reads_under_declared_schema(spark, tmp_path):
    from orderlife.sources import read_table

    # Made-up rows: one unreadable date and one unreadable amount become NULL.
    path = tmp_path / "orders.csv"
    path.write_text(
        "order_id,customer_id,order_date,gross_revenue,net_revenue,order_status\n"
        "1,7,2024-01-02,10.50,10.50,Completed\n"
        "2,7,not-a-date,abc,3.00,cancel\n"
    )
    rows = read_table(spark, str(path), "shop_orders", "csv").orderBy("order_id").collect()
    assert rows[0].order_date == date(2024, 1, 2) and rows[0].gross_revenue == D("10.50")
    assert rows[1].order_date is None and rows[1].gross_revenue is None
    assert rows[1].discount_amount == D("0.00")


def test_type_bounds_count_unreadable_values(spark, tmp_path):
    from orderlife.operators.quality import check_type_bounds

    # Made-up rows: a bad date, an amount too wide for decimal(12,2) and a non-numeric id.
    path = tmp_path / "orders_bad.csv"
    path.write_text(
        "order_id,customer_id,order_date,gross_revenue\n"
        "1,7,2024-01-02,10.50\n"
        "2,x,2024-13-40,12345678901234.00\n"
    )
    raw = spark.read.option("header", "true").csv(str(path))
    got = {r.column: r.violations for r in check_type_bounds(raw, "shop_orders").collect()}
    assert got == {"order_id": 0, "customer_id": 1, "order_date": 1, "gross_revenue": 1}


def test_campaign_lift_counts_only_named_campaigns_on_first_orders(spark):
    # Customer 1: first order has a named campaign line, then orders again.
    # Customer 2: first order's only discount has a NULL campaign; one order.
    # Customer 3: first order's discount has an empty name; second order has a campaign.
    # Customer 4: no discount at all; orders again.
    fact = spark.createDataFrame(
        [(10, 1, 1, 2), (11, 1, 2, 2), (20, 2, 1, 1), (30, 3, 1, 2), (31, 3, 2, 2), (40, 4, 1, 2), (41, 4, 2, 2)],
        "order_id bigint, customer_id bigint, order_number bigint, customer_total_orders bigint",
    )
    items = spark.createDataFrame(
        [(100, 10), (101, 10), (200, 20), (300, 30), (310, 31), (400, 40)],
        "order_item_id bigint, order_id bigint",
    )
    discounts = spark.createDataFrame(
        [(1, 100, "Spring Sale"), (2, 101, "Spring Sale"), (3, 200, None), (4, 300, ""), (5, 310, "Autumn")],
        "discount_id bigint, order_item_id bigint, campaign_name string",
    )
    row = value.discount_campaign_lift(fact, items, cleaning.stage_discounts(discounts)).collect()
    assert len(row) == 1
    assert row[0].asDict() == {
        "campaign_customers": 1,
        "campaign_repeat_pct": D("100.00"),
        "other_customers": 3,
        "other_repeat_pct": D("66.67"),
        "lift_pts": D("33.33"),
    }


def test_customer_margin_costs_known_lines_and_counts_the_rest(spark):
    # Customer 1 has two orders: order 10 has a costed line and a line with no quantity;
    # order 11 has a line of a product missing from the catalogue and no shipping cost.
    # Customer 2's only order has a line whose product has no cogs.
    fact = spark.createDataFrame(
        [
            (10, 1, D("100.00"), D("5.00"), D("2.00")),
            (11, 1, D("50.00"), None, D("1.00")),
            (20, 2, D("30.00"), D("4.00"), D("0.50")),
        ],
        "order_id bigint, customer_id bigint, net_revenue decimal(12,2), shipping_cost decimal(10,2), payment_fee decimal(10,2)",
    )
    items = spark.createDataFrame(
        [(1, 10, 7, 3), (2, 10, 7, None), (3, 11, 99, 1), (4, 20, 8, 2)],
        "order_item_id bigint, order_id bigint, product_id bigint, quantity int",
    )
    products = spark.createDataFrame([(7, D("12.50")), (8, None)], "product_id bigint, cogs decimal(10,2)")
    got = {r.customer_id: r.asDict() for r in value.customer_margin(fact, items, products).collect()}
    assert got[1] == {
        "customer_id": 1,
        "orders": 2,
        "net_revenue": D("150.00"),
        "product_cost": D("37.50"),
        "shipping_cost": D("5.00"),
        "payment_fee": D("3.00"),
        "margin": D("104.50"),
        "lines_without_cost": 2,
    }
    assert got[2]["product_cost"] == D("0.00")
    assert got[2]["margin"] == D("25.50")
    assert got[2]["lines_without_cost"] == 1
