"""Importing text exports: every row is either loaded with its types or kept whole with the values that could not be read."""

from __future__ import annotations

from collections import Counter
from datetime import date
from decimal import Decimal

import pytest

from orderlife.sources.imports import import_exports
from orderlife.sources.schemas import RAW_TABLES, TABLE_COLUMNS, column_names
from orderlife.sources.store import Warehouse

# Made-up exports, in which some values are written in ways that cannot be read.
ORDERS = [
    ("1", "7", "2024-02-03", "North", "web", "10.00", "0.00", "10.00", "1.50", None, "Completed"),
    ("2", "7", "03/02/2024", " North ", "web", "10.00 EUR", "0.00", "10.00", "1.50", "0.10", None),
    ("2", "7", "03/02/2024", " North ", "web", "10.00 EUR", "0.00", "10.00", "1.50", "0.10", None),
    ("3", "guest", "2024-02-30", "", "web", "1.005", "99999999999.00", "10", "-1.5", "0.10", "x"),
    (None, None, None, None, None, None, None, None, None, None, None),
]
TICKETS = [("5", "7", "2024-02-03", "Billing", " Yes", "3"), ("6", "7", "2024-02-03", "Billing", "maybe", "3"), ("7", "7", None, "", "", "soon")]


@pytest.fixture
def exports(spark):
    def build(name, rows):
        return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in column_names(name)))

    found = {name: build(name, []) for name in RAW_TABLES}
    return found | {"shop_orders": build("shop_orders", ORDERS), "customer_support_tickets": build("customer_support_tickets", TICKETS)}


def test_every_row_is_loaded_or_rejected_with_reasons(spark, exports, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    for _ in range(2):  # a rerun replaces all tables
        unreadable = Counter(tuple(row)[1:] for row in import_exports(exports, wh).collect())
    assert unreadable == Counter({
        (2, "order_date", "03/02/2024", "date"): 2, (2, "gross_revenue", "10.00 EUR", "decimal"): 2, (3, "customer_id", "guest", "integer"): 1,
        (3, "order_date", "2024-02-30", "date"): 1, (3, "gross_revenue", "1.005", "decimal"): 1, (3, "discount_amount", "99999999999.00", "decimal"): 1,
        (6, "resolved", "maybe", "boolean"): 1, (7, "resolved", "", "boolean"): 1, (7, "resolution_days", "soon", "integer"): 1,
    })
    loaded = {row.order_id: row for row in wh.read("imported_shop_orders").collect()}
    assert set(loaded) == {1, None}
    assert (loaded[1].order_date, loaded[1].shipping_cost, loaded[1].payment_fee) == (date(2024, 2, 3), Decimal("1.50"), None)
    assert [row.resolved for row in wh.read("imported_customer_support_tickets").collect()] == [True]
    rejected = wh.read("rejected_shop_orders").select(column_names("shop_orders"))
    assert Counter(map(tuple, rejected.collect())) == Counter(ORDERS[1:4])


def test_a_missing_column_is_null(spark, exports, tmp_path):
    exports["customers"] = spark.createDataFrame([("1", "2024-01-01")], "customer_id string, signup_date string")
    wh = Warehouse(spark, str(tmp_path))
    import_exports(exports, wh)
    row = wh.read("imported_customers").first()
    assert tuple(row) == (1, date(2024, 1, 1), *[None] * (len(TABLE_COLUMNS["customers"]) - 2))
