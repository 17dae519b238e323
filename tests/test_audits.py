"""Each audited rule on small made-up tables: one broken row changes the count of its rule and no other."""

from __future__ import annotations

import contextlib
import io
from datetime import date
from decimal import Decimal

import pytest

from conftest import data_dir
from orderlife.operators.dimensions import dim_date_for
from orderlife.operators.quality import audit_raw_tables, audit_type_bounds
from orderlife.plans import jobs
from orderlife.sources.schemas import RAW_TABLES, RULES, column_names, key_column, schema_of

CLEAN = {
    "customers": (1, date(2024, 1, 1), "Consumer", "Italy", "Email", "Female", "25-34"),
    "products": (2, "Lamp", "Home", "Lighting", Decimal("3.00")),
    "shop_orders": (3, 1, date(2024, 2, 1), "North", "web", *[Decimal("1.00")] * 5, "Completed"),
    "order_items": (4, 3, 2, 1, Decimal("1.00"), Decimal("0.00"), Decimal("1.00")),
    "refunds": (5, 3, 2, date(2024, 3, 1), Decimal("1.00"), "late"),
    "discounts": (6, 4, "Coupon", "Spring", Decimal("0.1000")),
    "customer_support_tickets": (7, 1, date(2024, 3, 1), "Billing", "yes", 2),
}


def broken_rows():
    """(table, rule, changed columns of an extra row that breaks it) for every rule."""
    for name, rules in RULES.items():
        yield name, "primary_key", {key_column(name): None}
        for fk in rules.foreign_keys:
            yield name, f"foreign_key:{fk.column}", {fk.column: 99}
        for column in rules.not_null:
            yield name, f"not_null:{column}", {column: None}
        for column, (low, exclusive, high) in rules.ranges.items():
            yield name, f"range:{column}", {column: int(low) if exclusive else int(low) - 1}
            if high is not None:
                yield name, f"range:{column}", {column: int(high) + 1}
        for column, length in rules.max_length.items():
            yield name, f"length:{column}", {column: "é" * (length + 1)}


def audited(spark, extra=()):
    """Violations per rule of the clean rows and ``extra`` rows (table, changed columns), each with a key of its own."""
    rows = {name: [row] for name, row in CLEAN.items()}
    for i, (name, changed) in enumerate(extra):
        row = dict(zip(column_names(name), CLEAN[name])) | {key_column(name): 1_000 + i} | changed
        rows[name].append(tuple(Decimal(v) if isinstance(v, int) and c in RULES[name].ranges and c != "quantity" else v for c, v in row.items()))
    tables = {name: spark.createDataFrame(rows[name], schema_of(name)) for name in RAW_TABLES}
    return {(r.table_name, r.rule): r.violations for r in audit_raw_tables(tables).collect()}


def test_clean_tables_break_no_rule(spark):
    found = audited(spark)
    assert len(found) == 53 and not any(found.values())


def test_each_broken_row_is_counted_for_its_rule(spark):
    broken = list(broken_rows())
    found = audited(spark, [(name, changed) for name, _, changed in broken])
    expected = {rule: 0 for rule in found}
    for name, rule, _ in broken:
        expected[name, rule] += 1
    assert len({(name, rule) for name, rule, _ in broken}) == 53
    assert found == expected


def test_repeated_keys_and_references_count_every_row(spark):
    found = audited(spark, [("customers", {"customer_id": 1}), ("customers", {"customer_id": None}), *[("refunds", {"order_id": 99})] * 3])
    assert {rule: n for rule, n in found.items() if n} == {("customers", "primary_key"): 3, ("refunds", "foreign_key:order_id"): 3}


def test_audit_reads_each_table_once(spark):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        jobs.audit_raw_tables(spark, data_dir("sf0.001")).explain("simple")
    assert out.getvalue().count("FileScan parquet") == len(RAW_TABLES)


def test_type_bounds_without_a_column_or_with_unreadable_numbers(spark):
    made = spark.createDataFrame([(1, "12.50"), (2, "about ten"), (3, None)], "discount_id bigint, discount_rate string")
    found = {r.column_name: (r.values_checked, r.widest, r.violations) for r in audit_type_bounds(made, "discounts").collect()}
    assert found == {"discount_type": (0, None, 0), "campaign_name": (0, None, 0), "discount_rate": (2, 2, 1)}


@pytest.mark.parametrize(
    "start, end, days", [(None, None, 3), (date(2024, 1, 1), date(2024, 12, 31), 366), (date(2024, 5, 1), None, 13), (None, date(2024, 5, 31), 21), (date(2025, 1, 1), None, 0)]
)
def test_calendar_bounds(spark, start, end, days):
    fact = spark.createDataFrame([(date(2024, 5, 11),), (date(2024, 5, 13),), (None,)], "order_date date")
    assert dim_date_for(fact, start, end).count() == days
