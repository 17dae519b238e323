"""Declared schemas of the seven raw shop tables and the rules audited on them.

Ids are 64-bit, money is decimal with 2 places and the discount rate has 4.
Every column is nullable on read; the rules below are checked by audits rather
than enforced on write, so a bad row is reported instead of stopping a load.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

# Table name -> ordered (column, Spark DDL type). The first column is the key.
TABLE_COLUMNS: dict[str, list[tuple[str, str]]] = {
    "customers": [
        ("customer_id", "bigint"),
        ("signup_date", "date"),
        ("segment", "string"),
        ("country", "string"),
        ("acquisition_channel", "string"),
        ("gender", "string"),
        ("age_group", "string"),
    ],
    "products": [
        ("product_id", "bigint"),
        ("product_name", "string"),
        ("category", "string"),
        ("subcategory", "string"),
        ("cogs", "decimal(10,2)"),
    ],
    "shop_orders": [
        ("order_id", "bigint"),
        ("customer_id", "bigint"),
        ("order_date", "date"),
        ("region", "string"),
        ("channel", "string"),
        ("gross_revenue", "decimal(12,2)"),
        ("discount_amount", "decimal(12,2)"),
        ("net_revenue", "decimal(12,2)"),
        ("shipping_cost", "decimal(10,2)"),
        ("payment_fee", "decimal(10,2)"),
        ("order_status", "string"),
    ],
    "order_items": [
        ("order_item_id", "bigint"),
        ("order_id", "bigint"),
        ("product_id", "bigint"),
        ("quantity", "int"),
        ("unit_price", "decimal(10,2)"),
        ("discount_amount", "decimal(10,2)"),
        ("total_price", "decimal(10,2)"),
    ],
    "refunds": [
        ("refund_id", "bigint"),
        ("order_id", "bigint"),
        ("product_id", "bigint"),
        ("refund_date", "date"),
        ("refund_amount", "decimal(10,2)"),
        ("reason", "string"),
    ],
    "discounts": [
        ("discount_id", "bigint"),
        ("order_item_id", "bigint"),
        ("discount_type", "string"),
        ("campaign_name", "string"),
        ("discount_rate", "decimal(5,4)"),
    ],
    "customer_support_tickets": [
        ("ticket_id", "bigint"),
        ("customer_id", "bigint"),
        ("ticket_date", "date"),
        ("ticket_type", "string"),
        ("resolved", "string"),
        ("resolution_days", "int"),
    ],
}

RAW_TABLES: tuple[str, ...] = tuple(TABLE_COLUMNS)

# Money columns that default to 0 when a file omits the column entirely.
DEFAULTED_COLUMNS: dict[str, tuple[str, ...]] = {
    "shop_orders": ("discount_amount", "shipping_cost", "payment_fee"),
    "order_items": ("discount_amount",),
}


@dataclass(frozen=True)
class ForeignKey:
    table: str
    column: str
    parent: str
    parent_column: str


@dataclass(frozen=True)
class TableRules:
    """Audit rules of one table, in the order they are reported."""

    foreign_keys: tuple[ForeignKey, ...] = ()
    not_null: tuple[str, ...] = ()
    # column -> (lowest allowed, lowest is exclusive, highest allowed or None)
    ranges: dict[str, tuple[float, bool, float | None]] = field(default_factory=dict)
    max_length: dict[str, int] = field(default_factory=dict)


def _fk(table: str, column: str, parent: str) -> ForeignKey:
    return ForeignKey(table, column, parent, TABLE_COLUMNS[parent][0][0])


_NON_NEGATIVE = (0.0, False, None)
_POSITIVE = (0.0, True, None)

RULES: dict[str, TableRules] = {
    "customers": TableRules(
        max_length={"segment": 50, "country": 100, "acquisition_channel": 50, "gender": 20, "age_group": 20},
    ),
    "products": TableRules(
        ranges={"cogs": _NON_NEGATIVE},
        max_length={"product_name": 255, "category": 100, "subcategory": 100},
    ),
    "shop_orders": TableRules(
        foreign_keys=(_fk("shop_orders", "customer_id", "customers"),),
        not_null=("customer_id", "gross_revenue", "discount_amount", "net_revenue", "shipping_cost", "payment_fee"),
        ranges={
            "gross_revenue": _NON_NEGATIVE,
            "discount_amount": _NON_NEGATIVE,
            "net_revenue": _NON_NEGATIVE,
            "shipping_cost": _NON_NEGATIVE,
            "payment_fee": _NON_NEGATIVE,
        },
        max_length={"region": 100, "channel": 50, "order_status": 50},
    ),
    "order_items": TableRules(
        foreign_keys=(_fk("order_items", "order_id", "shop_orders"), _fk("order_items", "product_id", "products")),
        not_null=("order_id", "product_id"),
        ranges={
            "quantity": _POSITIVE,
            "unit_price": _NON_NEGATIVE,
            "discount_amount": _NON_NEGATIVE,
            "total_price": _NON_NEGATIVE,
        },
    ),
    "refunds": TableRules(
        foreign_keys=(_fk("refunds", "order_id", "shop_orders"), _fk("refunds", "product_id", "products")),
        not_null=("order_id", "product_id"),
        ranges={"refund_amount": _POSITIVE},
        max_length={"reason": 255},
    ),
    "discounts": TableRules(
        foreign_keys=(_fk("discounts", "order_item_id", "order_items"),),
        not_null=("order_item_id", "discount_rate"),
        ranges={"discount_rate": (0.0, True, 1.0)},
        max_length={"discount_type": 50, "campaign_name": 100},
    ),
    "customer_support_tickets": TableRules(
        foreign_keys=(_fk("customer_support_tickets", "customer_id", "customers"),),
        not_null=("customer_id",),
    ),
}


def key_column(name: str) -> str:
    return TABLE_COLUMNS[name][0][0]


def column_names(name: str) -> list[str]:
    return [c for c, _ in TABLE_COLUMNS[name]]


def spark_type(ddl: str) -> DataType:
    """Spark type of one of the DDL names used in ``TABLE_COLUMNS``."""
    simple = {"bigint": LongType(), "int": IntegerType(), "date": DateType(), "string": StringType()}
    if ddl in simple:
        return simple[ddl]
    precision, scale = ddl[len("decimal(") : -1].split(",")
    return DecimalType(int(precision), int(scale))


def schema_of(name: str) -> StructType:
    return StructType([StructField(c, spark_type(t), True) for c, t in TABLE_COLUMNS[name]])


def type_of(name: str, column: str) -> str:
    return dict(TABLE_COLUMNS[name])[column]


# Sizes that the shop's database declares for its text and decimal columns.
DECLARED_SIZES: dict[str, dict[str, str]] = {
    "customers": {
        "segment": "varchar(50)", "country": "varchar(100)", "acquisition_channel": "varchar(50)",
        "gender": "varchar(20)", "age_group": "varchar(20)",
    },
    "products": {
        "product_name": "varchar(255)", "category": "varchar(100)", "subcategory": "varchar(100)", "cogs": "decimal(10,2)",
    },
    "shop_orders": {
        "region": "varchar(100)", "channel": "varchar(50)", "gross_revenue": "decimal(12,2)", "discount_amount": "decimal(12,2)",
        "net_revenue": "decimal(12,2)", "shipping_cost": "decimal(10,2)", "payment_fee": "decimal(10,2)", "order_status": "varchar(50)",
    },
    "order_items": {"unit_price": "decimal(10,2)", "discount_amount": "decimal(10,2)", "total_price": "decimal(10,2)"},
    "refunds": {"refund_amount": "decimal(10,2)", "reason": "varchar(255)"},
    "discounts": {"discount_type": "varchar(50)", "campaign_name": "varchar(100)", "discount_rate": "decimal(5,4)"},
}
