"""Data-quality audits, validation counts and quarantines over the raw tables.

These report problems rather than stop a load. Counts include repeated rows, and
nothing is collected to the driver.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlife.functions import count_true
from orderlife.operators.cleaning import FALSE_WORDS, TRUE_WORDS, clean_status, drop_copies, stage_customers
from orderlife.sources.schemas import DECLARED_SIZES, RULES, TABLE_COLUMNS, key_column, spark_type

ORDER_AMOUNTS = ("gross_revenue", "discount_amount", "net_revenue", "shipping_cost", "payment_fee")
ORDER_TEXT_LIMIT = 50


def _range_violation(col: str, low: float, exclusive: bool, high: float | None) -> Column:
    c = F.col(col)
    bad = (c <= F.lit(low)) if exclusive else (c < F.lit(low))
    if high is not None:
        bad = bad | (c > F.lit(high))
    return c.isNotNull() & bad


def _row_checks(name: str) -> list[tuple[str, Column]]:
    """Rules of table ``name`` that a row breaks or keeps by itself, with the condition that breaks them."""
    rules = RULES[name]
    return [
        *((f"not_null:{c}", F.col(c).isNull()) for c in rules.not_null),
        *((f"range:{c}", _range_violation(c, *bounds)) for c, bounds in rules.ranges.items()),
        *((f"length:{c}", F.length(F.col(c)) > F.lit(n)) for c, n in rules.max_length.items()),
    ]


def audit_raw_tables(tables: dict[str, DataFrame]) -> DataFrame:
    """Violations of key, reference, required-value, range and length rules, per (table, rule).

    Zero counts are reported too. ``tables`` maps each raw table name to its DataFrame.

    Each table is read once. A row sends its key, and every key of another table that it refers to, to the table that owns the
    key. One grouping by owner and key then tells which keys repeat and which references find none. A broken rule of the row itself is
    sent as an absent key to an owner of its own, so the same grouping counts it.
    """
    references: dict[str, list[tuple[str, str]]] = {name: [] for name in RULES}
    for name, rules in RULES.items():
        for fk in rules.foreign_keys:
            references[fk.parent].append((name, fk.column))
    names = [(name, 0, name, "primary_key") for name in RULES]
    sent = []
    for name in RULES:
        entries = [F.struct(F.lit(name).alias("owner"), F.col(key_column(name)).alias("key"), F.lit(0).alias("role"))]
        for fk in RULES[name].foreign_keys:
            role = 1 + references[fk.parent].index((name, fk.column))
            names.append((fk.parent, role, name, f"foreign_key:{fk.column}"))
            reference = F.struct(F.lit(fk.parent).alias("owner"), F.col(fk.column).alias("key"), F.lit(role).alias("role"))
            entries.append(F.when(F.col(fk.column).isNotNull(), reference))
        for rule, broken in _row_checks(name):
            names.append((f"{name} {rule}", 0, name, rule))
            entries.append(F.when(broken, F.struct(F.lit(f"{name} {rule}").alias("owner"), F.lit(None).cast("bigint").alias("key"), F.lit(0).alias("role"))))
        sent.append(tables[name].select(F.inline(F.array_compact(F.array(*entries)))))
    roles = range(1 + max(map(len, references.values())))
    keys = reduce(DataFrame.unionAll, sent).groupBy("owner", "key").agg(*[F.count_if(F.col("role") == role).alias(f"n{role}") for role in roles])
    broken = [F.when(F.col("key").isNull() | (F.col("n0") > 1), F.col("n0")), *[F.when(F.col("n0") == 0, F.col(f"n{role}")) for role in roles[1:]]]
    found = keys.groupBy("owner").agg(*[F.sum(column).alias(f"n{role}") for role, column in zip(roles, broken)])
    every = keys.sparkSession.createDataFrame(names, "owner string, role int, table_name string, rule string")
    violations = F.coalesce(F.get(F.array(*[f"n{role}" for role in roles]), F.col("role")), F.lit(0))
    return every.join(found, "owner", "left").select("table_name", "rule", violations.alias("violations"))


def orders_before_signup(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Raw orders dated strictly before their customer's raw signup date (any status, repeats counted)."""
    # One signup per customer, so an order counts once however often its customer row repeats.
    signups = customers.where(F.col("signup_date").isNotNull()).groupBy("customer_id").agg(
        F.min("signup_date").alias("_signup")
    )
    early = orders.join(signups, "customer_id").where(F.col("order_date") < F.col("_signup"))
    return early.agg(F.count("*").cast("bigint").alias("orders_before_signup"))


def orphaned_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Raw orders whose customer_id is NULL or matches no customer."""
    known = customers.select("customer_id").distinct()
    return orders.join(known, "customer_id", "left_anti").agg(F.count("*").cast("bigint").alias("orphaned_orders"))


def critical_nulls(orders: DataFrame) -> DataFrame:
    """NULL counts of order_date, customer_id and order_status over raw orders."""
    return orders.agg(
        count_true(F.col("order_date").isNull()).alias("null_order_date"),
        count_true(F.col("customer_id").isNull()).alias("null_customer_id"),
        count_true(F.col("order_status").isNull()).alias("null_order_status"),
    )


def status_counts(orders: DataFrame) -> DataFrame:
    """Frequency of each raw status spelling (exact, NULL as its own value), largest first."""
    return orders.groupBy("order_status").agg(F.count("*").alias("count")).orderBy(
        F.desc("count"), F.asc_nulls_first("order_status")
    )


def order_date_range(orders: DataFrame) -> DataFrame:
    """First and last non-NULL order date."""
    return orders.agg(F.min("order_date").alias("earliest"), F.max("order_date").alias("latest"))


def same_day_orders(orders: DataFrame) -> DataFrame:
    """Customer-days held by more than one raw order row, largest first; nothing is removed."""
    return (
        orders.groupBy("customer_id", "order_date")
        .agg(F.count("*").alias("order_count"))
        .where(F.col("order_count") > 1)
        .orderBy(F.desc("order_count"), "customer_id", "order_date")
    )


def signup_repair_report(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Customers whose signup date the staging repair moves to an earlier first order."""
    raw = customers.select("customer_id", F.col("signup_date").alias("old_signup_date")).distinct()
    staged = stage_customers(customers, orders).select("customer_id", F.col("signup_date").alias("new_signup_date"))
    return (
        raw.join(staged, "customer_id")
        .where(F.col("old_signup_date") != F.col("new_signup_date"))
        .select(
            "customer_id",
            "old_signup_date",
            "new_signup_date",
            F.datediff("old_signup_date", "new_signup_date").cast("int").alias("days_moved"),
        )
    )


def status_mapping_report(orders: DataFrame) -> DataFrame:
    """Each raw status spelling, its cleaned value, whether it counts as completed, and its distinct orders."""
    per_value = drop_copies(orders, ["order_id"]).groupBy("order_status").agg(F.count("*").alias("rows"))
    cleaned = clean_status("order_status")
    return per_value.select(
        F.col("order_status").alias("raw_status"),
        cleaned.alias("cleaned_status"),
        F.coalesce(cleaned == F.lit("Completed"), F.lit(False)).alias("is_completed"),
        "rows",
    ).orderBy(F.desc("rows"), F.asc_nulls_first("raw_status"))


def order_rule_reasons(known_customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Raw orders with ``reasons``: the list of order rules each row breaks (empty if none).

    ``known_customers`` holds the distinct valid customer_id values. Both joins keep ids alone in memory and let the whole
    orders pass by; a sort-merge join would sort them.
    """
    repeated = orders.groupBy("order_id").count().where("count > 1").select("order_id", F.lit(True).alias("_repeated"))
    known = known_customers.select("customer_id", F.lit(True).alias("_known"))
    amounts = [F.col(c) for c in ORDER_AMOUNTS]
    checks = [
        ("duplicate_key", F.col("_repeated")),
        ("null_customer", F.col("customer_id").isNull()),
        ("unknown_customer", F.col("customer_id").isNotNull() & F.col("_known").isNull()),
        ("null_date", F.col("order_date").isNull()),
        ("null_status", F.col("order_status").isNull()),
        ("null_amount", reduce(lambda a, b: a | b, [c.isNull() for c in amounts])),
        ("negative_amount", reduce(lambda a, b: a | b, [F.coalesce(c < 0, F.lit(False)) for c in amounts])),
        (
            "too_long",
            F.coalesce(F.length("channel") > ORDER_TEXT_LIMIT, F.lit(False))
            | F.coalesce(F.length("order_status") > ORDER_TEXT_LIMIT, F.lit(False)),
        ),
    ]
    flagged = orders.join(repeated.hint("shuffle_hash"), "order_id", "left").join(known.hint("shuffle_hash"), "customer_id", "left")
    reasons = F.filter(
        F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(code)) for code, cond in checks]),
        lambda x: x.isNotNull(),
    )
    return flagged.select(*orders.columns, reasons.alias("reasons"))


TICKET_REASONS = ("unknown_customer", "bad_resolved", "negative_days")


def ticket_reason(known_customers: DataFrame, tickets: DataFrame) -> DataFrame:
    """Raw tickets with ``reason``: the first rule each row breaks, NULL when it loads cleanly."""
    known = known_customers.select("customer_id", F.lit(True).alias("_known"))
    flag = F.lower(F.trim(F.col("resolved")))
    bad_resolved = F.col("resolved").isNotNull() & ~F.coalesce(flag.isin(*TRUE_WORDS, *FALSE_WORDS), F.lit(False))
    reason = (
        F.when(F.col("_known").isNull(), F.lit("unknown_customer"))
        .when(bad_resolved, F.lit("bad_resolved"))
        .when(F.coalesce(F.col("resolution_days") < 0, F.lit(False)), F.lit("negative_days"))
    )
    cols = tickets.columns
    return tickets.join(known, "customer_id", "left").select(*cols, reason.alias("reason"))


def check_type_bounds(df: DataFrame, name: str) -> DataFrame:
    """Per declared column of table ``name``: values present in the input that do not fit the declared type.

    ``df`` is the input as read, before conforming (for example CSV read as
    text). A value counts when it is not NULL but casting it to the declared
    type (bigint, int, date, decimal(p,s)) gives NULL, as for an unreadable date
    or an amount with too many digits. One pass over the table.
    """
    checks = [
        (col, F.col(col).isNotNull() & F.col(col).try_cast(spark_type(ddl)).isNull())
        for col, ddl in TABLE_COLUMNS[name]
        if col in df.columns and ddl != "string"
    ]
    if not checks:
        return df.sparkSession.createDataFrame([], "table_name string, column string, violations bigint")
    counts = df.agg(*[count_true(cond).alias(f"_c{i}") for i, (_, cond) in enumerate(checks)])
    stacked = F.explode(
        F.array(*[F.struct(F.lit(col).alias("column"), F.col(f"_c{i}").alias("violations")) for i, (col, _) in enumerate(checks)])
    )
    return counts.select(stacked.alias("_r")).select(
        F.lit(name).alias("table_name"), F.col("_r.column").alias("column"), F.col("_r.violations").cast("bigint").alias("violations")
    )


def audit_type_bounds(df: DataFrame, name: str) -> DataFrame:
    """Per text and decimal column of table ``name``: declared type, values, the widest one, and those that do not fit.

    ``df`` is the input as read, before any conversion. A text's width is its characters, a decimal's the digits before its
    point; a text that is no number has none. A column that the input lacks has no values. One pass over the table.
    """
    rows = []
    for column, declared in DECLARED_SIZES[name].items():
        value = F.col(column) if column in df.columns else F.lit(None).cast("string")
        sizes = [int(n) for n in re.findall(r"\d+", declared)]
        if declared.startswith("varchar"):
            width = F.char_length(value.cast("string"))
            too_wide = width > sizes[0]
        else:
            size = F.abs(value.try_cast("decimal(38,10)"))
            width = F.when(size < 1, 0).otherwise(F.char_length(F.floor(size).cast("string")))
            too_wide = F.round(size, sizes[1]) >= 10 ** (sizes[0] - sizes[1])
        rows.append(
            F.struct(
                F.lit(column).alias("column_name"), F.lit(declared).alias("declared_type"), F.count(value).alias("values_checked"),
                F.max(width).cast("int").alias("widest"), count_true(too_wide).alias("violations"),
            )
        )
    return df.agg(F.array(*rows).alias("_rows")).select(F.lit(name).alias("table_name"), F.inline("_rows"))


def reconcile_order_revenue(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Orders whose net revenue does not agree with their lines, and lines without an order.

    ``finding`` is the first that holds of ``no_order``, ``no_lines``, ``unpriced_lines`` (a line without a total) and
    ``mismatch``. Lines are summed per order before they meet the orders.
    """
    lines = items.groupBy("order_id").agg(
        F.count("*").alias("_lines"),
        F.sum("total_price").cast("decimal(22,2)").alias("lines_total"),
        F.count_if(F.col("total_price").isNull()).alias("_unpriced"),
    )
    known = drop_copies(orders.select("order_id", "net_revenue"), ["order_id"]).withColumn("_known", F.lit(True))
    difference = (F.col("net_revenue") - F.col("lines_total")).cast("decimal(22,2)")
    finding = (
        F.when(F.col("_known").isNull(), "no_order")
        .when(F.col("_lines").isNull(), "no_lines")
        .when(F.col("_unpriced") > 0, "unpriced_lines")
        .when(difference != 0, "mismatch")
    )
    return known.join(lines, "order_id", "full").withColumn("finding", finding).where("finding IS NOT NULL").select(
        "order_id", "finding", F.coalesce("_lines", F.lit(0)).alias("line_count"), "net_revenue", "lines_total", difference.alias("difference")
    )
