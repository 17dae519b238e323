"""Staging: turn raw tables into cleaned copies.

Every function is DataFrame -> DataFrame with the input's columns. Cleaning is
decided once on the raw value (never re-applied to a cleaned value), so a rerun
from raw gives the same table. Apart from removing identical repeats, which is
one shuffle, all cleaning is row-local and stays in whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlife.functions import title_case

COMPLETED = "Completed"

# Raw status spellings mapped as a whole before title casing.
STATUS_EXACT: dict[str, str] = {"cancel": "Cancelled", "Complete": "Completed"}

# Age-band spellings replaced exactly (no trimming, no case folding).
AGE_GROUP_EXACT: dict[str, str] = {"18_24": "18-24", "45plus": "45+"}

# Ticket types matched on the lower-cased, untrimmed value.
TICKET_TYPE_LOWER: dict[str, str] = {
    "shipping": "Shipping",
    "shipping issue": "Shipping",
    "refund": "Refund",
    "return": "Refund",
    "product query": "Product_query",
}

# Text booleans, compared after trimming and lower-casing.
TRUE_WORDS = ("t", "true", "y", "yes", "1")
FALSE_WORDS = ("f", "false", "n", "no", "0")

NO_CAMPAIGN = "No Campaign"


def drop_copies(df: DataFrame, key: list[str]) -> DataFrame:
    """Keep one row per ``key`` of a table whose rows equal in ``key`` are copies of one row.

    For such tables this equals ``distinct()``, but only the key is compared, so a
    query that uses a few columns reads and shuffles only those.
    """
    return df.dropDuplicates(key)


def _exact_then(col: Column, mapping: Mapping[str, str], otherwise: Column) -> Column:
    expr = None
    for raw, clean in mapping.items():
        expr = F.when(col == F.lit(raw), F.lit(clean)) if expr is None else expr.when(col == F.lit(raw), F.lit(clean))
    return otherwise if expr is None else expr.otherwise(otherwise)


def clean_status(col: Column | str, exact: Mapping[str, str] = STATUS_EXACT) -> Column:
    """Cleaned order status: exact spellings first, otherwise title case. NULL stays NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return _exact_then(c, exact, title_case(c))


def is_completed(col: Column | str) -> Column:
    """True when a raw status cleans to 'Completed' (NULL counts as false)."""
    return F.coalesce(clean_status(col) == F.lit(COMPLETED), F.lit(False))


def parse_flag(col: Column | str) -> Column:
    """Boolean from free-text yes/no values; NULL for anything unrecognised."""
    c = F.lower(F.trim(F.col(col) if isinstance(col, str) else col))
    return F.when(c.isin(*TRUE_WORDS), F.lit(True)).when(c.isin(*FALSE_WORDS), F.lit(False))


def repair_signup_dates(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Move signup_date back to the earliest order when any order (any status) precedes it.

    A NULL signup stays NULL. The earliest order date per customer is one
    aggregate with map-side partial aggregation, so a customer holding a large
    share of orders does not make one slow task.
    """
    first = orders.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.min("order_date").alias("_first_order")
    )
    cols = customers.columns
    return (
        customers.join(first, "customer_id", "left")
        .withColumn(
            "signup_date",
            F.when(F.col("_first_order") < F.col("signup_date"), F.col("_first_order")).otherwise(
                F.col("signup_date")
            ),
        )
        .select(cols)
    )


def clean_customer_labels(customers: DataFrame) -> DataFrame:
    """Title-case acquisition_channel and gender; fix the two age-band spellings."""
    age = F.col("age_group")
    return customers.withColumns(
        {
            "acquisition_channel": title_case("acquisition_channel"),
            "gender": title_case("gender"),
            "age_group": _exact_then(age, AGE_GROUP_EXACT, age),
        }
    )


def stage_customers(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Staged customers: identical repeats removed, signup repaired, labels cleaned."""
    return clean_customer_labels(repair_signup_dates(drop_copies(customers, ["customer_id"]), orders))


def clean_orders(orders: DataFrame) -> DataFrame:
    """Row-local order cleaning: title-case channel, normalise status spellings."""
    return orders.withColumns({"channel": title_case("channel"), "order_status": clean_status("order_status")})


def stage_orders(orders: DataFrame) -> DataFrame:
    """Staged orders: identical repeats removed, then channel and status cleaned."""
    return clean_orders(drop_copies(orders, ["order_id"]))


def stage_discounts(discounts: DataFrame) -> DataFrame:
    """Staged discounts: NULL campaign names become 'No Campaign'; '' stays."""
    return discounts.withColumn("campaign_name", F.coalesce(F.col("campaign_name"), F.lit(NO_CAMPAIGN)))


def clean_ticket_type(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    lowered = F.lower(c)
    expr = None
    for raw, clean in TICKET_TYPE_LOWER.items():
        cond = lowered == F.lit(raw)
        expr = F.when(cond, F.lit(clean)) if expr is None else expr.when(cond, F.lit(clean))
    return expr.otherwise(title_case(c))


def clean_tickets(tickets: DataFrame) -> DataFrame:
    """Row-local ticket cleaning: normalised ticket_type and a parsed resolved_flag."""
    return tickets.withColumns(
        {"ticket_type": clean_ticket_type("ticket_type"), "resolved_flag": parse_flag("resolved")}
    )


def stage_tickets(tickets: DataFrame) -> DataFrame:
    """Staged tickets: identical repeats removed, type normalised, resolved parsed."""
    return clean_tickets(drop_copies(tickets, ["ticket_id"]))
