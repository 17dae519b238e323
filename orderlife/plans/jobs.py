"""Jobs: each takes a session and an input folder of raw tables and returns a DataFrame.

Analysis jobs build the lifecycle fact lazily from the raw tables, so Spark
plans the whole query at once (column pruning and filters reach the Parquet
scans). Jobs whose purpose is to store a table write it to the warehouse for
that input folder, replacing any previous copy, and return the stored table.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlife.operators import aftersales, campaigns, churn_risk, cleaning, customer_months, dimensions, fact as fact_ops, journeys, quality, retention, rfm, value
from orderlife.plans import pipeline
from orderlife.streaming import orders as streams
from orderlife.sources.raw import RawTables, table_path
from orderlife.sources.schemas import DECLARED_SIZES, RAW_TABLES
from orderlife.sources.store import Warehouse


def raw_tables(spark: SparkSession, data_dir: str) -> RawTables:
    """Lazy access to the seven raw tables of ``data_dir``."""
    return RawTables(spark, data_dir)


def lifecycle_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lifecycle fact over the raw tables of ``data_dir`` (lazy, not stored)."""
    raw = raw_tables(spark, data_dir)
    return fact_ops.build_fact(raw.orders, raw.customers, raw.items, raw.products)


def staged_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged customers (lazy): repeats removed, signup dates repaired, labels cleaned."""
    raw = raw_tables(spark, data_dir)
    return cleaning.stage_customers(raw.customers, raw.orders)


# ---- staging and quality -------------------------------------------------


def apply_column_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw orders with any missing defaulted money column added as 0; present columns unchanged."""
    return raw_tables(spark, data_dir).orders


def audit_raw_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violation counts of key, reference, required-value, range and length rules over the raw tables."""
    raw = raw_tables(spark, data_dir)
    return quality.audit_raw_tables({name: raw[name] for name in RAW_TABLES})


def stage_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store staged customers, replacing the previous copy, and return the stored table."""
    return pipeline.open_step(spark, data_dir, "stage").write(staged_customers(spark, data_dir), "stg_customers")


def stage_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store staged orders (repeats removed, channel and status cleaned), replacing the previous copy."""
    staged = cleaning.stage_orders(raw_tables(spark, data_dir).orders)
    return pipeline.open_step(spark, data_dir, "stage").write(staged, "stg_orders")


def stage_discounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store staged discounts with a campaign name on every row, replacing the previous copy."""
    staged = cleaning.stage_discounts(raw_tables(spark, data_dir).discounts)
    return pipeline.open_step(spark, data_dir, "stage").write(staged, "stg_discounts")


def stage_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store staged tickets (repeats removed, type normalised, resolved parsed), replacing the previous copy."""
    staged = cleaning.stage_tickets(raw_tables(spark, data_dir).tickets)
    return pipeline.open_step(spark, data_dir, "stage").write(staged, "stg_tickets")


def quarantine_bad_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store clean and quarantined raw orders side by side; return the quarantined rows with their reasons."""
    raw = raw_tables(spark, data_dir)
    wh = Warehouse.for_input(spark, data_dir)
    tagged = quality.order_rule_reasons(raw.customers.select("customer_id").distinct(), raw.orders)
    stored = wh.write(tagged, "orders_screened")
    wh.write(stored.where(F.size("reasons") == 0).drop("reasons"), "orders_clean")
    return wh.write(stored.where(F.size("reasons") > 0), "orders_quarantine")


def ticket_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store loadable and rejected raw tickets side by side; return the rejected rows with their first reason."""
    raw = raw_tables(spark, data_dir)
    wh = Warehouse.for_input(spark, data_dir)
    tagged = wh.write(quality.ticket_reason(raw.customers.select("customer_id").distinct(), raw.tickets), "tickets_screened")
    wh.write(tagged.where(F.col("reason").isNull()).drop("reason"), "tickets_loaded")
    return wh.write(tagged.where(F.col("reason").isNotNull()), "tickets_rejected")


def orders_before_signup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw orders dated before their customer's raw signup date."""
    raw = raw_tables(spark, data_dir)
    return quality.orders_before_signup(raw.orders, raw.customers)


def orphaned_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw orders whose customer is NULL or unknown."""
    raw = raw_tables(spark, data_dir)
    return quality.orphaned_orders(raw.orders, raw.customers)


def critical_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count NULL order dates, customer ids and statuses in the raw orders."""
    return quality.critical_nulls(raw_tables(spark, data_dir).orders)


def status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency of each raw status spelling, largest first."""
    return quality.status_counts(raw_tables(spark, data_dir).orders)


def order_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last raw order date."""
    return quality.order_date_range(raw_tables(spark, data_dir).orders)


def same_day_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer-days with more than one raw order row, for review."""
    return quality.same_day_orders(raw_tables(spark, data_dir).orders)


def signup_repair_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers whose signup date the staging repair moves, with old and new dates."""
    raw = raw_tables(spark, data_dir)
    return quality.signup_repair_report(raw.customers, raw.orders)


def status_mapping_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw status spelling with its cleaned value and whether it counts as completed."""
    return quality.status_mapping_report(raw_tables(spark, data_dir).orders)


def fact_dropped_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers with completed orders who drop out of the fact for lack of a usable order line."""
    raw = raw_tables(spark, data_dir)
    return fact_ops.fact_dropped_customers(raw.orders, raw.customers, raw.items, raw.products)


# ---- fact -----------------------------------------------------------------


def build_fact_customer_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the lifecycle fact from the raw tables and store it, replacing the previous copy."""
    return pipeline.store_fact(pipeline.open_step(spark, data_dir, "fact"), raw_tables(spark, data_dir))


def preview_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten fact rows with the smallest order_id, for a person to inspect."""
    return fact_ops.preview_fact(lifecycle_fact(spark, data_dir))


def dominant_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category of each order's single most valuable line."""
    raw = raw_tables(spark, data_dir)
    return fact_ops.dominant_category(raw.items, raw.products)


def customer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per fact customer with order count, dates, lifetime value, cohort and time to second order."""
    return fact_ops.customer_summary(lifecycle_fact(spark, data_dir))


# ---- analyses -----------------------------------------------------------------


def _on_fact(fn):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return fn(lifecycle_fact(spark, data_dir))

    job.__name__ = fn.__name__
    job.__doc__ = fn.__doc__
    return job


one_and_done_rate = _on_fact(retention.one_and_done_rate)
retention_windows = _on_fact(retention.retention_windows)
cohort_repeat_rate = _on_fact(retention.cohort_repeat_rate)
second_purchase_distribution = _on_fact(retention.second_purchase_distribution)
avg_days_to_second_order = _on_fact(retention.avg_days_to_second_order)
order_number_churn = _on_fact(retention.order_number_churn)
cohort_return_rates = _on_fact(retention.cohort_return_rates)
churn_by_first_category = _on_fact(retention.churn_by_first_category)
retention_by_region = _on_fact(retention.retention_by_region)
one_and_done_by_channel = _on_fact(retention.one_and_done_by_channel)
second_order_gap_signal = _on_fact(retention.second_order_gap_signal)
retention_by_month = _on_fact(retention.retention_by_month)
churn_by_order_number = _on_fact(retention.churn_by_order_number)
cohort_retention = _on_fact(retention.cohort_retention)
order_funnel = _on_fact(retention.order_funnel)
cohort_maturity = _on_fact(retention.cohort_maturity)
approx_one_and_done_by_channel = _on_fact(retention.approx_one_and_done_by_channel)
ltv_by_loyalty = _on_fact(value.ltv_by_loyalty)
ltv_payoff_curve = _on_fact(value.ltv_payoff_curve)
ltv_by_order_bucket = _on_fact(value.ltv_by_order_bucket)
kpi_summary = _on_fact(value.kpi_summary)
reengagement_audience = _on_fact(value.reengagement_audience)
rfm_segments = _on_fact(rfm.rfm_segments)
rfm_customer_scores = _on_fact(rfm.rfm_customer_scores)
segment_migration = _on_fact(rfm.segment_migration)
channel_reallocation_value = _on_fact(campaigns.channel_reallocation_value)
second_order_curve = _on_fact(journeys.second_order_curve)
cohort_ltv_curve = _on_fact(journeys.cohort_ltv_curve)


def purchase_path_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers and mean lifetime value by the categories of their first three orders."""
    return journeys.purchase_path_value(lifecycle_fact(spark, data_dir), dominant_category(spark, data_dir))


def churn_by_first_experience(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-order share of customers with and without a refund or support ticket soon after their first order."""
    raw = raw_tables(spark, data_dir)
    return journeys.churn_by_first_experience(lifecycle_fact(spark, data_dir), raw.refunds, cleaning.stage_tickets(raw.tickets))


def churn_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's chance of not ordering in the next 90 days, learned from earlier purchase history."""
    raw = raw_tables(spark, data_dir)
    return churn_risk.churn_risk_scores(raw.orders, raw.customers)


def rfm_segment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored rows per segment of the order-weighted RFM table."""
    return rfm.rfm_segment_counts(rfm.rfm_segments(lifecycle_fact(spark, data_dir)))


def channel_rfm_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order-weighted RFM rows per acquisition channel and segment."""
    scored = rfm.rfm_segments(lifecycle_fact(spark, data_dir))
    return rfm.channel_rfm_breakdown(scored, staged_customers(spark, data_dir))


def channel_rfm_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Acquisition channel by segment matrix of the order-weighted RFM rows."""
    return rfm.channel_rfm_matrix(channel_rfm_breakdown(spark, data_dir))


def rfm_segment_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers, share and mean lifetime value of each per-customer RFM segment."""
    return rfm.rfm_segment_profile(rfm.rfm_customer_scores(lifecycle_fact(spark, data_dir)))


def rfm_quartile_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value range of each per-customer RFM tile."""
    return rfm.rfm_quartile_boundaries(rfm.rfm_customer_scores(lifecycle_fact(spark, data_dir)))


def approx_rfm_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate cut points straight from per-customer values; no exact scoring or sort."""
    return rfm.approx_rfm_boundaries(fact_ops.customer_rows(lifecycle_fact(spark, data_dir)))


def segment_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Win-back and nurture campaign lists from the per-customer RFM segments."""
    scores = rfm.rfm_customer_scores(lifecycle_fact(spark, data_dir))
    return value.segment_audience(scores, staged_customers(spark, data_dir))


def campaign_test_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each campaign customer's test group: a tenth of every campaign and channel is held back as control."""
    return campaigns.campaign_test_groups(segment_audience(spark, data_dir))


def revenue_opportunity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated revenue from converting campaign audiences into returning customers."""
    scores = rfm.rfm_customer_scores(lifecycle_fact(spark, data_dir))
    return value.revenue_opportunity(value.customer_kpis(scores), scores)


def channel_loyalty_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each channel's one-order share against the best channel's."""
    return retention.channel_loyalty_gap(retention.one_and_done_by_channel(lifecycle_fact(spark, data_dir)))


def dim_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer dimension: distinct staged customers, buyers or not."""
    return dimensions.dim_customers(staged_customers(spark, data_dir))


def dim_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product dimension: distinct products."""
    return dimensions.dim_products(raw_tables(spark, data_dir).products)


def dim_date(spark: SparkSession, data_dir: str, start: date | None = None, end: date | None = None) -> DataFrame:
    """Date dimension from ``start`` to ``end``, by default the fact's first and last order date."""
    return dimensions.dim_date_for(lifecycle_fact(spark, data_dir), start, end)


def approx_monthly_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct buyers of completed orders per calendar month."""
    return dimensions.approx_monthly_active_customers(raw_tables(spark, data_dir).orders)


# Each question's answer from the fact, and the column that tells its rows apart.
LIFECYCLE_ANSWERS = {
    "one_and_done_rate": (retention.one_and_done_rate, None),
    "retention_windows": (retention.retention_windows, None),
    "cohort_repeat_rate": (retention.cohort_repeat_rate, "cohort_month"),
    "second_purchase_distribution": (retention.second_purchase_distribution, "periods"),
    "avg_days_to_second_order": (retention.avg_days_to_second_order, None),
    "order_number_churn": (retention.order_number_churn, "order_number"),
    "cohort_return_rates": (retention.cohort_return_rates, "cohort_month"),
    "churn_by_first_category": (retention.churn_by_first_category, "first_order_category"),
    "retention_by_region": (retention.retention_by_region, "region"),
    "rfm_segment_counts": (lambda fact: rfm.rfm_segment_counts(rfm.rfm_segments(fact)), "customer_segment"),
    "ltv_by_loyalty": (value.ltv_by_loyalty, "loyalty_segment"),
    "second_order_gap_signal": (retention.second_order_gap_signal, None),
    "one_and_done_by_channel": (retention.one_and_done_by_channel, "acquisition_channel"),
    "ltv_payoff_curve": (value.ltv_payoff_curve, "order_bucket"),
}


def lifecycle_answers(spark: SparkSession, data_dir: str, analyses: Iterable[str] = tuple(LIFECYCLE_ANSWERS)) -> DataFrame:
    """Build and store the fact once, answer ``analyses`` from it, store each answer, and return all in long form.

    One row per answer row and column: (analysis, row_key, measure, value).
    """
    fact = build_fact_customer_orders(spark, data_dir)
    wh = Warehouse.for_input(spark, data_dir)
    parts = []
    for name in analyses:
        answer, key = LIFECYCLE_ANSWERS[name]
        rows = wh.write(answer(fact), name)
        measures = [F.struct(F.lit(c).alias("measure"), F.col(c).cast("decimal(22,2)").alias("value")) for c in rows.columns if c != key]
        row_key = (F.col(key) if key else F.lit(None)).cast("string")
        parts.append(rows.select(F.lit(name).alias("analysis"), row_key.alias("row_key"), F.inline(F.array(*measures))))
    return reduce(DataFrame.unionByName, parts)


def audit_type_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """How close texts and decimals of each raw table come to their column's declared size, and how many exceed it."""
    tables = {name: spark.read.parquet(table_path(data_dir, name)) for name in DECLARED_SIZES}
    return reduce(DataFrame.unionByName, [quality.audit_type_bounds(df, name) for name, df in tables.items()])


def reconcile_order_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders whose net revenue, the basis of lifetime value, does not agree with their lines, and lines without an order."""
    raw = raw_tables(spark, data_dir)
    return quality.reconcile_order_revenue(raw.orders, raw.items)


# ---- stored pipeline ------------------------------------------------------------


def ingest_raw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store each raw input under its declared schema and report rows, distinct keys and NULL keys."""
    return pipeline.ingest_raw_files(spark, data_dir, pipeline.open_step(spark, data_dir, "ingest"))


def publish_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the three dimensions and six marts for reporting as one release and report their row counts."""
    wh = pipeline.open_step(spark, data_dir, "stage")
    customers = wh.write(staged_customers(spark, data_dir), "stg_customers")
    raw = raw_tables(spark, data_dir)
    return pipeline.publish_star_schema(wh, pipeline.store_fact(wh, raw), customers, raw.products)


def update_cohort_retention(spark: SparkSession, data_dir: str, wh: Warehouse | None = None) -> DataFrame:
    """Add the orders of ``data_dir`` to the stored months in which customers bought; return cohort retention over all orders added so far.

    ``wh`` holds the stored months, by default the warehouse of ``data_dir``. Past orders are not read, and adding orders again changes nothing.
    """
    raw, wh = raw_tables(spark, data_dir), wh or Warehouse.for_input(spark, data_dir)
    bought = customer_months.customer_months(raw.orders, raw.customers, raw.items, raw.products)
    if wh.exists("customer_months/_published"):
        bought = customer_months.merge_months(wh.released("customer_months").read("months"), bought)
    release = wh.new_release("customer_months")
    stored = release.write(bought, "months")
    wh.publish("customer_months", release)
    return customer_months.cohort_retention_of_months(stored)


def lifecycle_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the stored batch from raw files to the star schema, resuming after a stop; return the stored fact."""
    return pipeline.lifecycle_full_refresh(spark, data_dir, Warehouse.for_input(spark, data_dir))


# ---- streaming ---------------------------------------------------------------------


def _stream_dirs(spark: SparkSession, data_dir: str, name: str) -> tuple[str, str]:
    wh = Warehouse.for_input(spark, data_dir)
    return wh.path(f"streams/{name}/out"), wh.path(f"streams/{name}/checkpoint")


def _orders_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return streams.read_stream(spark, f"{data_dir}/shop_orders*.parquet", "shop_orders")


def streaming_order_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep staged orders current from raw order files as they arrive; return the stored table."""
    out, ck = _stream_dirs(spark, data_dir, "order_ingest")
    streams.ingest_orders(_orders_stream(spark, data_dir), out, ck)
    return spark.read.parquet(out)


def streaming_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running count of each raw status spelling over arriving order files."""
    out, ck = _stream_dirs(spark, data_dir, "status_counts")
    streams.running_status_counts(_orders_stream(spark, data_dir), out, ck)
    return spark.read.parquet(out).select("order_status", "count")


def streaming_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running daily completed orders, buyers and revenue over arriving order files."""
    out, ck = _stream_dirs(spark, data_dir, "daily_revenue")
    streams.running_daily_revenue(_orders_stream(spark, data_dir), out, ck)
    return streams.read_daily_revenue(spark, out)


def streaming_fact_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the lifecycle fact current as order files arrive, rebuilding only touched customers."""
    out, ck = _stream_dirs(spark, data_dir, "fact_refresh")
    raw = raw_tables(spark, data_dir)
    streams.refresh_fact(_orders_stream(spark, data_dir), raw.customers, raw.items, raw.products, out, ck)
    return streams.read_fact(spark, out)


def streaming_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a new release of the star schema for the orders that have arrived; return its cohort retention.

    A stop at any point leaves the last release as it is, and the next run goes on from the last order file taken in.
    """
    out, ck = _stream_dirs(spark, data_dir, "star_schema")
    raw, wh = raw_tables(spark, data_dir), Warehouse(spark, out)
    streams.refresh_fact(_orders_stream(spark, data_dir), raw.customers, raw.items, raw.products, out, ck)
    customers = cleaning.stage_customers(raw.customers, streams.read_arrived_orders(spark, out))
    pipeline.publish_star_schema(wh, streams.read_fact(spark, out), wh.write(customers, "stg_customers"), raw.products)
    return pipeline.read_star_schema(wh)["cohort_retention"]


def streaming_reengagement_triggers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers due a re-engagement message as order files arrive, and whether they came back."""
    out, ck = _stream_dirs(spark, data_dir, "reengagement_triggers")
    streams.collect_first_days(_orders_stream(spark, data_dir), out, ck)
    return streams.reengagement_triggers(spark, out)


def streaming_ticket_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load arriving ticket files, quarantining rows that cannot be loaded; return the rejected rows."""
    out, ck = _stream_dirs(spark, data_dir, "ticket_quarantine")
    tickets = streams.read_stream(spark, f"{data_dir}/customer_support_tickets*.parquet", "customer_support_tickets")
    streams.quarantine_tickets(tickets, raw_tables(spark, data_dir).customers, out, ck)
    return streams.read_rejected_tickets(spark, out)


def discount_campaign_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeat-purchase rate of customers whose first order had a campaign discount, against the rest."""
    raw = raw_tables(spark, data_dir)
    return value.discount_campaign_lift(
        lifecycle_fact(spark, data_dir), raw.items, cleaning.stage_discounts(raw.discounts)
    )


def customer_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per fact customer: net revenue less product cost (quantity x cogs), shipping and payment fees."""
    raw = raw_tables(spark, data_dir)
    return value.customer_margin(lifecycle_fact(spark, data_dir), raw.items, raw.products)


# ---- after-sales ---------------------------------------------------------------------


def refund_rate_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines, refunds and refunded value per product category."""
    raw = raw_tables(spark, data_dir)
    return aftersales.refund_rate_by_category(raw.items, raw.products, raw.refunds)


def ticket_resolution_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tickets, resolved share and mean days to resolve per cleaned ticket type."""
    return aftersales.ticket_resolution_by_type(cleaning.stage_tickets(raw_tables(spark, data_dir).tickets))
