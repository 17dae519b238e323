"""Structured Streaming jobs over raw files as they arrive.

Every job reads a folder into which raw files of one table are dropped
(or whose files match a pattern), runs until the files present have
been processed (``availableNow``), and can be stopped and restarted at any
time: progress lives in the checkpoint folder, and every write is either a
file-sink append (exactly once through the sink's log) or an overwrite of a
folder named by the micro-batch id, so a replayed batch replaces its own
output instead of adding to it.

Rows may arrive late and more than once. No day, customer or key is ever
closed: late rows update whatever they touch.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlife.operators.cleaning import clean_orders, clean_tickets, is_completed
from orderlife.operators.fact import FACT_COLUMNS, build_fact
from orderlife.operators.quality import ticket_reason
from orderlife.sources.raw import conform
from orderlife.sources.schemas import TABLE_COLUMNS, column_names, schema_of

DAY_ORDERS = "order_id long, customer_id long, net_revenue decimal(12,2), batch long, order_date date"
FIRST_DAYS = "customer_id long, order_date date, low_id long, high_id long, latest date, batch long"
DAILY_REVENUE = "completed_orders long, buyers long, net_revenue decimal(22,2), order_date date"


def read_stream(spark: SparkSession, path: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw table ``name`` as a stream of the files arriving under ``path``, conformed to its schema.

    ``path`` is a folder, or a pattern of files and folders, as when a table comes as files of its own or as one folder of parts.
    """
    reader = spark.readStream.schema(schema_of(name))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return conform(reader.parquet(path), name)


def _run(writer) -> None:
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()


def _batch_path(root: str, batch_id: int) -> str:
    return f"{root}/batch={batch_id}"


def _read_batches(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """All batch folders written under ``root`` (empty when none exists yet)."""
    try:
        return spark.read.parquet(root)
    except AnalysisException:
        return spark.createDataFrame([], schema + ", batch long")


def ingest_orders(stream: DataFrame, out_dir: str, checkpoint: str) -> None:
    """Keep staged orders current: drop repeats across all batches, clean each new row once.

    Deduplication is streaming state keyed by the whole raw row (no watermark,
    since rows may arrive weeks late); the file sink appends each new distinct
    row exactly once.
    """
    staged = clean_orders(stream.dropDuplicates())
    _run(
        staged.writeStream.format("parquet")
        .option("path", out_dir)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )


def running_status_counts(stream: DataFrame, out_dir: str, checkpoint: str) -> None:
    """Running count of each raw status spelling; every batch rewrites the small result table."""
    counts = stream.groupBy("order_status").agg(F.count("*").alias("count"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(out_dir)

    _run(counts.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(publish))


def running_daily_revenue(stream: DataFrame, out_dir: str, checkpoint: str) -> None:
    """Daily completed orders, buyers and revenue, updated whenever a (late) order arrives.

    Completed orders are appended per batch into day partitions; then only the days a batch touched are recomputed from the
    stored orders (partition pruning by day) and replaced in the daily table (dynamic partition overwrite). Repeated rows
    count once there, so the stream keeps no state. A replayed batch rewrites the same folders.
    """
    orders_dir = f"{out_dir}/_orders"
    daily_dir = f"{out_dir}/daily"
    completed = stream.where(is_completed("order_status") & F.col("order_date").isNotNull()).select(
        "order_id", "customer_id", "order_date", "net_revenue"
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # Each task gets a range of days, or a part of a busy day. Otherwise every task would write a file for every day.
        dealt = batch.repartitionByRange("order_date", "order_id")
        dealt.write.mode("overwrite").partitionBy("order_date").parquet(_batch_path(orders_dir, batch_id))
        # A batch may hold no completed order, and so leave a folder without files to infer the columns from.
        orders = spark.read.schema(DAY_ORDERS).parquet(orders_dir)
        days = orders.where(F.col("batch") == batch_id).select("order_date").distinct()
        stored = orders.join(F.broadcast(days), "order_date", "left_semi")
        daily = stored.dropDuplicates(["order_id", "customer_id", "order_date", "net_revenue"]).groupBy("order_date").agg(
            F.count_distinct("order_id").alias("completed_orders"),
            F.count_distinct("customer_id").alias("buyers"),
            F.sum("net_revenue").cast("decimal(22,2)").alias("net_revenue"),
        )
        daily.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("order_date").parquet(
            daily_dir
        )

    _run(completed.writeStream.outputMode("append").option("checkpointLocation", checkpoint).foreachBatch(publish))


def read_daily_revenue(spark: SparkSession, out_dir: str) -> DataFrame:
    daily = spark.read.schema(DAILY_REVENUE).parquet(f"{out_dir}/daily")
    return daily.select(
        F.col("order_date").cast("date").alias("order_date"),
        F.col("completed_orders").cast("bigint"),
        F.col("buyers").cast("bigint"),
        F.col("net_revenue").cast("decimal(22,2)"),
    )


def refresh_fact(
    stream: DataFrame, customers: DataFrame, items: DataFrame, products: DataFrame, out_dir: str, checkpoint: str
) -> None:
    """Keep the lifecycle fact current as orders arrive.

    A new order can change every fact row of its customer, and none of anyone
    else. Each batch stores its orders, computes the fact of the customers in
    them from their whole history, and stores it as those customers' newest
    version. A replayed batch replaces its own version. Repeated rows count
    once in the fact, so the stream keeps no state.
    """
    orders_dir = f"{out_dir}/_orders"

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(_batch_path(orders_dir, batch_id))
        stored = batch.sparkSession.read.parquet(orders_dir).where("customer_id IS NOT NULL")
        arrived, earlier = stored.where(F.col("batch") == batch_id), stored.where(F.col("batch") < batch_id)
        # Only earlier orders are looked up by customer: those of this batch all belong to its customers.
        history = arrived.union(earlier.join(arrived.select("customer_id").distinct(), "customer_id", "left_semi").select(stored.columns))
        fact = build_fact(history, customers, items, products)
        fact.write.mode("overwrite").parquet(_batch_path(f"{out_dir}/fact", batch_id))

    _run(stream.writeStream.outputMode("append").option("checkpointLocation", checkpoint).foreachBatch(publish))


def read_arrived_orders(spark: SparkSession, out_dir: str) -> DataFrame:
    """The raw orders that ``refresh_fact`` has taken in, repeats included."""
    return spark.read.parquet(f"{out_dir}/_orders").select(column_names("shop_orders"))


def read_fact(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current fact: the newest version of each customer's rows.

    Rows of the last batch are current as they are; only older ones are compared with their customer's newest version.
    """
    versions = spark.read.parquet(f"{out_dir}/fact")
    last = versions.agg(F.max("batch")).first()[0]
    newest = versions.groupBy("customer_id").agg(F.max("batch").alias("batch"))
    older = versions.where(F.col("batch") < last).join(newest, ["customer_id", "batch"], "left_semi")
    return versions.where(F.col("batch") == last).select(FACT_COLUMNS).union(older.select(FACT_COLUMNS))


def _first_two_days(days: DataFrame) -> DataFrame:
    """The first two buying days of each customer, with the lowest and highest order id of each and the latest date seen.

    ``days`` may hold a day several times. The windows run over buying days, so a busy account has few rows in them.
    """
    merged = days.groupBy("customer_id", "order_date").agg(
        F.min("low_id").alias("low_id"), F.max("high_id").alias("high_id"), F.max("latest").alias("latest")
    )
    customer = Window.partitionBy("customer_id")
    return (
        merged.withColumn("latest", F.max("latest").over(customer))
        .withColumn("_nth", F.row_number().over(customer.orderBy("order_date")))
        .where("_nth <= 2")
        .drop("_nth")
    )


def collect_first_days(stream: DataFrame, out_dir: str, checkpoint: str) -> None:
    """Keep what re-engagement triggers are decided from: each customer's first two buying days.

    Every batch stores at most two rows for each customer in it, whatever order its rows come in. The two first days of all
    batches together are among those of each, so no other order is needed again.
    """
    completed = stream.where(
        is_completed("order_status") & F.col("customer_id").isNotNull() & F.col("order_date").isNotNull()
    ).select("customer_id", "order_date", F.col("order_id").alias("low_id"), F.col("order_id").alias("high_id"), F.col("order_date").alias("latest"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        _first_two_days(batch).write.mode("overwrite").parquet(_batch_path(out_dir, batch_id))

    _run(completed.writeStream.outputMode("append").option("checkpointLocation", checkpoint).foreachBatch(publish))


def reengagement_triggers(spark: SparkSession, out_dir: str, trigger_days: int = 60, window_days: int = 90) -> DataFrame:
    """Customers without a second order by day ``trigger_days`` after their first, and whether they returned by day ``window_days``.

    Decided anew from all days stored so far, so a late order corrects or withdraws a trigger. ``outcome`` is 'returned',
    'returned late', 'open' while the window lasts, or 'not returned'.
    """
    stored = spark.read.schema(FIRST_DAYS).parquet(out_dir)
    second = F.when(F.col("low_id") != F.col("high_id"), F.col("order_date")).otherwise(
        F.lead("order_date").over(Window.partitionBy("customer_id").orderBy("order_date"))
    )
    nth = F.row_number().over(Window.partitionBy("customer_id").orderBy("order_date"))
    firsts = _first_two_days(stored).withColumns({"second_order_date": second, "_nth": nth}).where("_nth = 1")
    as_of = F.broadcast(stored.agg(F.max("latest").alias("as_of")))
    back = F.col("second_order_date")
    return (
        firsts.withColumnRenamed("order_date", "first_order_date")
        .withColumn("trigger_date", F.date_add("first_order_date", trigger_days))
        .withColumn("window_end", F.date_add("first_order_date", window_days))
        .crossJoin(as_of)
        .where((F.col("trigger_date") <= F.col("as_of")) & (back.isNull() | (back > F.col("trigger_date"))))
        .select(
            "customer_id", "first_order_date", "trigger_date", "window_end", "second_order_date",
            F.when(back <= F.col("window_end"), "returned").when(back.isNotNull(), "returned late")
            .when(F.col("as_of") < F.col("window_end"), "open").otherwise("not returned").alias("outcome"),
        )
    )


def quarantine_tickets(stream: DataFrame, customers: DataFrame, out_dir: str, checkpoint: str) -> None:
    """Split arriving tickets into rejected rows (with their first reason) and staged tickets.

    Rejected rows keep their repeats. Passing rows are staged as in batch: a
    row already loaded by an earlier batch is not loaded again (anti-join on
    the whole raw row), and identical rows within a batch load once. Raw rows
    are stored; ``read_loaded_tickets`` applies the row-local cleaning.
    """
    rejected_dir = f"{out_dir}/rejected"
    loaded_dir = f"{out_dir}/loaded"
    known = customers.select("customer_id").distinct()
    cols = column_names("customer_support_tickets")
    tagged = ticket_reason(known, stream)

    def publish(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch.where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(_batch_path(rejected_dir, batch_id))
        passing = batch.where(F.col("reason").isNull()).select(cols).distinct()
        earlier = _read_batches(spark, loaded_dir, ", ".join(f"{c} {t}" for c, t in TABLE_COLUMNS["customer_support_tickets"]))
        earlier = earlier.where(F.col("batch") < batch_id).select(cols)
        cond = [passing[c].eqNullSafe(earlier[c]) for c in cols]
        fresh = passing.join(earlier, cond, "left_anti")
        fresh.write.mode("overwrite").parquet(_batch_path(loaded_dir, batch_id))

    _run(tagged.writeStream.outputMode("append").option("checkpointLocation", checkpoint).foreachBatch(publish))


def read_rejected_tickets(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir}/rejected").select(*column_names("customer_support_tickets"), "reason")


def read_loaded_tickets(spark: SparkSession, out_dir: str) -> DataFrame:
    """Staged tickets loaded so far: distinct raw rows are stored, cleaning is row-local and applied on read."""
    raw = spark.read.parquet(f"{out_dir}/loaded").select(*column_names("customer_support_tickets"))
    return clean_tickets(raw)
