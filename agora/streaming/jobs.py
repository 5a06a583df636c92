"""Streaming jobs: extract files arrive in a folder and results stay current.

Each job reads one extract as a file stream with its declared schema, keeps
its progress in a checkpoint folder, and appends to a Parquet folder: either
new rows through the file sink, or what a micro-batch changed (see
``agora.sources.changes``).  ``newest_rows`` with the job's ``RESULT_KEYS`` makes
the current table of the changes; for order versions ``latest_order_versions``
does, for service cases ``current_cases``.

No job sets a watermark: rows count however late they arrive, so aggregation
state is kept for every key.  The keys are small (statuses, months, payment
types, days, seller-days) except where a job must remember every line or
order; there the state store should be the RocksDB provider on a cluster.

``run_*`` functions start a query and return its ``StreamingQuery``;
``*_job(spark, root)`` run one over an extract folder to completion and
return the resulting table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from agora.functions.dates import later_text, month_start, parse_time
from agora.functions.numbers import exact_mean
from agora.operators.versions import latest_order_versions
from agora.plans.common import is_delivered, result_money
from agora.sources.changes import append_changes, newest_rows
from agora.sources.tables import SCHEMAS, with_money
from agora.workspace import is_directory, run_folder


def extract_stream(spark: SparkSession, source: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of extract ``name`` arriving under ``source`` (a folder, or one file), money exact.

    A single file is read through its folder with a name filter, so a folder
    of arriving files and a one-file snapshot are read the same way.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if not is_directory(spark, source):
        folder, _, filename = source.rstrip("/").rpartition("/")
        reader = reader.option("pathGlobFilter", filename)
        source = folder
    return with_money(reader.parquet(source), name)


def _start(df: DataFrame, checkpoint: str, mode: str, batch: Callable[[DataFrame, int], None], once: bool) -> StreamingQuery:
    writer = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(batch)
    if once:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def _appended(folder: str, finish: Callable[[DataFrame], DataFrame] = lambda d: d) -> Callable[[DataFrame, int], None]:
    return lambda updates, batch_id: append_changes(finish(updates), batch_id, folder)


#: What identifies a row of each job's current table.
RESULT_KEYS = {
    "order_status_counts": ["status"],
    "monthly_orders": ["window_start"],
    "payment_totals": ["payment_type"],
    "late_delivery_alerts": ["order_id"],
    "daily_seller_revenue": ["seller_id", "day"],
    "review_score_by_day": ["day"],
}


def run_order_status_counts(spark, source, checkpoint, changes, once=True, max_files_per_trigger=None):
    """Running order rows per stored status."""
    counts = (
        extract_stream(spark, source, "shop_orders", max_files_per_trigger)
        .groupBy(F.col("order_status").alias("status"))
        .agg(F.count(F.lit(1)).alias("order_count"))
    )
    return _start(counts, checkpoint, "update", _appended(changes), once)


def run_monthly_orders(spark, source, checkpoint, changes, once=True, max_files_per_trigger=None):
    """Order rows per calendar month of a valid purchase time; a late row still lands in its month."""
    rows = extract_stream(spark, source, "shop_orders", max_files_per_trigger)
    counts = (
        rows.select(month_start(parse_time(F.col("order_purchase_timestamp"))).alias("window_start"))
        .where(F.col("window_start").isNotNull())
        .groupBy("window_start")
        .agg(F.count(F.lit(1)).alias("order_count"))
    )
    return _start(counts, checkpoint, "update", _appended(changes), once)


def run_payment_totals(spark, source, checkpoint, changes, once=True, max_files_per_trigger=None):
    """Running payment rows and exact value per payment type."""
    totals = (
        extract_stream(spark, source, "order_payments", max_files_per_trigger)
        .groupBy("payment_type")
        .agg(F.count(F.lit(1)).alias("payment_count"), result_money(F.sum("payment_value")).alias("revenue"))
    )
    return _start(totals, checkpoint, "update", _appended(changes), once)


def run_late_delivery_alerts(spark, source, checkpoint, changes, once=True, max_files_per_trigger=None):
    """One alert row per order with a delivered row whose delivery text is after its estimate text.

    The alert keeps the triggering row with the greatest delivery, then
    estimate, text and counts the triggering rows; the alert table is keyed by
    order, so an order is never alerted twice.
    """
    rows = extract_stream(spark, source, "shop_orders", max_files_per_trigger)
    late = rows.where(
        is_delivered() & later_text(F.col("order_delivered_customer_date"), F.col("order_estimated_delivery_date"))
    )
    alerts = late.groupBy("order_id").agg(
        F.max(F.struct("order_delivered_customer_date", "order_estimated_delivery_date")).alias("_t"),
        F.count(F.lit(1)).alias("alert_count"),
    )

    def finish(d: DataFrame) -> DataFrame:
        return d.select(
            "order_id",
            F.col("_t.order_delivered_customer_date").alias("delivered_text"),
            F.col("_t.order_estimated_delivery_date").alias("estimated_text"),
            "alert_count",
        )

    return _start(alerts, checkpoint, "update", _appended(changes, finish), once)


def run_daily_seller_revenue(spark, source, checkpoint, changes, once=True, max_files_per_trigger=None):
    """Lines and item value per seller and day of the shipping deadline, each line once.

    Repeated lines are dropped by the stream's deduplication state on
    ``(order_id, order_item_id)``, across batches and restarts.
    """
    lines = extract_stream(spark, source, "order_items", max_files_per_trigger).dropDuplicates(["order_id", "order_item_id"])
    daily = (
        lines.select("seller_id", parse_time(F.col("shipping_limit_date")).cast("date").alias("day"), "price")
        .where(F.col("day").isNotNull())
        .groupBy("seller_id", "day")
        .agg(F.count(F.lit(1)).alias("line_count"), result_money(F.sum("price")).alias("items_value"))
    )
    return _start(daily, checkpoint, "update", _appended(changes), once)


def run_review_score_by_day(spark, source, checkpoint, changes, once=True, max_files_per_trigger=None):
    """Reviews and mean score per review creation day; state keeps exact sums, the table the rounded mean."""
    reviews = extract_stream(spark, source, "order_reviews", max_files_per_trigger)
    daily = (
        reviews.select(parse_time(F.col("review_creation_date")).cast("date").alias("day"), "review_score")
        .where(F.col("day").isNotNull())
        .groupBy("day")
        .agg(F.count(F.lit(1)).alias("review_count"), F.sum("review_score").alias("_s"), F.count("review_score").alias("_n"))
    )

    def finish(d: DataFrame) -> DataFrame:
        return d.select("day", "review_count", exact_mean(F.col("_s"), F.col("_n")).alias("avg_score"))

    return _start(daily, checkpoint, "update", _appended(changes, finish), once)


def run_order_current_state(spark, source, checkpoint, changes, once=True, max_files_per_trigger=None):
    """One current row per order as versions arrive; an older version never replaces a newer one.

    The rule is the same as for a whole extract and doesn't depend on order, so the
    versions that win their micro-batch are kept and compared when the table is read.
    """
    rows = extract_stream(spark, source, "shop_orders", max_files_per_trigger)
    return _start(rows, checkpoint, "append", _appended(changes, latest_order_versions), once)


def current_cases(rows: DataFrame) -> DataFrame:
    """Cases merged per review and order: the least score, late if any row says so."""
    return rows.groupBy("review_id", "order_id").agg(F.min("lowest_score").alias("lowest_score"), F.max("is_late").alias("is_late"))


def run_low_review_cases(spark, reviews, orders, checkpoint, changes, once=True, max_files_per_trigger=None):
    """One case per review of two stars or less and its order, whichever of the two arrives first.

    The streams are joined without a time limit, so both sides stay in the
    state store: a review waits for its order however long.  Merging a case
    again changes nothing, so repeated rows and replayed batches are harmless.
    """
    low = (
        extract_stream(spark, reviews, "order_reviews", max_files_per_trigger)
        .where(F.col("review_score") <= 2)
        .select("review_id", "order_id", F.col("review_score").alias("lowest_score"))
    )
    arrived, due = F.col("order_delivered_customer_date"), F.col("order_estimated_delivery_date")
    late = is_delivered() & (arrived != "") & (due != "") & later_text(arrived, due)
    known = extract_stream(spark, orders, "shop_orders", max_files_per_trigger).select(
        "order_id", F.coalesce(late, F.lit(False)).alias("is_late")
    )

    return _start(low.join(known, "order_id").select("review_id", "order_id", "lowest_score", "is_late"), checkpoint, "append", _appended(changes, current_cases), once)


def run_orders_incremental_load(spark, source, table_path, checkpoint, once=True, max_files_per_trigger=None):
    """Append each distinct order row once to a Parquet table.

    Rows equal in every column collapse through the stream's deduplication
    state, which survives restarts in the checkpoint; the file sink's commit
    log makes each batch land exactly once.
    """
    rows = extract_stream(spark, source, "shop_orders", max_files_per_trigger).dropDuplicates()
    writer = rows.writeStream.outputMode("append").format("parquet").option("checkpointLocation", checkpoint)
    if once:
        writer = writer.trigger(availableNow=True)
    return writer.start(table_path)


def _all_changes(spark: SparkSession, name: str, root: str, table: str, start) -> DataFrame:
    """What a stream over the whole extract ``table`` wrote."""
    folder = run_folder(spark, name)
    start(spark, f"{root.rstrip('/')}/{table}.parquet", f"{folder}/checkpoint", f"{folder}/changes").awaitTermination()
    return spark.read.parquet(f"{folder}/changes")


def streaming_order_status_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return newest_rows(_all_changes(spark, "order-status-counts", root, "shop_orders", run_order_status_counts), RESULT_KEYS["order_status_counts"])


def streaming_monthly_orders_job(spark: SparkSession, root: str) -> DataFrame:
    return newest_rows(_all_changes(spark, "monthly-orders", root, "shop_orders", run_monthly_orders), RESULT_KEYS["monthly_orders"])


def streaming_payment_totals_job(spark: SparkSession, root: str) -> DataFrame:
    return newest_rows(_all_changes(spark, "payment-totals", root, "order_payments", run_payment_totals), RESULT_KEYS["payment_totals"])


def streaming_late_delivery_alerts_job(spark: SparkSession, root: str) -> DataFrame:
    return newest_rows(_all_changes(spark, "late-delivery-alerts", root, "shop_orders", run_late_delivery_alerts), RESULT_KEYS["late_delivery_alerts"])


def streaming_daily_seller_revenue_job(spark: SparkSession, root: str) -> DataFrame:
    return newest_rows(_all_changes(spark, "daily-seller-revenue", root, "order_items", run_daily_seller_revenue), RESULT_KEYS["daily_seller_revenue"])


def streaming_review_score_by_day_job(spark: SparkSession, root: str) -> DataFrame:
    return newest_rows(_all_changes(spark, "review-score-by-day", root, "order_reviews", run_review_score_by_day), RESULT_KEYS["review_score_by_day"])


def streaming_order_current_state_job(spark: SparkSession, root: str) -> DataFrame:
    return latest_order_versions(_all_changes(spark, "order-current-state", root, "shop_orders", run_order_current_state))


def streaming_low_review_cases_job(spark: SparkSession, root: str) -> DataFrame:
    orders = f"{root.rstrip('/')}/shop_orders.parquet"
    start = lambda session, reviews, checkpoint, changes: run_low_review_cases(session, reviews, orders, checkpoint, changes)
    return current_cases(_all_changes(spark, "low-review-cases", root, "order_reviews", start))


def orders_incremental_load_job(spark: SparkSession, root: str) -> DataFrame:
    folder = run_folder(spark, "orders-incremental-load")
    query = run_orders_incremental_load(
        spark, f"{root.rstrip('/')}/shop_orders.parquet", f"{folder}/table", f"{folder}/checkpoint"
    )
    query.awaitTermination()
    return spark.read.schema(SCHEMAS["shop_orders"]).parquet(f"{folder}/table")
