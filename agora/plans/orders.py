"""Per-row order facts and order-level distributions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agora.functions.dates import month_start, parse_time, weekday_name, weekday_number, whole_days
from agora.functions.numbers import exact_mean
from agora.operators.sampling import stratified_sample
from agora.operators.versions import latest_order_versions
from agora.plans.common import is_delivered
from agora.plans.delivery import delivery_band, delivery_days, is_late_text
from agora.sources.changes import merged_table
from agora.sources.tables import Tables
from agora.workspace import run_folder


def typed_orders(orders: DataFrame) -> DataFrame:
    """Each order row with its five date texts as zone-less timestamps (invalid text is NULL)."""
    return orders.select(
        "order_id",
        "order_status",
        parse_time(F.col("order_purchase_timestamp")).alias("purchased_at"),
        parse_time(F.col("order_approved_at")).alias("approved_at"),
        parse_time(F.col("order_delivered_carrier_date")).alias("carrier_at"),
        parse_time(F.col("order_delivered_customer_date")).alias("delivered_at"),
        parse_time(F.col("order_estimated_delivery_date")).alias("estimated_at"),
    )


def typed_orders_job(spark: SparkSession, root: str) -> DataFrame:
    return typed_orders(Tables(spark, root).shop_orders)


def delivery_days_per_order(orders: DataFrame) -> DataFrame:
    """Whole days from purchase to delivery for every order row with both times valid."""
    return orders.select("order_id", delivery_days().alias("delivery_days")).where(
        F.col("delivery_days").isNotNull()
    )


def delivery_days_per_order_job(spark: SparkSession, root: str) -> DataFrame:
    return delivery_days_per_order(Tables(spark, root).shop_orders)


def late_flag_per_order(orders: DataFrame) -> DataFrame:
    """Every order row with ``is_late``: delivery text after estimate text, NULL if either is NULL."""
    return orders.select("order_id", "order_status", is_late_text().alias("is_late"))


def late_flag_per_order_job(spark: SparkSession, root: str) -> DataFrame:
    return late_flag_per_order(Tables(spark, root).shop_orders)


def delivery_band_per_order(orders: DataFrame) -> DataFrame:
    """Delivery days and band for every order row with valid purchase and delivery times."""
    days = delivery_days_per_order(orders)
    return days.select("order_id", "delivery_days", delivery_band(F.col("delivery_days")).alias("delivery_band"))


def delivery_band_per_order_job(spark: SparkSession, root: str) -> DataFrame:
    return delivery_band_per_order(Tables(spark, root).shop_orders)


def order_weekday(orders: DataFrame) -> DataFrame:
    """Weekday number (Sunday 0) and padded English name of each valid purchase time."""
    t = parse_time(F.col("order_purchase_timestamp"))
    return (
        orders.select("order_id", t.alias("_t"))
        .where(F.col("_t").isNotNull())
        .select("order_id", weekday_number(F.col("_t")).alias("weekday_number"), weekday_name(F.col("_t")).alias("weekday_name"))
    )


def order_weekday_job(spark: SparkSession, root: str) -> DataFrame:
    return order_weekday(Tables(spark, root).shop_orders)


def items_per_order_distribution(items: DataFrame) -> DataFrame:
    """Orders per number of line rows (repeats count as lines). Smallest first."""
    per_order = items.groupBy("order_id").agg(F.count(F.lit(1)).alias("line_count"))
    return per_order.groupBy("line_count").agg(F.count(F.lit(1)).alias("order_count")).orderBy("line_count")


def items_per_order_distribution_job(spark: SparkSession, root: str) -> DataFrame:
    return items_per_order_distribution(Tables(spark, root).order_items)


def orders_latest_snapshot(orders: DataFrame) -> DataFrame:
    """Current version of every order (see :func:`agora.operators.versions.latest_order_versions`)."""
    return latest_order_versions(orders)


def estimated_vs_actual_gap_by_month(orders: DataFrame) -> DataFrame:
    """Per purchase month of current delivered orders: orders, mean days late (negative when early), late orders.

    Only orders with valid purchase, delivery and estimate times count.
    """
    current = latest_order_versions(orders).where(is_delivered())
    bought = parse_time(F.col("order_purchase_timestamp"))
    arrived = parse_time(F.col("order_delivered_customer_date"))
    due = parse_time(F.col("order_estimated_delivery_date"))
    kept = current.select(bought.alias("_b"), arrived.alias("_a"), due.alias("_e")).where(
        F.col("_b").isNotNull() & F.col("_a").isNotNull() & F.col("_e").isNotNull()
    )
    grouped = kept.groupBy(month_start(F.col("_b")).alias("order_month")).agg(
        F.count(F.lit(1)).alias("order_count"),
        F.sum(whole_days(F.col("_e"), F.col("_a"))).alias("_gap"),
        F.count_if(F.col("_a") > F.col("_e")).alias("late_count"),
    )
    return grouped.select(
        "order_month",
        "order_count",
        exact_mean(F.col("_gap"), F.col("order_count")).alias("avg_gap_days"),
        "late_count",
    ).orderBy("order_month")


def estimated_vs_actual_gap_by_month_job(spark: SparkSession, root: str) -> DataFrame:
    return estimated_vs_actual_gap_by_month(Tables(spark, root).shop_orders)


def stratified_order_sample(orders: DataFrame, fraction: float = 0.1, seed: int = 17) -> DataFrame:
    """About ``fraction`` of current orders within every stored status, each order once."""
    current = latest_order_versions(orders).select("order_id", "order_status", "order_purchase_timestamp")
    return stratified_sample(current, "order_status", "order_id", fraction, seed)


def stratified_order_sample_job(spark: SparkSession, root: str) -> DataFrame:
    return stratified_order_sample(Tables(spark, root).shop_orders)


def upsert_latest_orders(batch: DataFrame, target: str, current: DataFrame | None = None) -> DataFrame:
    """The current version of every order after ``batch``, written to the new folder ``target``.

    ``current`` is the table so far.  Merging the same batch again gives the same table.
    """
    return merged_table(latest_order_versions, batch, target, current)


def orders_latest_snapshot_job(spark: SparkSession, root: str) -> DataFrame:
    """The order extract merged into a new table of current versions."""
    return upsert_latest_orders(Tables(spark, root).shop_orders, run_folder(spark, "orders-latest"))
