"""The table operations the marketplace report is built from, each as a job over whole tables.

The core analyses combine a small set of operations: scans with declared
schemas, projections, literal and NULL filters, text comparisons, banding,
inner, chained and left joins, counting, summing, exact means and ratios,
grouping by computed keys, and calendar columns.  Each job here runs one of
them on its own over a full extract, so its behaviour (NULL handling, join
multiplicity, rounding) can be inspected and checked in isolation.  Jobs for
operations that an analysis already shows on its own (share of total, top-k,
two-level aggregates, thresholds, safe division) are those analyses.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agora.functions.dates import month_start, parse_time, weekday_name, weekday_number, whole_days
from agora.functions.numbers import exact_mean
from agora.operators.shares import order_rows, payments_per_order, reviews_per_order
from agora.plans.common import is_delivered, result_money
from agora.plans.delivery import DELIVERY_BOUNDS, delivery_band, is_late_text
from agora.sources.tables import Tables, load_table


def table_scan_job(spark: SparkSession, root: str) -> DataFrame:
    """Every seller row, read with the declared schema."""
    return load_table(spark, root, "sellers")


def project_alias(orders: DataFrame) -> DataFrame:
    """Order id and its status renamed to ``status``, for every order row."""
    return orders.select("order_id", F.col("order_status").alias("status"))


def project_alias_job(spark: SparkSession, root: str) -> DataFrame:
    return project_alias(Tables(spark, root).shop_orders)


def filter_equals(df: DataFrame, column: str, value) -> DataFrame:
    """Rows whose ``column`` equals ``value`` (case-sensitive; NULL never matches)."""
    return df.where(F.col(column) == F.lit(value))


def filter_equals_job(spark: SparkSession, root: str) -> DataFrame:
    """Every delivered order row."""
    return filter_equals(Tables(spark, root).shop_orders, "order_status", "delivered")


def filter_not_null_job(spark: SparkSession, root: str) -> DataFrame:
    """Products with a category; an empty category text is kept."""
    return Tables(spark, root).products.where(F.col("product_category_name").isNotNull())


def filter_non_blank(df: DataFrame, *columns: str) -> DataFrame:
    """Rows where every named text is neither NULL nor ``''``."""
    keep = F.lit(True)
    for column in columns:
        keep = keep & (F.col(column) != F.lit(""))
    return df.where(keep)


def filter_non_blank_job(spark: SparkSession, root: str) -> DataFrame:
    """Order rows with both a purchase and a delivery text present."""
    return filter_non_blank(Tables(spark, root).shop_orders, "order_purchase_timestamp", "order_delivered_customer_date")


def compare_columns(orders: DataFrame) -> DataFrame:
    """Every order row with ``is_late`` (delivery text > estimate text) and ``is_on_time`` (<=).

    Both are NULL when either text is NULL; ``''`` sorts before every date.
    """
    actual, due = F.col("order_delivered_customer_date"), F.col("order_estimated_delivery_date")
    return orders.select("order_id", "order_status", (actual > due).alias("is_late"), (actual <= due).alias("is_on_time"))


def compare_columns_job(spark: SparkSession, root: str) -> DataFrame:
    return compare_columns(Tables(spark, root).shop_orders)


def case_bands(orders: DataFrame, bounds: Sequence[int] = DELIVERY_BOUNDS, labels: Sequence[str] | None = None) -> DataFrame:
    """Order rows with both purchase and delivery texts present, their whole delivery days and band.

    The first inclusive upper bound the days reach names the band, otherwise
    the last label.  A present but unreadable text leaves days and band NULL.
    """
    present = filter_non_blank(orders, "order_purchase_timestamp", "order_delivered_customer_date")
    days = whole_days(parse_time(F.col("order_purchase_timestamp")), parse_time(F.col("order_delivered_customer_date")))
    return present.select("order_id", days.alias("delivery_days")).withColumn(
        "delivery_band", F.when(F.col("delivery_days").isNotNull(), delivery_band(F.col("delivery_days"), bounds, labels))
    )


def case_bands_job(spark: SparkSession, root: str) -> DataFrame:
    return case_bands(Tables(spark, root).shop_orders)


def inner_join_job(spark: SparkSession, root: str) -> DataFrame:
    """Order rows with their account's customer state; a repeated account row repeats the order."""
    t = Tables(spark, root)
    return t.shop_orders.select("order_id", "customer_id").join(
        t.shop_customers.select("customer_id", "customer_state"), "customer_id"
    )


def multiway_join(items: DataFrame, products: DataFrame, payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Rows of lines ⋈ products ⋈ payments ⋈ delivered orders per product category, and distinct orders.

    The chained join multiplies each line by its order's payment rows and
    delivered order rows.  Here lines are counted per (order, category) and the
    other two tables per order, so the joins meet one row per order and
    category and the row count is their product; no joined row is built.
    """
    lines = (
        items.select("order_id", "product_id")
        .join(products.select("product_id", "product_category_name"), "product_id")
        .groupBy("order_id", F.col("product_category_name").alias("category"))
        .agg(F.count(F.lit(1)).alias("_lines"))
    )
    delivered = order_rows(orders.where(is_delivered()))
    joined = lines.join(payments_per_order(payments).select("order_id", "pay_rows"), "order_id").join(delivered, "order_id")
    return joined.groupBy("category").agg(
        F.sum(F.col("_lines") * F.col("pay_rows") * F.col("order_rows")).alias("joined_rows"),
        F.count_distinct("order_id").alias("order_count"),
    )


def multiway_join_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return multiway_join(t.order_items, t.products, t.order_payments, t.shop_orders)


def left_join_job(spark: SparkSession, root: str) -> DataFrame:
    """Every order row with each of its reviews' id and score, or NULLs when it has none."""
    t = Tables(spark, root)
    return t.shop_orders.select("order_id", "order_status").join(
        t.order_reviews.select("order_id", "review_id", "review_score"), "order_id", "left"
    )


def group_count_job(spark: SparkSession, root: str) -> DataFrame:
    """Order rows per stored status; NULL would be a group of its own."""
    orders = Tables(spark, root).shop_orders
    return orders.groupBy(F.col("order_status").alias("status")).agg(F.count(F.lit(1)).alias("order_count"))


def count_non_null(orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per order status, non-NULL review ids over orders left-joined to reviews.

    Reviews are counted per order first; each order row adds its order's count
    (0 without reviews), which is the count over the left-joined rows.
    """
    ids = reviews_per_order(reviews).select("order_id", "review_ids")
    joined = orders.select("order_id", "order_status").join(ids, "order_id", "left")
    return joined.groupBy(F.col("order_status").alias("status")).agg(
        F.coalesce(F.sum("review_ids"), F.lit(0)).alias("review_count")
    )


def count_non_null_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return count_non_null(t.shop_orders, t.order_reviews)


def count_distinct_job(spark: SparkSession, root: str) -> DataFrame:
    """Distinct orders per seller over all line rows."""
    items = Tables(spark, root).order_items
    return items.groupBy("seller_id").agg(F.count_distinct("order_id").alias("order_count"))


def group_sum_job(spark: SparkSession, root: str) -> DataFrame:
    """Exact payment value per payment type; NULL when a type has no value."""
    payments = Tables(spark, root).order_payments
    return payments.groupBy("payment_type").agg(result_money(F.sum("payment_value")).alias("total_value"))


def filtered_count_job(spark: SparkSession, root: str) -> DataFrame:
    """Per order status, order rows delivered after their estimate (0 when none)."""
    orders = Tables(spark, root).shop_orders
    return orders.groupBy(F.col("order_status").alias("status")).agg(F.count_if(is_late_text()).alias("late_count"))


def global_aggregate_job(spark: SparkSession, root: str) -> DataFrame:
    """One row: delivered order rows (0 on empty input)."""
    orders = Tables(spark, root).shop_orders
    return orders.agg(F.count_if(is_delivered()).alias("delivered_count"))


def group_by_expression_job(spark: SparkSession, root: str) -> DataFrame:
    """Order rows per weekday name and number of a valid purchase time."""
    orders = Tables(spark, root).shop_orders
    t = parse_time(F.col("order_purchase_timestamp"))
    typed = orders.select(t.alias("_t")).where(F.col("_t").isNotNull())
    return typed.groupBy(
        weekday_name(F.col("_t")).alias("weekday_name"), weekday_number(F.col("_t")).alias("weekday_number")
    ).agg(F.count(F.lit(1)).alias("order_count"))


def aggregate_ratio(payments: DataFrame) -> DataFrame:
    """Per payment type: distinct orders, exact value, and value per distinct order (2 places)."""
    grouped = payments.groupBy("payment_type").agg(
        F.count_distinct("order_id").alias("order_count"), result_money(F.sum("payment_value")).alias("total_value")
    )
    return grouped.withColumn(
        "value_per_order", exact_mean(F.col("total_value"), F.col("order_count"), total_scale=2)
    )


def aggregate_ratio_job(spark: SparkSession, root: str) -> DataFrame:
    return aggregate_ratio(Tables(spark, root).order_payments)


def _purchase_times(spark: SparkSession, root: str) -> DataFrame:
    orders = Tables(spark, root).shop_orders
    return orders.select("order_id", parse_time(F.col("order_purchase_timestamp")).alias("purchased_at"))


def cast_timestamp_job(spark: SparkSession, root: str) -> DataFrame:
    """Every order row's purchase time as a zone-less timestamp (NULL if missing or unreadable)."""
    return _purchase_times(spark, root)


def month_start_job(spark: SparkSession, root: str) -> DataFrame:
    """First day of the purchase month of every order row with a valid purchase time."""
    times = _purchase_times(spark, root).where(F.col("purchased_at").isNotNull())
    return times.select("order_id", month_start(F.col("purchased_at")).alias("order_month"))


def weekday_number_job(spark: SparkSession, root: str) -> DataFrame:
    """Weekday number (Sunday 0 to Saturday 6) of every valid purchase time."""
    times = _purchase_times(spark, root).where(F.col("purchased_at").isNotNull())
    return times.select("order_id", weekday_number(F.col("purchased_at")).alias("weekday_number"))


def weekday_name_job(spark: SparkSession, root: str) -> DataFrame:
    """English weekday name, padded to nine characters, of every valid purchase time."""
    times = _purchase_times(spark, root).where(F.col("purchased_at").isNotNull())
    return times.select("order_id", weekday_name(F.col("purchased_at")).alias("weekday_name"))


def round_decimal_job(spark: SparkSession, root: str) -> DataFrame:
    """Every line's exact price and the price rounded to one place, halves away from zero."""
    items = Tables(spark, root).order_items
    return items.select(
        "order_id", "order_item_id", "price", F.round(F.col("price"), 1).cast("decimal(12,1)").alias("price_1dp")
    )
