"""Data-quality checks: unreadable dates and rows pointing at missing parents."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agora.functions.dates import is_bad_time_text
from agora.sources.tables import DATE_COLUMNS, Tables
from agora.workspace import run_folder


def quarantine_bad_order_dates(orders: DataFrame) -> DataFrame:
    """One row per order row and date column holding text that is neither missing nor a valid time."""
    cells = F.array(
        *[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("bad_value")) for c in DATE_COLUMNS["shop_orders"]]
    )
    exploded = orders.select("order_id", "order_status", F.explode(cells).alias("_c"))
    return exploded.where(is_bad_time_text(F.col("_c.bad_value"))).select(
        "order_id", "order_status", "_c.column_name", "_c.bad_value"
    )


def quarantine_bad_order_dates_job(spark: SparkSession, root: str) -> DataFrame:
    """The quarantined values, written to a table of their own and read back."""
    folder = run_folder(spark, "bad-order-dates")
    quarantine_bad_order_dates(Tables(spark, root).shop_orders).write.parquet(folder)
    return spark.read.parquet(folder)


def _orphans(name: str, child: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    missing = child.select(key).join(parent.select(key), key, "left_anti")
    return missing.agg(
        F.lit(name).alias("child_table"),
        F.count(F.lit(1)).alias("orphan_rows"),
        F.count_distinct(key).alias("orphan_ids"),
    )


def orphan_child_rows(
    orders: DataFrame, customers: DataFrame, items: DataFrame, payments: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Rows of each child table whose order (or account) is missing from its parent, with distinct ids."""
    checks = [
        _orphans("order_items", items, orders, "order_id"),
        _orphans("order_payments", payments, orders, "order_id"),
        _orphans("order_reviews", reviews, orders, "order_id"),
        _orphans("shop_orders", orders, customers, "customer_id"),
    ]
    return reduce(DataFrame.unionByName, checks)


def orphan_child_rows_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return orphan_child_rows(t.shop_orders, t.shop_customers, t.order_items, t.order_payments, t.order_reviews)
