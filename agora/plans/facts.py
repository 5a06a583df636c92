"""One wide fact row per order, free of join fan-out.

Every child table is reduced to one row per ``order_id`` before it is joined,
so the joins are one-to-one on the order key and share one hash partitioning;
the only other shuffle brings the buyer's person id in by ``customer_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agora.functions.dates import parse_time, whole_days
from agora.functions.numbers import exact_mean
from agora.operators.versions import distinct_lines, distinct_payments, distinct_reviews, latest_order_versions
from agora.plans.common import result_money
from agora.plans.delivery import is_late_text
from agora.sources.tables import Tables
from agora.workspace import run_folder



def _zero_money():
    return F.lit(0).cast("decimal(22,2)")


def order_facts(
    orders: DataFrame, customers: DataFrame, items: DataFrame, payments: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Per order (current version): person, status, times, lines, payments, reviews, lateness, delivery days."""
    current = latest_order_versions(orders)
    lines = distinct_lines(items).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("line_count"),
        result_money(F.sum("price")).alias("items_value"),
        result_money(F.sum("freight_value")).alias("freight_value"),
    )
    paid = distinct_payments(payments).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("payment_count"), result_money(F.sum("payment_value")).alias("paid_value")
    )
    reviewed = (
        distinct_reviews(reviews)
        .groupBy("order_id")
        .agg(
            F.count_distinct("review_id").alias("review_count"),
            F.sum("review_score").alias("_s"),
            F.count("review_score").alias("_n"),
        )
    )
    people = customers.dropDuplicates(["customer_id"]).select("customer_id", "customer_unique_id")
    bought = parse_time(F.col("order_purchase_timestamp"))
    arrived = parse_time(F.col("order_delivered_customer_date"))
    joined = (
        current.join(lines, "order_id", "left")
        .join(paid, "order_id", "left")
        .join(reviewed, "order_id", "left")
        .join(people, "customer_id", "left")
    )
    return joined.select(
        "order_id",
        "customer_unique_id",
        "order_status",
        bought.alias("purchased_at"),
        arrived.alias("delivered_at"),
        F.coalesce("line_count", F.lit(0)).cast("bigint").alias("line_count"),
        F.coalesce("items_value", _zero_money()).alias("items_value"),
        F.coalesce("freight_value", _zero_money()).alias("freight_value"),
        F.coalesce("payment_count", F.lit(0)).cast("bigint").alias("payment_count"),
        F.coalesce("paid_value", _zero_money()).alias("paid_value"),
        F.coalesce("review_count", F.lit(0)).cast("bigint").alias("review_count"),
        exact_mean(F.col("_s"), F.col("_n")).alias("avg_score"),
        is_late_text().alias("is_late"),
        whole_days(bought, arrived).alias("delivery_days"),
    )


def order_facts_table(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return order_facts(t.shop_orders, t.shop_customers, t.order_items, t.order_payments, t.order_reviews)


def order_facts_job(spark: SparkSession, root: str) -> DataFrame:
    """The fact table, written to a new folder and read back."""
    return write_order_facts(spark, root, run_folder(spark, "order-facts"))


def write_order_facts(spark: SparkSession, root: str, out_path: str) -> DataFrame:
    """Write the order fact table to the new folder ``out_path`` and return it as written."""
    order_facts_table(spark, root).write.parquet(out_path)
    return spark.read.parquet(out_path)
