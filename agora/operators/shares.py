"""Share of total and per-order reductions used before fan-out joins."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from agora.functions.numbers import percent_of


def share_of_total(measure: str, digits: int = 2, scale: int = 0) -> Column:
    """``100 * measure / SUM(measure) OVER ()``, rounded half away from zero.

    Use only after aggregating to few groups: the unpartitioned window moves all
    groups into one partition.
    """
    return percent_of(F.col(measure), F.sum(measure).over(Window.partitionBy()), digits, scale)


def payments_per_order(payments: DataFrame) -> DataFrame:
    """Per ``order_id``: payment rows ``pay_rows`` and their value ``pay_value``.

    ``pay_value`` sums the non-NULL values and is NULL when all are NULL, the
    same value a join followed by ``SUM`` gives each of the order's rows.
    """
    return payments.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("pay_rows"), F.sum("payment_value").alias("pay_value")
    )


def reviews_per_order(reviews: DataFrame) -> DataFrame:
    """Per ``order_id``: review rows, non-NULL review ids, and the score sum and count."""
    return reviews.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("review_rows"),
        F.count("review_id").alias("review_ids"),
        F.sum("review_score").alias("score_sum"),
        F.count("review_score").alias("score_n"),
    )


def category_lines_per_order(items: DataFrame, products: DataFrame) -> DataFrame:
    """Per ``order_id`` and named product ``category``: its ``lines`` and their ``price_sum``."""
    return (
        items.select("order_id", "product_id", "price")
        .join(products.select("product_id", "product_category_name"), "product_id")
        .where(F.col("product_category_name").isNotNull())
        .groupBy("order_id", F.col("product_category_name").alias("category"))
        .agg(F.count(F.lit(1)).alias("lines"), F.sum("price").alias("price_sum"))
    )


def order_rows(orders: DataFrame) -> DataFrame:
    """Per ``order_id``: how many rows of ``orders`` carry it."""
    return orders.groupBy("order_id").agg(F.count(F.lit(1)).alias("order_rows"))
