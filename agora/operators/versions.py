"""Current version of each order, and one copy of each line and payment.

An order can appear several times in ``shop_orders``: exact repeats and
earlier versions (for example ``shipped`` before ``delivered``).  The current
version is chosen per ``order_id`` by stage, then by the latest delivery,
carrier and approval texts.  The choice is a ``max`` over a struct, which
Spark runs as a partial (map-side) aggregate followed by one shuffle on
``order_id``: no window, and a hot ``order_id`` collapses to one row per
partition before the shuffle.  Spark's hash aggregate takes only fixed-width
buffers, so this one is sort-based: each partition is sorted on ``order_id``
(spilling as needed) before and after the shuffle.  ``max`` is associative and
commutative, so merging versions in any order or batch split gives the same
table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agora.functions.dates import parse_time

ORDER_COLUMNS = (
    "order_id",
    "customer_id",
    "order_status",
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
)

# Lifecycle rank of an order status, read trimmed and lower-cased; unknown statuses rank 0.
STAGE_RANKS = {
    "created": 1,
    "approved": 2,
    "invoiced": 3,
    "processing": 4,
    "shipped": 5,
    "delivered": 6,
    "canceled": 7,
    "unavailable": 7,
}

# Fields compared after the stage, greatest first (NULL lowest).  The contract's
# order is delivery, carrier, approval; the remaining columns only make the
# choice total, so differing rows never tie.
_TIE_BREAK = (
    "order_delivered_customer_date",
    "order_delivered_carrier_date",
    "order_approved_at",
    "order_purchase_timestamp",
    "order_estimated_delivery_date",
    "customer_id",
    "order_status",
)


def stage_rank(status: Column) -> Column:
    """Lifecycle rank of an order status (see ``STAGE_RANKS``)."""
    key = F.lower(F.trim(status))
    rank = F.lit(0)
    for name, value in reversed(list(STAGE_RANKS.items())):
        rank = F.when(key == name, F.lit(value)).otherwise(rank)
    return rank


def latest_order_versions(orders: DataFrame) -> DataFrame:
    """One row per ``order_id``: the winning version's values, unchanged."""
    version = F.struct(stage_rank(F.col("order_status")).alias("_stage"), *[F.col(c) for c in _TIE_BREAK])
    best = orders.groupBy("order_id").agg(F.max(version).alias("_v"))
    return best.select("order_id", *[F.col(f"_v.{c}").alias(c) for c in ORDER_COLUMNS[1:]])


def distinct_lines(items: DataFrame) -> DataFrame:
    """Order lines once per ``(order_id, order_item_id)``; repeats of a line are copies."""
    return items.dropDuplicates(["order_id", "order_item_id"])


def distinct_payments(payments: DataFrame) -> DataFrame:
    """Payments once per ``(order_id, payment_sequential)``; repeats are copies."""
    return payments.dropDuplicates(["order_id", "payment_sequential"])


def distinct_reviews(reviews: DataFrame) -> DataFrame:
    """Reviews without exact copies; their texts are replaced by digests, so that no text is shuffled."""
    texts = [c for c in reviews.columns if c.startswith("review_comment_")]
    return reviews.withColumns({c: F.sha2(c, 256) for c in texts}).distinct()


def current_purchases(orders: DataFrame) -> DataFrame:
    """``(order_id, customer_id, purchased_at)`` of orders whose current version has a valid purchase time."""
    times = latest_order_versions(orders).select("order_id", "customer_id", parse_time(F.col("order_purchase_timestamp")).alias("purchased_at"))
    return times.where(F.col("purchased_at").isNotNull())
