"""Per-order feature table for the learned models.

One row per order in its current version, built only from joins and
aggregates keyed by ``order_id`` (plus the buyer's account); NULL numeric
facts become -1 so every model sees a complete vector.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agora.functions.dates import parse_time, weekday_number, whole_hours
from agora.operators.versions import distinct_lines, distinct_payments, latest_order_versions

# Facts known when the order is placed.
PURCHASE_FEATURES = (
    "promised_days",
    "purchase_month",
    "purchase_weekday",
    "purchase_hour",
    "line_count",
    "product_count",
    "seller_count",
    "items_value",
    "freight_value",
    "freight_ratio",
    "weight_total",
    "weight_max",
    "photos_mean",
    "same_state_lines",
    "customer_state_code",
    "seller_state_code",
)

# Facts known once the order is delivered (before its review).
DELIVERY_FEATURES = PURCHASE_FEATURES + (
    "delivery_days",
    "days_after_estimate",
    "is_late",
    "approval_hours",
    "carrier_days",
    "has_delivery",
    "payment_count",
    "paid_value",
    "installments_max",
    "status_delivered",
)


def _days(start, end):
    return whole_hours(start, end).cast("double") / 24.0


def _state_code(state):
    """A stable numeric code of a two-letter state (trees split on it like an ordinal)."""
    return F.coalesce(F.abs(F.hash(state)) % 1000, F.lit(-1)).cast("double")


def order_features(
    orders: DataFrame,
    customers: DataFrame,
    items: DataFrame,
    products: DataFrame,
    sellers: DataFrame,
    payments: DataFrame | None = None,
) -> DataFrame:
    """``order_id``, the raw date texts and status, and the columns of ``DELIVERY_FEATURES``."""
    current = latest_order_versions(orders)
    accounts = customers.dropDuplicates(["customer_id"]).select("customer_id", "customer_state")
    buyers = current.join(accounts, "customer_id", "left")
    lines = (
        distinct_lines(items)
        .select("order_id", "product_id", "seller_id", "price", "freight_value")
        .join(products.select("product_id", "product_weight_g", "product_photos_qty"), "product_id", "left")
        .join(sellers.select("seller_id", "seller_state"), "seller_id", "left")
        .join(buyers.select("order_id", "customer_state"), "order_id", "left")
    )
    per_order = lines.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.count_distinct("product_id").alias("product_count"),
        F.count_distinct("seller_id").alias("seller_count"),
        F.sum("price").cast("double").alias("items_value"),
        F.sum("freight_value").cast("double").alias("freight_value"),
        F.sum("product_weight_g").cast("double").alias("weight_total"),
        F.max("product_weight_g").cast("double").alias("weight_max"),
        F.avg("product_photos_qty").alias("photos_mean"),
        F.count_if(F.col("seller_state") == F.col("customer_state")).cast("double").alias("same_state_lines"),
        F.min("seller_state").alias("_seller_state"),
    )
    joined = buyers.join(per_order, "order_id", "left")
    if payments is not None:
        paid = distinct_payments(payments).groupBy("order_id").agg(
            F.count(F.lit(1)).alias("payment_count"),
            F.sum("payment_value").cast("double").alias("paid_value"),
            F.max("payment_installments").alias("installments_max"),
        )
        joined = joined.join(paid, "order_id", "left")
    else:
        joined = joined.withColumns(
            {"payment_count": F.lit(None), "paid_value": F.lit(None), "installments_max": F.lit(None)}
        )
    bought = parse_time(F.col("order_purchase_timestamp"))
    arrived = parse_time(F.col("order_delivered_customer_date"))
    due = parse_time(F.col("order_estimated_delivery_date"))
    approved = parse_time(F.col("order_approved_at"))
    carried = parse_time(F.col("order_delivered_carrier_date"))
    facts = {
        "promised_days": _days(bought, due),
        "purchase_month": F.month(bought).cast("double"),
        "purchase_weekday": weekday_number(bought).cast("double"),
        "purchase_hour": F.hour(bought).cast("double"),
        "line_count": F.col("line_count").cast("double"),
        "product_count": F.col("product_count").cast("double"),
        "seller_count": F.col("seller_count").cast("double"),
        "items_value": F.col("items_value"),
        "freight_value": F.col("freight_value"),
        "freight_ratio": F.coalesce(F.try_divide("freight_value", F.col("items_value") + F.col("freight_value")), F.lit(0)),
        "weight_total": F.col("weight_total"),
        "weight_max": F.col("weight_max"),
        "photos_mean": F.col("photos_mean"),
        "same_state_lines": F.col("same_state_lines"),
        "customer_state_code": _state_code(F.col("customer_state")),
        "seller_state_code": _state_code(F.col("_seller_state")),
        "delivery_days": _days(bought, arrived),
        "days_after_estimate": _days(due, arrived),
        "is_late": (F.col("order_delivered_customer_date") > F.col("order_estimated_delivery_date")).cast("double"),
        "approval_hours": whole_hours(bought, approved).cast("double"),
        "carrier_days": _days(bought, carried),
        "has_delivery": arrived.isNotNull().cast("double"),
        "payment_count": F.col("payment_count").cast("double"),
        "paid_value": F.col("paid_value").cast("double"),
        "installments_max": F.col("installments_max").cast("double"),
        "status_delivered": (F.col("order_status") == "delivered").cast("double"),
    }
    return joined.select(
        "order_id",
        "order_status",
        "order_purchase_timestamp",
        "order_delivered_customer_date",
        "order_estimated_delivery_date",
        *[F.coalesce(expr.cast("double"), F.lit(-1.0)).alias(name) for name, expr in facts.items()],
    )
