"""Delivery time and lateness."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from agora.functions.dates import later_text, parse_time, seconds_since_1970, whole_days
from agora.functions.numbers import exact_mean, percent_of
from agora.operators.medians import exact_medians
from agora.operators.shares import reviews_per_order
from agora.operators.versions import latest_order_versions
from agora.plans.common import is_delivered
from agora.sources.tables import Tables

DELIVERY_BOUNDS = (7, 14, 20)
DELIVERY_LABELS = ("01 - up to 7 days", "02 - 8 to 14 days", "03 - 15 to 20 days", "04 - over 20 days")

#: The stages of a delivery, each with the columns of its start and end.
DELIVERY_STAGES = {
    "approval": ("order_purchase_timestamp", "order_approved_at"),
    "handling": ("order_approved_at", "order_delivered_carrier_date"),
    "transport": ("order_delivered_carrier_date", "order_delivered_customer_date"),
}


def is_late_text() -> Column:
    """Delivery text after the estimate text; NULL when either is NULL, so '' is never late."""
    return later_text(F.col("order_delivered_customer_date"), F.col("order_estimated_delivery_date"))


def delivery_days() -> Column:
    """Whole days from a valid purchase time to a valid delivery time, NULL if either is missing."""
    return whole_days(
        parse_time(F.col("order_purchase_timestamp")), parse_time(F.col("order_delivered_customer_date"))
    )


def delivery_band(days: Column, bounds: Sequence[int] = DELIVERY_BOUNDS, labels: Sequence[str] | None = None) -> Column:
    """Label of the first inclusive upper bound ``days`` reaches, else the last label."""
    labels = DELIVERY_LABELS if labels is None else tuple(labels)
    if len(labels) != len(bounds) + 1:
        raise ValueError("delivery_band needs one label more than bounds")
    band = F.lit(labels[-1])
    for bound, label in reversed(list(zip(bounds, labels))):
        band = F.when(days <= bound, F.lit(label)).otherwise(band)
    return band


def late_delivery_summary(orders: DataFrame) -> DataFrame:
    """One row over delivered order rows with a delivery date: late, on time, total, late %.

    Lateness compares the stored texts, so '' is on time and a row with a NULL
    estimate is only in the total.  Always one row; empty input gives 0, 0, 0, NULL.
    """
    kept = orders.where(is_delivered() & F.col("order_delivered_customer_date").isNotNull())
    late = is_late_text()
    counts = kept.agg(
        F.count_if(late).alias("late_count"),
        F.count_if(~late).alias("on_time_count"),
        F.count(F.lit(1)).alias("order_count"),
    )
    return counts.withColumn("late_pct", percent_of(F.col("late_count"), F.col("order_count")))


def late_delivery_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return late_delivery_summary(Tables(spark, root).shop_orders)


def deliveries(orders: DataFrame) -> DataFrame:
    """Per order row: its ids, whether it is ``delivered`` and has a delivery date, its delivery ``days`` and lateness."""
    return orders.select(
        "order_id",
        "customer_id",
        is_delivered().alias("delivered"),
        F.col("order_delivered_customer_date").isNotNull().alias("dated"),
        delivery_days().alias("days"),
        is_late_text().alias("late"),
    )


def deliveries_with_buyers(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """The :func:`deliveries`, each with the ``customer_state`` and person of its account rows."""
    return deliveries(orders).join(customers.select("customer_id", "customer_state", "customer_unique_id"), "customer_id")


def delivery_time_by_state(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Per customer state: mean whole delivery days (one place) over delivered rows, and rows kept.

    Slowest first.
    """
    joined = deliveries_with_buyers(orders, customers).where(F.col("delivered") & F.col("days").isNotNull())
    grouped = joined.groupBy(F.col("customer_state").alias("state")).agg(
        F.sum("days").alias("_total"), F.count(F.lit(1)).alias("order_count")
    )
    return grouped.select(
        "state", exact_mean(F.col("_total"), F.col("order_count"), digits=1).alias("avg_delivery_days"), "order_count"
    ).orderBy(F.desc_nulls_first("avg_delivery_days"), F.asc_nulls_last("state"))


def delivery_time_by_state_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return delivery_time_by_state(t.shop_orders, t.shop_customers)


def score_by_delivery_band(
    orders: DataFrame,
    reviews: DataFrame,
    bounds: Sequence[int] = DELIVERY_BOUNDS,
    labels: Sequence[str] | None = None,
) -> DataFrame:
    """Mean review score and joined review rows per delivery band of delivered order rows.

    Reviews are reduced per order before the join; each delivered order row
    adds its order's review rows and score totals.  In band order.
    """
    kept = deliveries(orders).where(F.col("delivered") & F.col("days").isNotNull())
    joined = kept.join(reviews_per_order(reviews), "order_id")
    grouped = joined.groupBy(delivery_band(F.col("days"), bounds, labels).alias("delivery_band")).agg(
        F.sum("score_sum").alias("_score_sum"),
        F.sum("score_n").alias("_score_n"),
        F.sum("review_rows").alias("review_count"),
    )
    return grouped.select(
        "delivery_band", exact_mean(F.col("_score_sum"), F.col("_score_n")).alias("avg_score"), "review_count"
    ).orderBy("delivery_band")


def score_by_delivery_band_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return score_by_delivery_band(t.shop_orders, t.order_reviews)


def late_rate_by_state(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Per customer state: delivered rows with a delivery date, late rows, late %.

    Highest percentage first.
    """
    joined = deliveries_with_buyers(orders, customers).where(F.col("delivered") & F.col("dated"))
    grouped = joined.groupBy(F.col("customer_state").alias("state")).agg(
        F.count(F.lit(1)).alias("order_count"), F.count_if("late").alias("late_count")
    )
    return grouped.select(
        "state", "order_count", "late_count", percent_of(F.col("late_count"), F.col("order_count")).alias("late_pct")
    ).orderBy(F.desc_nulls_first("late_pct"), F.asc_nulls_last("state"))


def late_rate_by_state_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return late_rate_by_state(t.shop_orders, t.shop_customers)


def delivery_days_quantiles_by_state(orders: DataFrame, customers: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per customer state: current delivered orders with valid times, approximate median and 90th percentile days.

    ``percentile_approx`` keeps one mergeable sketch per state, so a state with
    most of the orders is still aggregated partially on every partition.
    """
    kept = (
        latest_order_versions(orders)
        .where(is_delivered())
        .select("customer_id", delivery_days().alias("_days"))
        .where(F.col("_days").isNotNull())
        .join(customers.dropDuplicates(["customer_id"]).select("customer_id", "customer_state"), "customer_id")
    )
    grouped = kept.groupBy(F.col("customer_state").alias("state")).agg(
        F.count(F.lit(1)).alias("order_count"), F.percentile_approx("_days", [0.5, 0.9], accuracy).alias("_q")
    )
    return grouped.select(
        "state", "order_count", F.col("_q")[0].cast("int").alias("median_days"), F.col("_q")[1].cast("int").alias("p90_days")
    ).orderBy(F.asc_nulls_last("state"))


def delivery_days_quantiles_by_state_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return delivery_days_quantiles_by_state(t.shop_orders, t.shop_customers)


def late_delivery_causes(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """The stage that delayed each late order most, against what is usual in the buyer's state.

    Usual is a stage's median time over the state's punctual orders, or over all
    punctual orders where the state has none.  ``cause`` is ``none`` if no stage
    took longer than usual; the earlier stage wins ties.

    Columns: order_id, customer_state, cause, excess_hours.
    """
    texts = [*(start for start, _ in DELIVERY_STAGES.values()), "order_delivered_customer_date", "order_estimated_delivery_date"]
    homes = customers.dropDuplicates(["customer_id"]).select("customer_id", "customer_state")
    timed = (
        latest_order_versions(orders)
        .where(is_delivered())
        .select("order_id", "customer_id", *(seconds_since_1970(parse_time(F.col(c))).alias(c) for c in texts))
        .dropna(subset=texts)
        .join(homes, "customer_id")
        .select(
            "order_id",
            "customer_state",
            (F.col("order_delivered_customer_date") > F.col("order_estimated_delivery_date")).alias("_late"),
            *((F.col(end) - F.col(start)).alias(stage) for stage, (start, end) in DELIVERY_STAGES.items()),
        )
    )
    punctual = timed.where(~F.col("_late")).unpivot(["customer_state"], list(DELIVERY_STAGES), "_stage", "_seconds")
    medians = [F.max(F.when(F.col("_stage") == stage, F.col("median"))).alias(stage) for stage in DELIVERY_STAGES]
    anywhere = exact_medians(punctual, ["_stage"], "_seconds").agg(F.struct(*medians)).scalar()
    by_state = (
        exact_medians(punctual, ["customer_state", "_stage"], "_seconds")
        .groupBy(F.col("customer_state").alias("_state"))
        .agg(F.struct(*medians).alias("_usual"))
    )
    late = timed.where("_late").join(by_state, F.col("customer_state").eqNullSafe(F.col("_state")), "left")
    usual = F.coalesce(F.col("_usual"), anywhere)
    excess = late.select("order_id", "customer_state", *((F.col(stage) - usual[stage]).alias(stage) for stage in DELIVERY_STAGES))
    longest = F.greatest(*DELIVERY_STAGES)
    cause = F.when(longest <= 0, "none")
    for stage in DELIVERY_STAGES:
        cause = cause.when(F.col(stage) == longest, stage)
    return excess.select("order_id", "customer_state", cause.alias("cause"), (longest / 3600).alias("excess_hours"))


def late_delivery_causes_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return late_delivery_causes(t.shop_orders, t.shop_customers)
