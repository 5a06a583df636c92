"""Sellers: revenue, review scores and seller states."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agora.functions.dates import parse_time, whole_days
from agora.functions.numbers import exact_mean, percent_of
from agora.operators.ranking import rank_within_group
from agora.operators.shares import order_rows, payments_per_order, reviews_per_order
from agora.operators.versions import distinct_lines, distinct_reviews, latest_order_versions
from agora.plans.common import is_delivered, result_money
from agora.plans.delivery import is_late_text
from agora.sources.tables import Tables


def delivered_orders_by_seller(items: DataFrame, payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Per seller and paid, delivered order: the seller's ``lines``, the order's payments and its ``order_rows``."""
    lines = items.groupBy("seller_id", "order_id").agg(F.count(F.lit(1)).alias("lines"))
    return lines.join(payments_per_order(payments), "order_id").join(order_rows(orders.where(is_delivered())), "order_id")


def top_sellers_with_scores(
    items: DataFrame, payments: DataFrame, orders: DataFrame, reviews: DataFrame, k: int = 5
) -> DataFrame:
    """The ``k`` sellers with most payment revenue over delivered orders, with mean review score.

    The specification joins lines, payments and delivered order rows, then
    left-joins reviews: an order's payments count once per seller line, order
    row and review (at least once), and each score once per line, payment and
    order row.  Those weights are applied to per-order totals.  NULL revenue
    ranks highest; ties go to the smaller seller id.
    """
    joined = delivered_orders_by_seller(items, payments, orders).join(reviews_per_order(reviews), "order_id", "left")
    rows = F.col("lines") * F.col("order_rows")
    review_factor = F.greatest(F.coalesce(F.col("review_rows"), F.lit(0)), F.lit(1))
    score_weight = rows * F.col("pay_rows")
    grouped = joined.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("order_count"),
        result_money(F.sum(F.col("pay_value") * (rows * review_factor))).alias("revenue"),
        F.sum(F.col("score_sum") * score_weight).alias("_score_sum"),
        F.sum(F.col("score_n") * score_weight).alias("_score_n"),
    )
    return (
        grouped.select(
            "seller_id", "order_count", "revenue", exact_mean(F.col("_score_sum"), F.col("_score_n")).alias("avg_score")
        )
        .orderBy(F.desc_nulls_first("revenue"), F.asc_nulls_last("seller_id"))
        .limit(k)
    )


def top_sellers_with_scores_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return top_sellers_with_scores(t.order_items, t.order_payments, t.shop_orders, t.order_reviews)


def revenue_by_seller_state(items: DataFrame, sellers: DataFrame, payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Per seller state: sellers with delivered sales, payment revenue, revenue per seller.

    An order's payments count once per line of the seller (and per delivered
    order row).  Highest total first.
    """
    joined = delivered_orders_by_seller(items, payments, orders)
    # Summed before it meets the sellers, so a seller with many orders brings one row to that join.
    sold = joined.groupBy("seller_id").agg(F.sum(F.col("pay_value") * (F.col("lines") * F.col("order_rows"))).alias("_sold"))
    places = sellers.groupBy("seller_id", "seller_state").agg(F.count(F.lit(1)).alias("_rows"))
    per_seller = sold.join(places, "seller_id").select("seller_state", "seller_id", (F.col("_sold") * F.col("_rows")).alias("_revenue"))
    grouped = per_seller.groupBy("seller_state").agg(
        F.count("seller_id").alias("seller_count"), result_money(F.sum("_revenue")).alias("revenue")
    )
    return grouped.select(
        "seller_state",
        "seller_count",
        "revenue",
        exact_mean(F.col("revenue"), F.col("seller_count"), total_scale=2).alias("revenue_per_seller"),
    ).orderBy(F.desc_nulls_first("revenue"), F.asc_nulls_last("seller_state"))


def revenue_by_seller_state_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return revenue_by_seller_state(t.order_items, t.sellers, t.order_payments, t.shop_orders)


def avg_item_price_by_seller(items: DataFrame) -> DataFrame:
    """Line rows and exact mean line price per seller, over all rows as given."""
    grouped = items.groupBy("seller_id").agg(F.count(F.lit(1)).alias("item_count"), F.sum("price").alias("_p"))
    return grouped.select(
        "seller_id", "item_count", exact_mean(F.col("_p"), F.col("item_count"), total_scale=2).alias("avg_price")
    )


def avg_item_price_by_seller_job(spark: SparkSession, root: str) -> DataFrame:
    return avg_item_price_by_seller(Tables(spark, root).order_items)


def seller_scorecard(items: DataFrame, sellers: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per seller with lines: state, orders, distinct lines, item value, mean review score.

    Each line counts once; each distinct review row of one of the seller's
    orders counts once for that seller.
    """
    lines = distinct_lines(items)
    per_seller = lines.groupBy("seller_id").agg(
        F.count_distinct("order_id").alias("order_count"),
        F.count(F.lit(1)).alias("line_count"),
        result_money(F.sum("price")).alias("items_value"),
    )
    seller_orders = lines.select("seller_id", "order_id").distinct()
    scores = (
        distinct_reviews(reviews)
        .select("order_id", "review_score")
        .join(seller_orders, "order_id")
        .groupBy("seller_id")
        .agg(F.sum("review_score").alias("_s"), F.count("review_score").alias("_n"))
    )
    joined = per_seller.join(sellers.select("seller_id", "seller_state"), "seller_id", "left").join(scores, "seller_id", "left")
    return joined.select(
        "seller_id",
        "seller_state",
        "order_count",
        "line_count",
        "items_value",
        exact_mean(F.col("_s"), F.col("_n")).alias("avg_score"),
    )


def seller_scorecard_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return seller_scorecard(t.order_items, t.sellers, t.order_reviews)


def seller_rank_within_state(items: DataFrame, sellers: DataFrame) -> DataFrame:
    """Sellers ranked by sold item value within their state; ties share a rank, the next is skipped.

    The rank is range-partitioned (see :mod:`agora.operators.ranking`), so a
    state holding most sellers is still ranked across many tasks.
    """
    values = (
        distinct_lines(items)
        .groupBy("seller_id")
        .agg(result_money(F.sum("price")).alias("items_value"))
        .join(sellers.select("seller_id", "seller_state"), "seller_id")
    )
    ranked = rank_within_group(values, "seller_state", "items_value", "state_rank")
    return ranked.select("seller_id", "seller_state", "items_value", "state_rank").orderBy(
        F.asc_nulls_last("seller_state"), "state_rank", "seller_id"
    )


def seller_rank_within_state_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return seller_rank_within_state(t.order_items, t.sellers)


def seller_late_rate(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Per seller: current delivered orders with a delivery date and the share delivered late."""
    delivered = (
        latest_order_versions(orders)
        .where(is_delivered() & F.col("order_delivered_customer_date").isNotNull())
        .select("order_id", is_late_text().alias("_late"))
    )
    seller_orders = distinct_lines(items).select("seller_id", "order_id").distinct()
    grouped = seller_orders.join(delivered, "order_id").groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("order_count"), F.count_if("_late").alias("late_count")
    )
    return grouped.select(
        "seller_id", "order_count", "late_count", percent_of(F.col("late_count"), F.col("order_count")).alias("late_pct")
    )


def seller_late_rate_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return seller_late_rate(t.order_items, t.shop_orders)


def _located_lines(items: DataFrame, sellers: DataFrame, orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Distinct lines of current orders with the seller's and the buyer's state; lines missing either drop."""
    buyers = latest_order_versions(orders).select("order_id", "customer_id").join(
        customers.dropDuplicates(["customer_id"]).select("customer_id", "customer_state"), "customer_id"
    )
    return (
        distinct_lines(items)
        .select("order_id", "seller_id", "price")
        .join(sellers.select("seller_id", "seller_state"), "seller_id")
        .join(buyers, "order_id")
    )


def state_to_state_flows(items: DataFrame, sellers: DataFrame, orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Lines, orders and item value from each seller state to each customer state."""
    lines = _located_lines(items, sellers, orders, customers)
    return (
        lines.groupBy("seller_state", "customer_state")
        .agg(
            F.count(F.lit(1)).alias("line_count"),
            F.count_distinct("order_id").alias("order_count"),
            result_money(F.sum("price")).alias("items_value"),
        )
        .orderBy(F.desc("line_count"), F.asc_nulls_last("seller_state"), F.asc_nulls_last("customer_state"))
    )


def state_to_state_flows_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return state_to_state_flows(t.order_items, t.sellers, t.shop_orders, t.shop_customers)


def same_state_sales_share(items: DataFrame, sellers: DataFrame, orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Per seller state: lines sold and the share bought by customers of the same state."""
    lines = _located_lines(items, sellers, orders, customers)
    grouped = lines.groupBy("seller_state").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.count_if(F.col("customer_state") == F.col("seller_state")).alias("same_state_lines"),
    )
    return grouped.select(
        "seller_state",
        "line_count",
        "same_state_lines",
        percent_of(F.col("same_state_lines"), F.col("line_count")).alias("same_state_pct"),
    ).orderBy(F.desc("line_count"), F.asc_nulls_last("seller_state"))


def same_state_sales_share_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return same_state_sales_share(t.order_items, t.sellers, t.shop_orders, t.shop_customers)


def seller_on_time_handover(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Per seller: lines handed to the carrier, how many after the shipping deadline, and the share.

    Each line counts once (repeated line rows are copies).  A line is handed
    over when its order's current version carries a valid carrier time; it is
    late when that time is after the line's valid shipping deadline.  Lines of
    orders missing from the order extract, or never handed over, are left
    out.  The current versions are one row per order, so the join cannot fan
    out; a seller holding many lines is pre-aggregated in every task before
    the shuffle on ``seller_id``.
    """
    handed = (
        latest_order_versions(orders)
        .select("order_id", parse_time(F.col("order_delivered_carrier_date")).alias("_handed"))
        .where(F.col("_handed").isNotNull())
    )
    lines = (
        distinct_lines(items)
        .select("order_id", "seller_id", parse_time(F.col("shipping_limit_date")).alias("_deadline"))
        .where(F.col("_deadline").isNotNull())
        .join(handed, "order_id")
    )
    grouped = lines.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("line_count"), F.count_if(F.col("_handed") > F.col("_deadline")).alias("late_count")
    )
    return grouped.select(
        "seller_id", "line_count", "late_count", percent_of(F.col("late_count"), F.col("line_count")).alias("late_pct")
    )


def seller_on_time_handover_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return seller_on_time_handover(t.order_items, t.shop_orders)


def seller_handling_time_by_state(items: DataFrame, sellers: DataFrame, orders: DataFrame) -> DataFrame:
    """Per seller state: seller-order pairs handed to the carrier, mean and longest whole days from approval.

    A pair is a seller with at least one line in an order (repeated lines
    count once); its handling time is the whole days from the current
    version's approval to its carrier handover, both valid times (negative
    when the carrier date precedes approval).  Sellers missing from the seller
    extract are left out.  The state holding most sellers is pre-aggregated in
    every task before the shuffle on ``seller_state``.
    """
    handled = (
        latest_order_versions(orders)
        .select(
            "order_id",
            whole_days(parse_time(F.col("order_approved_at")), parse_time(F.col("order_delivered_carrier_date"))).alias("_days"),
        )
        .where(F.col("_days").isNotNull())
    )
    pairs = (
        items.select("seller_id", "order_id")
        .distinct()
        .join(handled, "order_id")
        .join(sellers.select("seller_id", "seller_state"), "seller_id")
    )
    grouped = pairs.groupBy("seller_state").agg(
        F.count(F.lit(1)).alias("order_count"), F.sum("_days").alias("_total"), F.max("_days").alias("max_days")
    )
    return grouped.select(
        "seller_state", "order_count", exact_mean(F.col("_total"), F.col("order_count")).alias("avg_days"), "max_days"
    ).orderBy(F.desc("order_count"), F.asc_nulls_last("seller_state"))


def seller_handling_time_by_state_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return seller_handling_time_by_state(t.order_items, t.sellers, t.shop_orders)


# Final statuses of an order that never reached the buyer, read trimmed and lower-cased.
ENDED_STATUSES = ("canceled", "unavailable")


def seller_cancellation_rate(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Per seller: current orders holding a line of the seller, how many ended canceled or unavailable, and the share.

    Each seller and order pair counts once however many lines it has; the
    order's current version decides its status.  Lines of orders missing from
    the order extract are left out.  The seller holding a tenth of all lines is
    pre-aggregated in every task before the shuffle on ``seller_id``.
    """
    ended = F.lower(F.trim(F.col("order_status"))).isin(*ENDED_STATUSES)
    status = latest_order_versions(orders).select("order_id", ended.alias("_ended"))
    pairs = items.select("seller_id", "order_id").distinct().join(status, "order_id")
    grouped = pairs.groupBy("seller_id").agg(F.count(F.lit(1)).alias("order_count"), F.count_if("_ended").alias("ended_count"))
    return grouped.select(
        "seller_id", "order_count", "ended_count", percent_of(F.col("ended_count"), F.col("order_count")).alias("ended_pct")
    )


def seller_cancellation_rate_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return seller_cancellation_rate(t.order_items, t.shop_orders)
