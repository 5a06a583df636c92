"""Buyers: repeat purchase, basket size and review scores by category."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from agora.functions.dates import month_start, parse_time, whole_days
from agora.functions.numbers import exact_mean, percent_of, rounded_ratio
from agora.functions.text import fold_text
from agora.operators.shares import category_lines_per_order, order_rows, payments_per_order, reviews_per_order, share_of_total
from agora.operators.versions import distinct_lines, distinct_payments, latest_order_versions
from agora.plans.common import result_money
from agora.plans.delivery import deliveries_with_buyers, is_late_text
from agora.sources.tables import Tables


def category_review_scores(
    reviews: DataFrame, orders: DataFrame, items: DataFrame, products: DataFrame, min_reviews: int = 50
) -> DataFrame:
    """Mean review score and counted reviews per category, for categories with ``min_reviews``.

    The specification joins reviews, order rows, lines and products, so a
    review counts once per line of its order in the category (and per order
    row).  Reviews and order rows are reduced per order first and weighted by
    the lines.  Worst first.
    """
    lines = category_lines_per_order(items, products)
    joined = lines.join(reviews_per_order(reviews), "order_id").join(order_rows(orders), "order_id")
    weight = F.col("lines") * F.col("order_rows")
    grouped = joined.groupBy("category").agg(
        F.sum(F.col("score_sum") * weight).alias("_score_sum"),
        F.sum(F.col("score_n") * weight).alias("_score_n"),
        F.sum(F.col("review_ids") * weight).alias("review_count"),
    )
    return (
        grouped.where(F.col("review_count") >= min_reviews)
        .select("category", exact_mean(F.col("_score_sum"), F.col("_score_n")).alias("avg_score"), "review_count")
        .orderBy(F.asc_nulls_last("avg_score"), F.asc_nulls_last("category"))
    )


def category_review_scores_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return category_review_scores(t.order_reviews, t.shop_orders, t.order_items, t.products)


def basket_size_profile(items: DataFrame, payments: DataFrame) -> DataFrame:
    """Orders and mean paid value per number of joined line rows (lines times payments).

    Any status; orders absent from the orders table count.  Per order, the
    joined rows with a line number are ``lines_with_id * payments`` and the
    joined value is ``lines * payment total``.  Smallest basket first.
    """
    lines = items.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("_lines"), F.count("order_item_id").alias("_lines_with_id")
    )
    per_order = lines.join(payments_per_order(payments), "order_id").select(
        (F.col("_lines_with_id") * F.col("pay_rows")).alias("item_count"),
        (F.col("pay_value") * F.col("_lines")).alias("_value"),
    )
    grouped = per_order.groupBy("item_count").agg(
        F.count(F.lit(1)).alias("order_count"), F.sum("_value").alias("_total"), F.count("_value").alias("_valued")
    )
    return grouped.select(
        "item_count",
        "order_count",
        exact_mean(F.col("_total"), F.col("_valued"), total_scale=2).alias("avg_order_value"),
    ).orderBy("item_count")


def basket_size_profile_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return basket_size_profile(t.order_items, t.order_payments)


def purchase_frequency(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Persons per number of distinct orders placed, and their share of all persons with an order.

    Lowest frequency first.
    """
    per_person = deliveries_with_buyers(orders, customers).groupBy("customer_unique_id").agg(F.count_distinct("order_id").alias("orders_per_customer"))
    grouped = per_person.groupBy("orders_per_customer").agg(F.count(F.lit(1)).alias("customer_count"))
    return grouped.select(
        "orders_per_customer", "customer_count", share_of_total("customer_count").alias("customer_pct")
    ).orderBy("orders_per_customer")


def purchase_frequency_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return purchase_frequency(t.shop_orders, t.shop_customers)


def _accounts(customers: DataFrame) -> DataFrame:
    """One row per buyer account; repeated account rows are copies."""
    return customers.dropDuplicates(["customer_id"])


def customers_by_state(customers: DataFrame) -> DataFrame:
    """Buyer accounts and persons per stored customer state, largest first."""
    grouped = _accounts(customers).groupBy(F.col("customer_state").alias("state")).agg(
        F.count("customer_id").alias("customer_count"), F.count_distinct("customer_unique_id").alias("person_count")
    )
    return grouped.orderBy(F.desc("customer_count"), F.asc_nulls_last("state"))


def customers_by_state_job(spark: SparkSession, root: str) -> DataFrame:
    return customers_by_state(Tables(spark, root).shop_customers)


def late_ratio_by_customer(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Per person: distinct orders, orders with a late row, and orders per late order."""
    joined = orders.select("order_id", "customer_id", is_late_text().alias("_late")).join(
        customers.select("customer_id", "customer_unique_id"), "customer_id"
    )
    per_order = joined.groupBy("customer_unique_id", "order_id").agg(F.bool_or(F.coalesce("_late", F.lit(False))).alias("_late"))
    grouped = per_order.groupBy("customer_unique_id").agg(
        F.count(F.lit(1)).alias("order_count"), F.count_if("_late").alias("late_count")
    )
    return grouped.select(
        "customer_unique_id",
        "order_count",
        "late_count",
        rounded_ratio(F.col("order_count"), F.col("late_count")).alias("orders_per_late"),
    )


def late_ratio_by_customer_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return late_ratio_by_customer(t.shop_orders, t.shop_customers)


def _current_purchases(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Current order versions joined to their account: person, order and valid purchase time (or NULL)."""
    current = latest_order_versions(orders).select(
        "order_id", "customer_id", parse_time(F.col("order_purchase_timestamp")).alias("purchased_at")
    )
    return current.join(_accounts(customers).select("customer_id", "customer_unique_id"), "customer_id")


def customer_rfm(orders: DataFrame, customers: DataFrame, payments: DataFrame) -> DataFrame:
    """Recency, frequency and monetary value per person.

    Each order counts once in its current version and each payment once.
    ``as_of`` is the day after the latest valid purchase among all rows,
    computed as a scalar subquery; recency is whole days from the date of the
    person's last purchase to it.
    """
    latest_day = orders.select(F.max(parse_time(F.col("order_purchase_timestamp")).cast("date"))).scalar()
    as_of = F.date_add(latest_day, 1)
    paid = distinct_payments(payments).groupBy("order_id").agg(F.sum("payment_value").alias("_paid"))
    per_order = _current_purchases(orders, customers).join(paid, "order_id", "left")
    grouped = per_order.groupBy("customer_unique_id").agg(
        F.max("purchased_at").alias("last_purchase"),
        F.count_distinct("order_id").alias("frequency"),
        result_money(F.coalesce(F.sum("_paid"), F.lit(0))).alias("monetary"),
    )
    return grouped.select(
        "customer_unique_id",
        "last_purchase",
        F.datediff(as_of, F.col("last_purchase").cast("date")).alias("recency_days"),
        "frequency",
        "monetary",
    )


def customer_rfm_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return customer_rfm(t.shop_orders, t.shop_customers, t.order_payments)


def _months_apart(later, earlier):
    return ((F.year(later) - F.year(earlier)) * 12 + F.month(later) - F.month(earlier)).cast("int")


def monthly_cohort_retention(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Share of each first-purchase monthly cohort active in each later month.

    Activity is the distinct (person, purchase month) of order rows with a valid
    purchase time; a person's cohort is their first such month.
    """
    active = (
        orders.select("customer_id", month_start(parse_time(F.col("order_purchase_timestamp"))).alias("_m"))
        .where(F.col("_m").isNotNull())
        .join(customers.select("customer_id", "customer_unique_id"), "customer_id")
        .select("customer_unique_id", "_m")
        .distinct()
    )
    cohorts = active.groupBy("customer_unique_id").agg(F.min("_m").alias("cohort_month"))
    offsets = active.join(cohorts, "customer_unique_id").select(
        "cohort_month", _months_apart(F.col("_m"), F.col("cohort_month")).alias("month_offset")
    )
    grouped = offsets.groupBy("cohort_month", "month_offset").agg(F.count(F.lit(1)).alias("active_persons"))
    size = F.max(F.when(F.col("month_offset") == 0, F.col("active_persons"))).over(Window.partitionBy("cohort_month"))
    return (
        grouped.withColumn("cohort_size", size)
        .select(
            "cohort_month",
            "month_offset",
            "cohort_size",
            "active_persons",
            percent_of(F.col("active_persons"), F.col("cohort_size")).alias("retention_pct"),
        )
        .orderBy("cohort_month", "month_offset")
    )


def monthly_cohort_retention_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return monthly_cohort_retention(t.shop_orders, t.shop_customers)


def repeat_purchase_interval(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """For persons with two or more orders with a valid purchase: first two purchase times and days between.

    Orders are taken once, in the latest of their versions that has a valid
    purchase time.  The first two purchases
    come from two ``min`` aggregates over (time, order) rather than a sort per
    person, so a person with very many orders never lands whole in one sorted
    task.
    """
    bought = (
        _current_purchases(orders.where(parse_time(F.col("order_purchase_timestamp")).isNotNull()), customers)
        .select("customer_unique_id", "order_id", F.struct("purchased_at", "order_id").alias("_p"))
    )
    first = bought.groupBy("customer_unique_id").agg(
        F.min("_p").alias("_first"), F.count_distinct("order_id").alias("order_count")
    ).where(F.col("order_count") >= 2)
    second = (
        bought.join(first, "customer_unique_id")
        .where(F.col("_p") > F.col("_first"))
        .groupBy("customer_unique_id")
        .agg(F.min("_p").alias("_second"), F.first("_first").alias("_first"), F.first("order_count").alias("order_count"))
    )
    return second.select(
        "customer_unique_id",
        F.col("_first.purchased_at").alias("first_purchase"),
        F.col("_second.purchased_at").alias("second_purchase"),
        whole_days(F.col("_first.purchased_at"), F.col("_second.purchased_at")).alias("days_to_second"),
        "order_count",
    )


def repeat_purchase_interval_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return repeat_purchase_interval(t.shop_orders, t.shop_customers)


def normalized_city_counts(customers: DataFrame) -> DataFrame:
    """Accounts and raw spellings per (state, normalized city key).

    Accounts are first counted per state and raw spelling (a partial
    aggregate before the shuffle), so the Python accent folding runs once per
    distinct spelling rather than once per account; the spellings of a key are
    then the rows summed into it.
    """
    per_spelling = (
        _accounts(customers)
        .groupBy(F.col("customer_state").alias("state"), "customer_city")
        .agg(F.count("customer_id").alias("_accounts"))
    )
    keyed = per_spelling.select("state", "customer_city", "_accounts", fold_text(F.col("customer_city")).alias("city_key"))
    return (
        keyed.where(F.col("city_key") != "")
        .groupBy("state", "city_key")
        .agg(F.sum("_accounts").alias("account_count"), F.count("customer_city").alias("spelling_count"))
        .orderBy(F.asc_nulls_last("state"), "city_key")
    )


def normalized_city_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return normalized_city_counts(Tables(spark, root).shop_customers)


def distinct_customers_approx(orders: DataFrame, customers: DataFrame, lg_config_k: int = 16) -> DataFrame:
    """Estimated distinct purchasing persons per month of a valid purchase.

    One DataSketches HLL sketch per month, built partially on every partition
    and merged after the shuffle, so only sketches move, never person ids.
    ``lg_config_k`` 16 gives a relative standard error of about 0.4%, keeping a
    2% error at five standard errors; small months are counted exactly by the
    sketch's list mode.
    """
    joined = (
        orders.select("customer_id", month_start(parse_time(F.col("order_purchase_timestamp"))).alias("order_month"))
        .where(F.col("order_month").isNotNull())
        .join(customers.select("customer_id", "customer_unique_id"), "customer_id")
    )
    return (
        joined.groupBy("order_month")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("customer_unique_id", lg_config_k)).cast("double").alias("persons_estimate"))
        .orderBy("order_month")
    )


def distinct_customers_approx_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return distinct_customers_approx(t.shop_orders, t.shop_customers)


def freight_share_by_state(items: DataFrame, orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Per customer state: item value, freight value and freight's share of both, each line once."""
    buyers = latest_order_versions(orders).select("order_id", "customer_id").join(
        _accounts(customers).select("customer_id", "customer_state"), "customer_id"
    )
    joined = distinct_lines(items).select("order_id", "price", "freight_value").join(buyers, "order_id")
    grouped = joined.groupBy(F.col("customer_state").alias("state")).agg(
        result_money(F.sum("price")).alias("items_value"), result_money(F.sum("freight_value")).alias("freight_value")
    )
    return grouped.select(
        "state",
        "items_value",
        "freight_value",
        percent_of(F.col("freight_value"), F.col("items_value") + F.col("freight_value"), scale=2).alias("freight_pct"),
    ).orderBy(F.desc("items_value"), F.asc_nulls_last("state"))


def freight_share_by_state_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return freight_share_by_state(t.order_items, t.shop_orders, t.shop_customers)
