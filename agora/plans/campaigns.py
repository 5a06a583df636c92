"""Findings for planning campaigns: unusual sales days, and categories bought together."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from agora.functions.dates import parse_time
from agora.operators.versions import latest_order_versions
from agora.sources.tables import Tables

WEEKS = 8


def unusual_sales_days(orders: DataFrame) -> DataFrame:
    """Orders per day against the median of the same weekday in the eight weeks before.

    A day is unusual with more than twice or less than half of that median.
    Days without orders count as 0; days with too little history get NULL.
    Everything after the first aggregation has one row per calendar day.

    Columns: order_day, order_count, expected_orders, is_unusual.
    """
    day = parse_time(F.col("order_purchase_timestamp")).cast("date")
    counts = latest_order_versions(orders).select(day.alias("order_day")).where(F.col("order_day").isNotNull())
    counts = counts.groupBy("order_day").agg(F.count(F.lit(1)).alias("_n"))
    span = counts.agg(F.min("order_day").alias("first"), F.max("order_day").alias("last"))
    calendar = span.where(F.col("first").isNotNull()).select(F.explode(F.sequence("first", "last")).alias("order_day"))
    same_weekday = Window.partitionBy(F.dayofweek("order_day")).orderBy("order_day").rowsBetween(-WEEKS, -1)
    days = calendar.join(counts, "order_day", "left").select("order_day", F.coalesce("_n", F.lit(0)).alias("order_count"))
    days = days.withColumn("_before", F.sort_array(F.collect_list("order_count").over(same_weekday)))
    # The two middle counts together are twice the median.
    middle = F.when(F.size("_before") == WEEKS, F.get("_before", F.lit(WEEKS // 2 - 1)) + F.get("_before", F.lit(WEEKS // 2)))
    return days.withColumn("_twice", middle).select(
        "order_day",
        "order_count",
        (F.col("_twice") * F.lit("0.5").cast("decimal(2,1)")).cast("decimal(22,2)").alias("expected_orders"),
        ((F.col("order_count") > F.col("_twice")) | (4 * F.col("order_count") < F.col("_twice"))).alias("is_unusual"),
    )


def unusual_sales_days_job(spark: SparkSession, root: str) -> DataFrame:
    return unusual_sales_days(Tables(spark, root).shop_orders)


def category_basket_rules(items: DataFrame, products: DataFrame, per_mille: int = 1) -> DataFrame:
    """Product categories found together in at least ``per_mille`` thousandths of all orders, as rules.

    A rule leads from a set of categories of any size to one more; at least two
    orders must hold all of them.  Frequent sets come from parallel FP-growth.

    Columns: antecedent (names in order, joined by `` + ``), consequent, basket_count, confidence, lift.
    """
    named = products.where(F.col("product_category_name").isNotNull()).select("product_id", "product_category_name")
    baskets = (
        items.select("order_id", "product_id")
        .join(named, "product_id")
        .groupBy("order_id")
        .agg(F.collect_set("product_category_name").alias("items"))  # at most one entry per category
        .select("items")
    )
    total = baskets.count()
    least = max(2, -(-total * per_mille // 1000))
    # Half a basket below the least count, so that rounding the share can't move it.
    growth = FPGrowth(itemsCol="items", minSupport=min(1.0, (least - 0.5) / max(total, 1)), minConfidence=0.0)
    rules = growth.fit(baskets).associationRules
    return rules.select(
        F.array_join(F.array_sort("antecedent"), " + ").alias("antecedent"),
        F.get("consequent", F.lit(0)).alias("consequent"),
        F.round(F.col("support") * total).cast("bigint").alias("basket_count"),
        "confidence",
        "lift",
    ).where(F.col("basket_count") >= least)


def category_basket_rules_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return category_basket_rules(t.order_items, t.products)
