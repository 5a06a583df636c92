"""Products and categories: sales, sizes, trends and bought-together pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from agora.functions.dates import month_start, parse_time
from agora.functions.numbers import exact_mean
from agora.operators.pairs import copurchase_pairs
from agora.operators.versions import distinct_lines, latest_order_versions
from agora.plans.common import is_delivered, result_money
from agora.sources.tables import Tables

# Product weight bands: (upper bound in grams, exclusive; label); heavier is the last label.
WEIGHT_BANDS = ((500, "0-499 g"), (2000, "500-1999 g"), (10000, "2000-9999 g"))
HEAVIEST_BAND = "10000+ g"


def top_products_by_sales(items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` products with the largest summed line price, ranked 1..k (ties to the smaller id)."""
    totals = items.groupBy("product_id").agg(
        result_money(F.sum("price")).alias("total_price"), F.count(F.lit(1)).alias("line_count")
    )
    order = (F.desc_nulls_last("total_price"), F.asc("product_id"))
    top = totals.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank_no"), "product_id", "total_price", "line_count"
    )


def top_products_by_sales_job(spark: SparkSession, root: str) -> DataFrame:
    return top_products_by_sales(Tables(spark, root).order_items)


def category_item_threshold(items: DataFrame, products: DataFrame, minimum: int = 50) -> DataFrame:
    """Categories with at least ``minimum`` sold line rows, with their distinct products."""
    # Counted before they meet the products, so a popular product brings one row to the join.
    sold = items.groupBy("product_id").agg(F.count(F.lit(1)).alias("_lines"))
    grouped = (
        sold.join(products.select("product_id", "product_category_name"), "product_id")
        .where(F.col("product_category_name").isNotNull())
        .groupBy(F.col("product_category_name").alias("category"))
        .agg(F.sum("_lines").alias("item_count"), F.count_distinct("product_id").alias("product_count"))
    )
    return grouped.where(F.col("item_count") >= minimum).orderBy(F.desc("item_count"), "category")


def category_item_threshold_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return category_item_threshold(t.order_items, t.products)


def weight_band(grams):
    band = F.lit(HEAVIEST_BAND)
    for bound, label in reversed(WEIGHT_BANDS):
        band = F.when(grams < bound, F.lit(label)).otherwise(band)
    return band


def product_size_freight_ratio(items: DataFrame, products: DataFrame) -> DataFrame:
    """Per product weight band: distinct lines, mean freight and mean price."""
    joined = distinct_lines(items).select("product_id", "price", "freight_value").join(
        products.select("product_id", "product_weight_g"), "product_id"
    )
    grouped = (
        joined.where(F.col("product_weight_g").isNotNull())
        .groupBy(weight_band(F.col("product_weight_g")).alias("weight_band"))
        .agg(F.count(F.lit(1)).alias("line_count"), F.sum("freight_value").alias("_f"), F.sum("price").alias("_p"))
    )
    return grouped.select(
        "weight_band",
        "line_count",
        exact_mean(F.col("_f"), F.col("line_count"), total_scale=2).alias("avg_freight"),
        exact_mean(F.col("_p"), F.col("line_count"), total_scale=2).alias("avg_price"),
    ).orderBy("weight_band")


def product_size_freight_ratio_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return product_size_freight_ratio(t.order_items, t.products)


def category_monthly_trend(items: DataFrame, products: DataFrame, orders: DataFrame) -> DataFrame:
    """Lines, orders and item value per category (NULL its own group) and purchase month.

    Current order versions with a valid purchase time; each line once.
    """
    current = latest_order_versions(orders).select(
        "order_id", month_start(parse_time(F.col("order_purchase_timestamp"))).alias("order_month")
    ).where(F.col("order_month").isNotNull())
    joined = (
        distinct_lines(items)
        .select("order_id", "product_id", "price")
        .join(current, "order_id")
        .join(products.select("product_id", "product_category_name"), "product_id")
    )
    return (
        joined.groupBy(F.col("product_category_name").alias("category"), "order_month")
        .agg(
            F.count(F.lit(1)).alias("line_count"),
            F.count_distinct("order_id").alias("order_count"),
            result_money(F.sum("price")).alias("items_value"),
        )
        .orderBy(F.asc_nulls_last("category"), "order_month")
    )


def category_monthly_trend_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return category_monthly_trend(t.order_items, t.products, t.shop_orders)


def category_translation_revenue(
    items: DataFrame, products: DataFrame, translation: DataFrame, orders: DataFrame
) -> DataFrame:
    """Item value of current delivered orders per category under its English name.

    Each line counts once; a code with no English name keeps its code, and
    codes sharing a name merge.
    """
    delivered = latest_order_versions(orders).where(is_delivered()).select("order_id")
    named = products.select("product_id", "product_category_name").where(F.col("product_category_name").isNotNull())
    named = named.join(translation, "product_category_name", "left").select(
        "product_id", F.coalesce("product_category_name_english", "product_category_name").alias("category_name")
    )
    joined = distinct_lines(items).select("order_id", "product_id", "price").join(delivered, "order_id").join(named, "product_id")
    return (
        joined.groupBy("category_name")
        .agg(
            F.count_distinct("order_id").alias("order_count"),
            F.count(F.lit(1)).alias("line_count"),
            result_money(F.sum("price")).alias("items_value"),
        )
        .orderBy(F.desc("items_value"), "category_name")
    )


def category_translation_revenue_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return category_translation_revenue(t.order_items, t.products, t.category_translation, t.shop_orders)


def product_copurchase_pairs(items: DataFrame, min_orders: int = 2) -> DataFrame:
    """Unordered pairs of different products found together in at least ``min_orders`` orders."""
    return copurchase_pairs(items, min_orders)


def product_copurchase_pairs_job(spark: SparkSession, root: str) -> DataFrame:
    return product_copurchase_pairs(Tables(spark, root).order_items)


def heavy_hitter_products(items: DataFrame, share: float = 0.001) -> DataFrame:
    """Products on at least ``share`` of all line rows, with their line counts.

    Counts are exact: a partial (map-side) count per product followed by one
    shuffle is already cheaper than a sketch here, and an exact count lies
    inside every error bound a sketch would be allowed.  The threshold is a
    scalar subquery over the same lines.
    """
    total = items.select(F.count(F.lit(1))).scalar()
    counts = items.groupBy("product_id").agg(F.count(F.lit(1)).alias("line_count_estimate"))
    return counts.where(F.col("line_count_estimate") >= total * F.lit(share)).orderBy(
        F.desc("line_count_estimate"), "product_id"
    )


def heavy_hitter_products_job(spark: SparkSession, root: str) -> DataFrame:
    return heavy_hitter_products(Tables(spark, root).order_items)
