"""Who buys which product categories, and in which order."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agora.operators.versions import current_purchases
from agora.sources.tables import Tables
from agora.workspace import run_folder

#: Entries of an audience summary, as a power of two: a megabyte at most, and an error of about 0.3 %.
SUMMARY_SIZE = 17


def _line_categories(items: DataFrame, products: DataFrame) -> DataFrame:
    categories = products.select("product_id", F.col("product_category_name").alias("category")).where("category is not null")
    return items.select("order_id", "product_id").join(categories, "product_id").select("order_id", "category")


def category_purchase_sequences(orders: DataFrame, customers: DataFrame, items: DataFrame, products: DataFrame, percent: int = 10) -> DataFrame:
    """Sequences of categories that at least ``percent`` of all returning persons bought one after another.

    A person follows a sequence if each category occurs in a later purchase than the
    one before it.  Whatever follows, it is best to have finished early, so for each
    person and sequence only the earliest finish is kept.  A sequence can only be
    common if it is without its last category, so common ones grow by one
    category a round until none is left.  Columns: sequence, person_count, person_share.
    """
    spark, out = orders.sparkSession, run_folder(orders.sparkSession, "purchase-sequences")

    def kept(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{out}/{name}")
        return spark.read.schema(df.schema).parquet(f"{out}/{name}")

    accounts = customers.select("customer_id", F.col("customer_unique_id").alias("person")).dropDuplicates(["customer_id"])
    bought = (
        _line_categories(items, products).join(current_purchases(orders), "order_id").join(accounts, "customer_id").select("person", F.col("purchased_at").alias("at"), "category").distinct()
    )
    returning = bought.groupBy("person").agg(F.min("at").alias("_first"), F.max("at").alias("_last")).where("_first < _last").select("person")
    bought = kept(bought.join(returning, "person", "left_semi"), "bought")
    persons = bought.select("person").distinct().count()
    least = max(2, -(-persons * percent // 100))

    def common(finished: DataFrame, length: int) -> tuple[DataFrame, DataFrame]:
        finished = kept(finished, f"finished-{length}")
        counts = kept(finished.groupBy("sequence").agg(F.count(F.lit(1)).alias("person_count")).where(F.col("person_count") >= least), f"common-{length}")
        return finished.join(counts, "sequence", "left_semi"), counts

    finished, counts = common(bought.groupBy("person", F.array("category").alias("sequence")).agg(F.min("at").alias("finish")), 1)
    further = bought.join(counts.select(F.col("sequence")[0].alias("category")), "category", "left_semi").select("person", "at", "category")
    found = [counts.limit(0)]
    while not counts.isEmpty():
        longer = finished.join(further, "person").where("at > finish").groupBy("person", F.array_append("sequence", F.col("category")).alias("sequence")).agg(F.min("at").alias("finish"))
        finished, counts = common(longer, len(found) + 1)
        found.append(counts)
    return reduce(DataFrame.unionByName, found).select(F.array_join("sequence", " > ").alias("sequence"), "person_count", (F.col("person_count") / persons).alias("person_share"))


def category_purchase_sequences_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return category_purchase_sequences(t.shop_orders, t.shop_customers, t.order_items, t.products)


def audience_summaries(orders: DataFrame, customers: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """``(category, audience)``: a sketch of the distinct persons with a line of the category, in an order of any status."""
    accounts = customers.select("customer_id", "customer_unique_id").dropDuplicates(["customer_id"])
    buyers = orders.select("order_id", "customer_id").distinct().join(accounts, "customer_id")
    return _line_categories(items, products).join(buyers, "order_id").groupBy("category").agg(F.theta_sketch_agg("customer_unique_id", SUMMARY_SIZE).alias("audience"))


def merged_summaries(*summaries: DataFrame) -> DataFrame:
    """One summary per category from those of separate parts of the orders."""
    return reduce(DataFrame.unionByName, summaries).groupBy("category").agg(F.theta_union_agg("audience", SUMMARY_SIZE).alias("audience"))


def audience_overlaps(summaries: DataFrame) -> DataFrame:
    """Persons in either and in both of every two categories' audiences, from ``summaries`` alone.

    Every pair counts, with common buyers or without, so the categories, a short
    list, meet by their order only.
    """
    first = summaries.select(F.col("category").alias("category_a"), F.col("audience").alias("_a"))
    second = summaries.select(F.col("category").alias("category_b"), F.col("audience").alias("_b"))
    return first.join(second, F.col("category_a") < F.col("category_b")).select(
        "category_a",
        "category_b",
        F.theta_sketch_estimate(F.theta_union("_a", "_b", SUMMARY_SIZE)).cast("double").alias("either_estimate"),
        F.theta_sketch_estimate(F.theta_intersection("_a", "_b")).cast("double").alias("both_estimate"),
    )


def category_audience_overlap_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    saved = f"{run_folder(spark, 'audience-summaries')}/summaries"
    audience_summaries(t.shop_orders, t.shop_customers, t.order_items, t.products).write.parquet(saved)
    return audience_overlaps(spark.read.parquet(saved))
