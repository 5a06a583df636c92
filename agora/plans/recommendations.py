"""Products to recommend to each person, learned from what all persons bought.

Most persons buy once, so popularity says most about what sells next.  The
model adds what repeat buyers show: how much likelier a person is to choose
another product of a category they already bought from.  A product's score for a
person is its number of buyers, times that factor if the person knows the category.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from agora.operators.ranking import rank_within_group
from agora.operators.versions import distinct_lines
from agora.plans.models import RETURN_DAYS, last_days_start, purchases_by_person
from agora.sources.tables import Tables
from agora.workspace import run_folder

#: Products recommended to each person.
RECOMMENDED = 5
#: A category's factor starts at 1, as if so many products had been bought by chance.
PRIOR_PRODUCTS = 20
#: The list of all products; every category has a list of its own.
ALL_PRODUCTS = "all"


def category_loyalty(bought: DataFrame) -> DataFrame:
    """``(category, loyalty)``: how much likelier than by chance a buyer's other products are of the same category.

    ``bought`` has one row per ``person`` and ``product_id``, with its ``category``.
    Each person's other products weigh one in all, so no big buyer rules a factor.
    It is never below 1.
    """
    per_category = bought.groupBy("person", "category").agg(F.count(F.lit(1)).alias("_here"))
    totals = per_category.groupBy("person").agg(F.sum("_here").alias("_all")).where("_all > 1")
    shares = bought.groupBy("category").agg(F.count(F.lit(1)).alias("_n")).withColumn("_share", F.col("_n") / bought.select(F.count(F.lit(1))).scalar())
    seen = (
        per_category.join(totals, "person")
        .groupBy("category")
        .agg(F.sum(F.col("_here") * (F.col("_here") - 1) / (F.col("_all") - 1)).alias("_same"), F.sum("_here").alias("_bought"))
    )
    by_chance = F.col("_bought") * F.col("_share")
    factor = (F.col("_same") + PRIOR_PRODUCTS) / (by_chance + PRIOR_PRODUCTS)
    return shares.join(seen, "category", "left").select("category", F.greatest(F.coalesce(factor, F.lit(1.0)), F.lit(1.0)).alias("loyalty"))


def product_lists(bought: DataFrame) -> DataFrame:
    """The model: products by number of buyers, in the list of all and in that of their category.

    Columns: list, place (from 1, ties to the smaller product_id), product_id, score.
    """
    buyers = bought.groupBy("product_id", "category").agg(F.count(F.lit(1)).alias("buyers"))
    everywhere = buyers.select(F.lit(ALL_PRODUCTS).alias("list"), "product_id", "buyers", F.col("buyers").cast("double").alias("score"))
    in_category = buyers.join(category_loyalty(bought), "category").select(
        F.concat(F.lit("category "), "category").alias("list"), "product_id", "buyers", (F.col("buyers") * F.col("loyalty")).alias("score")
    )
    order = F.struct("buyers", (-F.col("product_id")).alias("_id"))
    ranked = rank_within_group(everywhere.union(in_category).withColumn("_order", order), "list", "_order", "place")
    return ranked.select("list", "place", "product_id", "score")


def best_unbought(bought: DataFrame, lists: DataFrame, count: int = RECOMMENDED) -> DataFrame:
    """The first ``count`` products that a person has not bought, of each list with one that they have.

    No list is walked: the ``t``-th choice stands at place ``t``, moved down by one
    for each bought product with fewer than ``t`` unbought ones before it.
    Columns: person, list, product_id, score.
    """
    own = Window.partitionBy("person", "list").orderBy("place")
    held = bought.select("person", "product_id").join(lists, "product_id").withColumn("_free", F.col("place") - F.row_number().over(own))
    places = F.array(*(F.lit(t) + F.count_if(F.col("_free") < t) for t in range(1, count + 1)))
    wanted = held.groupBy("person", "list").agg(places.alias("_places")).select("person", "list", F.explode("_places").alias("place"))
    return wanted.join(lists.withColumn("place", F.col("place").cast("long")), ["list", "place"]).select("person", "list", "product_id", "score")


def recommend(choices: DataFrame, count: int = RECOMMENDED) -> DataFrame:
    """``(customer_unique_id, rank, product_id)``: each person's ``count`` best choices, ties to the smaller product_id.

    A product outside all of a person's choices has ``count`` better ones in its
    list, so the choices always hold the best of all products.
    """
    best = choices.groupBy("person", "product_id").agg(F.max("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("person").orderBy(F.desc("score"), "product_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= count).select(F.col("person").alias("customer_unique_id"), "rank", "product_id")


def product_recommendations_run(t: Tables, out: str) -> DataFrame:
    """Recommend from what was bought up to 180 days before the latest purchase; judge by what was bought since.

    Writes the model (``lists``), the recommendations and a metrics row: persons
    who then bought something new to them, those who bought a recommended product
    (``hits``), and the hits of giving everyone the most popular products.
    """
    spark = t.shop_orders.sparkSession
    lines = distinct_lines(t.order_items).select("order_id", "product_id").where(F.col("product_id").isNotNull())
    purchases = purchases_by_person(t).join(lines, "order_id").select("person", "purchased_at", "product_id").checkpoint()
    cutoff = last_days_start(purchases, RETURN_DAYS)
    categories = t.products.select("product_id", F.col("product_category_name").alias("category"))
    bought = purchases.where(F.col("purchased_at") < cutoff).select("person", "product_id").distinct().join(categories, "product_id", "left").checkpoint()
    product_lists(bought).write.parquet(f"{out}/lists")
    choices = best_unbought(bought, spark.read.parquet(f"{out}/lists")).checkpoint()
    recommend(choices).write.parquet(f"{out}/recommendations")
    recommended = spark.read.parquet(f"{out}/recommendations")

    key = ["customer_unique_id", "product_id"]
    later = purchases.where(F.col("purchased_at") >= cutoff).select(F.col("person").alias("customer_unique_id"), "product_id").distinct()
    new = later.join(bought.withColumnRenamed("person", "customer_unique_id"), key, "left_anti").join(recommended, "customer_unique_id", "left_semi")
    popular = recommend(choices.where(F.col("list") == ALL_PRODUCTS))
    persons = F.count_distinct("customer_unique_id")
    row = (
        new.agg(persons.alias("buyers_of_new_products")).first()[0],
        new.join(recommended, key, "left_semi").agg(persons).first()[0],
        new.join(popular, key, "left_semi").agg(persons).first()[0],
    )
    spark.createDataFrame([row], "buyers_of_new_products long, hits long, baseline_hits long").coalesce(1).write.json(f"{out}/metrics")
    return recommended


def product_recommendations_job(spark: SparkSession, root: str) -> DataFrame:
    return product_recommendations_run(Tables(spark, root), run_folder(spark, "product-recommendations"))
