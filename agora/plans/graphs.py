"""Graph analyses: product co-purchase rank and seller-buyer components."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agora.operators.graph import group_pagerank, min_label_components
from agora.operators.pairs import copurchase_degrees, order_products
from agora.sources.tables import Tables


def copurchase_product_rank(items: DataFrame, damping: float = 0.85) -> DataFrame:
    """Weighted PageRank of products on the graph of products bought together.

    Edge weight is the number of distinct orders holding both products; nodes
    are products sharing an order with another product.  The rank is iterated
    on the order-product memberships, without listing pairs.  The degree lists
    the pairs of small orders and counts those of large ones by signature.
    """
    memberships = order_products(items).select(F.col("order_id").alias("group"), F.col("product_id").alias("node"))
    ranked = group_pagerank(memberships, damping).select(F.col("node").alias("product_id"), "rank_value")
    return ranked.join(copurchase_degrees(items), "product_id").orderBy(F.desc("rank_value"), "product_id")


def copurchase_product_rank_job(spark: SparkSession, root: str) -> DataFrame:
    return copurchase_product_rank(Tables(spark, root).order_items)


def seller_customer_components(items: DataFrame, orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Sellers grouped into components linked through persons who bought from them.

    A seller and a person are linked by a line of the seller in an order (any
    status or version) whose account belongs to the person.  The component id
    is its smallest seller id.
    """
    accounts = orders.select("order_id", "customer_id").distinct().join(
        customers.select("customer_id", "customer_unique_id").distinct(), "customer_id"
    )
    links = (
        items.select("order_id", "seller_id")
        .distinct()
        .join(accounts, "order_id")
        .select(F.col("seller_id").alias("left"), F.col("customer_unique_id").alias("right"))
    )
    nodes = min_label_components(links)
    sizes = nodes.groupBy("component").agg(
        F.count_if(F.col("node_side") == "left").alias("component_sellers"),
        F.count_if(F.col("node_side") == "right").alias("component_persons"),
    )
    sellers = nodes.where(F.col("node_side") == "left").select(F.col("node").alias("seller_id"), "component")
    return sellers.join(sizes, "component").select(
        "seller_id", F.col("component").alias("component_id"), "component_sellers", "component_persons"
    ).orderBy("component_id", "seller_id")


def seller_customer_components_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return seller_customer_components(t.order_items, t.shop_orders, t.shop_customers)
