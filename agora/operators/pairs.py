"""Pairs of products bought in the same order, without listing the pairs of large orders.

A pair's count is the number of orders holding both products.  Listing each
order's pairs costs the square of its size, so one order holding a large share
of all lines would dominate the whole job.  Orders are therefore split by their
number of distinct products:

- *Small orders* (at most ``large_order`` products) list their pairs through a
  self-join on the order.  This costs at most ``large_order`` times their
  lines.
- *Large orders* never list pairs.  Products found in exactly the same large
  orders share a *signature*, a digest of those orders.  Two signatures share
  as many large orders as their rows ``(signature, order)`` have in common,
  which is counted once per pair of signatures.  A pair found in a small order
  adds that number to its small-order count.  A pair found in no small order
  lives only in large orders: it is expanded from signatures that share enough
  large orders, so nothing is listed that is not part of the result.

No row holds a list of orders.  Products in fewer than ``min_orders`` orders are
dropped first: a pair is never more frequent than either of its products (the
Apriori rule), so this loses no pair.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Orders with more distinct products than this never list their pairs.
LARGE_ORDER_PRODUCTS = 1000


def order_products(items: DataFrame) -> DataFrame:
    """Distinct ``(order_id, product_id)`` of the lines."""
    return items.select("order_id", "product_id").distinct()


def baskets(items: DataFrame, min_orders: int = 1) -> DataFrame:
    """``(order_id, product_id, basket_size)`` for orders with two or more products.

    With ``min_orders`` > 1, products in fewer orders are removed first and the
    basket sizes count what is left.
    """
    kept = order_products(items)
    if min_orders > 1:
        frequent = (
            kept.groupBy("product_id").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= min_orders).select("product_id")
        )
        kept = kept.join(frequent, "product_id", "left_semi")
    sizes = kept.groupBy("order_id").agg(F.count(F.lit(1)).alias("basket_size")).where(F.col("basket_size") > 1)
    return kept.join(sizes, "order_id")


def small_order_pairs(basket_rows: DataFrame, large_order: int = LARGE_ORDER_PRODUCTS) -> DataFrame:
    """``(product_a < product_b, small_orders)``: pairs listed from orders of at most ``large_order`` products."""
    small = basket_rows.where(F.col("basket_size") <= large_order)
    left = small.select("order_id", F.col("product_id").alias("product_a"))
    right = small.select("order_id", F.col("product_id").alias("product_b"))
    pairs = left.join(right, "order_id").where(F.col("product_a") < F.col("product_b"))
    return pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("small_orders"))


def large_order_signatures(basket_rows: DataFrame, large_order: int = LARGE_ORDER_PRODUCTS) -> DataFrame:
    """``(product_id, signature)``: a digest of the large orders holding each product found in one.

    The digest is their number and two exclusive ors of their 64-bit hashes.
    """
    large = basket_rows.where(F.col("basket_size") > large_order)
    digest = F.struct(
        F.count(F.lit(1)).alias("orders"),
        F.bit_xor(F.xxhash64("order_id")).alias("first"),
        F.bit_xor(F.xxhash64(F.lit("second"), "order_id")).alias("second"),
    )
    return large.groupBy("product_id").agg(digest.alias("signature"))


def signature_pairs(basket_rows: DataFrame, signatures: DataFrame, large_order: int = LARGE_ORDER_PRODUCTS) -> DataFrame:
    """``(sig_1 <= sig_2, shared, members_1, members_2)`` for signatures sharing ``shared`` large orders, one at least.

    ``members`` counts the products holding a signature.
    """
    groups = signatures.groupBy("signature").agg(F.count(F.lit(1)).alias("members"), F.min("product_id").alias("product_id"))
    large = basket_rows.where(F.col("basket_size") > large_order).select("order_id", "product_id")
    # One product of each signature tells its orders.
    held = large.join(groups, "product_id").select("order_id", "signature", "members")
    one = held.select("order_id", F.col("signature").alias("sig_1"), F.col("members").alias("members_1"))
    two = held.select("order_id", F.col("signature").alias("sig_2"), F.col("members").alias("members_2"))
    met = one.join(two, "order_id").where(F.col("sig_1") <= F.col("sig_2"))
    return met.groupBy("sig_1", "sig_2", "members_1", "members_2").agg(F.count(F.lit(1)).alias("shared"))


def _in_large_orders(pairs: DataFrame, signatures: DataFrame, met: DataFrame) -> DataFrame:
    """``(product_a, product_b, large_orders)`` for those of ``pairs`` that also share large orders."""
    sig_a = signatures.select(F.col("product_id").alias("product_a"), F.col("signature").alias("_sig_a"))
    sig_b = signatures.select(F.col("product_id").alias("product_b"), F.col("signature").alias("_sig_b"))
    both = pairs.join(sig_a, "product_a").join(sig_b, "product_b")
    both = both.select("product_a", "product_b", F.least("_sig_a", "_sig_b").alias("sig_1"), F.greatest("_sig_a", "_sig_b").alias("sig_2"))
    return both.join(met, ["sig_1", "sig_2"]).select("product_a", "product_b", F.col("shared").alias("large_orders"))


def copurchase_pairs(items: DataFrame, min_orders: int = 1, large_order: int = LARGE_ORDER_PRODUCTS) -> DataFrame:
    """``(product_a < product_b, orders_together)`` with ``orders_together`` >= ``min_orders``."""
    rows = baskets(items, min_orders)
    small = small_order_pairs(rows, large_order)
    signatures = large_order_signatures(rows, large_order)
    met = signature_pairs(rows, signatures, large_order)
    found = small.join(_in_large_orders(small, signatures, met), ["product_a", "product_b"], "left").select(
        "product_a", "product_b", (F.col("small_orders") + F.coalesce("large_orders", F.lit(0))).alias("orders_together")
    )
    products = signatures.select("product_id", "signature")
    one = products.select(F.col("product_id").alias("_p1"), F.col("signature").alias("sig_1"))
    two = products.select(F.col("product_id").alias("_p2"), F.col("signature").alias("sig_2"))
    groups = met.where(F.col("shared") >= min_orders).select("sig_1", "sig_2", "shared")
    expanded = (
        groups.join(one, "sig_1")
        .join(two, "sig_2")
        .where((F.col("sig_1") < F.col("sig_2")) | (F.col("_p1") < F.col("_p2")))
        .select(
            F.least("_p1", "_p2").alias("product_a"),
            F.greatest("_p1", "_p2").alias("product_b"),
            F.col("shared").alias("orders_together"),
        )
    )
    large_only = expanded.join(small.select("product_a", "product_b"), ["product_a", "product_b"], "left_anti")
    return found.unionByName(large_only).where(F.col("orders_together") >= min_orders)


def copurchase_degrees(items: DataFrame, large_order: int = LARGE_ORDER_PRODUCTS) -> DataFrame:
    """``(product_id, degree)``: distinct other products sharing an order, for products with any.

    Neighbours through large orders are counted per signature: every product
    whose signature meets the product's own, less the product itself.  Small
    order neighbours are added only when they share no large order, so no
    neighbour is counted twice and no large order's pairs are listed.
    """
    rows = baskets(items)
    nodes = rows.select("product_id").distinct()
    signatures = large_order_signatures(rows, large_order)
    met = signature_pairs(rows, signatures, large_order)
    pairs = small_order_pairs(rows, large_order)
    small = pairs.join(_in_large_orders(pairs, signatures, met), ["product_a", "product_b"], "left_anti")
    outside = (
        small.select(F.explode(F.array("product_a", "product_b")).alias("product_id"))
        .groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("_outside"))
    )
    reach = (
        met.select(F.col("sig_1").alias("signature"), F.col("members_2").alias("_m"))
        .unionByName(met.where(F.col("sig_1") != F.col("sig_2")).select(F.col("sig_2").alias("signature"), F.col("members_1").alias("_m")))
        .groupBy("signature")
        .agg(F.sum("_m").alias("_reach"))
    )
    inside = signatures.join(reach, "signature").select("product_id", (F.col("_reach") - 1).alias("_inside"))
    return (
        nodes.join(inside, "product_id", "left")
        .join(outside, "product_id", "left")
        .select("product_id", (F.coalesce("_inside", F.lit(0)) + F.coalesce("_outside", F.lit(0))).alias("degree"))
    )
