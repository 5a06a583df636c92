"""What was charged for each order against what was paid for it."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from agora.operators.versions import distinct_lines, distinct_payments
from agora.plans.common import result_money
from agora.sources.tables import Tables


def _charge() -> Column:
    """Price and freight of a line; a missing amount counts as nothing."""
    return F.coalesce("price", F.lit(0)) + F.coalesce("freight_value", F.lit(0))


def paid_value_by_line(items: DataFrame, payments: DataFrame) -> DataFrame:
    """Each order's paid value split over its lines by their charge, to the cent.

    Every line first gets its exact share rounded down; the cents then left
    over go one each to the lines whose shares lost most by rounding (ties: the
    lower line number), so the lines of an order add up to what was paid.
    Lines of an order without any charge share equally.  An order's lines are
    ranked within one task, which sorts on disk if it has to.

    Columns: order_id, order_item_id, product_id, seller_id, allocated_value.
    """
    paid = distinct_payments(payments).groupBy("order_id").agg(F.sum("payment_value").alias("_paid"))
    order = Window.partitionBy("order_id")
    lines = (
        distinct_lines(items)
        .join(paid, "order_id", "left")
        .select(
            "order_id",
            "order_item_id",
            "product_id",
            "seller_id",
            (F.coalesce("_paid", F.lit(0)) * 100).cast("decimal(18,0)").alias("_paid"),
            (_charge() * 100).cast("decimal(14,0)").alias("_charge"),
        )
        .withColumn("_weight", F.when(F.sum("_charge").over(order) == 0, F.lit(1)).otherwise(F.col("_charge")).cast("decimal(14,0)"))
        .withColumn("_whole", F.sum("_weight").over(order).cast("decimal(18,0)"))
    )
    cut = F.pmod(F.col("_paid") * F.col("_weight"), F.col("_whole"))
    shared = lines.withColumn("_cut", cut).withColumn(
        "_cents", F.call_function("div", F.col("_paid") * F.col("_weight") - F.col("_cut"), F.col("_whole"))
    )
    left_over = F.col("_paid") - F.sum("_cents").over(order)
    place = F.row_number().over(order.orderBy(F.desc("_cut"), "order_item_id"))
    cents = F.col("_cents") + F.when(place <= F.col("_left"), 1).otherwise(0)
    return shared.withColumn("_left", left_over).select(
        "order_id",
        "order_item_id",
        "product_id",
        "seller_id",
        (cents.cast("decimal(20,0)") * F.lit("0.01").cast("decimal(3,2)")).cast("decimal(22,2)").alias("allocated_value"),
    )


def paid_value_by_line_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return paid_value_by_line(t.order_items, t.order_payments)


def order_payment_reconciliation(orders: DataFrame, items: DataFrame, payments: DataFrame) -> DataFrame:
    """Charged and paid value of every order named anywhere, and how the two compare.

    The three tables are stacked and summed per order, which takes one shuffle
    of partial sums instead of two outer joins.

    Columns: order_id, charged_value, paid_value, difference, outcome (the first
    that applies of unknown order, no lines, no payment, missing amount,
    underpaid, overpaid, matched).
    """
    known = orders.select("order_id", F.lit(True).alias("_known"))
    charged = distinct_lines(items).select("order_id", _charge().alias("_charge"))
    paid = distinct_payments(payments).select("order_id", "payment_value", F.lit(True).alias("_payment"))
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), (known, charged, paid))
    sums = rows.groupBy("order_id").agg(
        F.count("_known").alias("_known"),
        F.count("_charge").alias("_lines"),
        F.count("_payment").alias("_payments"),
        F.count("payment_value").alias("_amounts"),
        result_money(F.coalesce(F.sum("_charge"), F.lit(0))).alias("charged_value"),
        result_money(F.coalesce(F.sum("payment_value"), F.lit(0))).alias("paid_value"),
    )
    outcome = (
        F.when(F.col("_known") == 0, "unknown order")
        .when(F.col("_lines") == 0, "no lines")
        .when(F.col("_payments") == 0, "no payment")
        .when(F.col("_amounts") < F.col("_payments"), "missing amount")
        .when(F.col("paid_value") < F.col("charged_value"), "underpaid")
        .when(F.col("paid_value") > F.col("charged_value"), "overpaid")
        .otherwise("matched")
    )
    difference = result_money(F.col("paid_value") - F.col("charged_value"))
    return sums.select("order_id", "charged_value", "paid_value", difference.alias("difference"), outcome.alias("outcome"))


def order_payment_reconciliation_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return order_payment_reconciliation(t.shop_orders, t.order_items, t.order_payments)
