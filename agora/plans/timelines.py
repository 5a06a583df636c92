"""What happened before, after and at the same time: prices, deliveries and open orders over time.

Each analysis needs rows of a product, seller or route in order of time.  Such a
group can hold a large part of all rows, so it is never sorted in one task:
rows are ordered within a group's days or months, and only one row for each of
these is ordered over the whole history.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from agora.functions.dates import month_start, parse_time, seconds_since_1970, whole_days
from agora.operators.breaks import level_shifts
from agora.operators.versions import current_purchases, distinct_lines, latest_order_versions
from agora.plans.common import result_money
from agora.sources.tables import Tables

#: Orders with these statuses are no longer on their way.
ENDED = ("delivered", "canceled", "unavailable")
#: Orders with these statuses wait to be handed to the carrier.
WAITING = ("created", "approved", "invoiced", "processing")


def _is_one_of(statuses: tuple[str, ...]):
    return F.coalesce(F.lower(F.trim("order_status")).isin(*statuses), F.lit(False))


def price_before_sale(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Each sold line with the time and price at which its product last sold before.

    Sales in the same second don't precede each other; of several lines sold last,
    the one with the greatest order and line number gives the price.  The latest
    sale before a line is looked for on its own day and, for the day, among the
    last sales of the days before.
    """
    sale = F.struct("purchased_at", "order_id", "order_item_id", "price")
    sold = (
        distinct_lines(items)
        .select("order_id", "order_item_id", "product_id", "price")
        .join(current_purchases(orders), "order_id")
        .select("order_id", "order_item_id", "product_id", "price", F.to_date("purchased_at").alias("_day"), seconds_since_1970(F.col("purchased_at")).alias("_second"), sale.alias("_sale"))
    )
    earlier_days = Window.partitionBy("product_id").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = sold.groupBy("product_id", "_day").agg(F.max("_sale").alias("_last")).select("product_id", "_day", F.max("_last").over(earlier_days).alias("_before"))
    earlier_today = Window.partitionBy("product_id", "_day").orderBy("_second").rangeBetween(Window.unboundedPreceding, -1)
    found = sold.withColumn("_today", F.max("_sale").over(earlier_today)).join(days, ["product_id", "_day"])
    previous = F.coalesce("_today", "_before")
    return found.select(
        "order_id",
        "order_item_id",
        "product_id",
        result_money(F.col("price")).alias("price"),
        previous["purchased_at"].alias("previous_sold_at"),
        result_money(previous["price"]).alias("previous_price"),
        result_money(F.col("price") - previous["price"]).alias("price_change"),
    )


def price_before_sale_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return price_before_sale(t.shop_orders, t.order_items)


def delivery_survival_by_route(orders: DataFrame, customers: DataFrame, items: DataFrame, sellers: DataFrame) -> DataFrame:
    """Share of orders not yet delivered by whole days since purchase, per seller and customer state.

    Kaplan-Meier estimate: orders still under way count for as long as they have
    been seen.  Orders that ended without a delivery time, or were delivered
    before purchase, are left out.  An order counts once for each of its routes.
    """
    current = latest_order_versions(orders).select(
        "order_id",
        "customer_id",
        parse_time(F.col("order_purchase_timestamp")).alias("_bought"),
        parse_time(F.col("order_delivered_customer_date")).alias("_arrived"),
        _is_one_of(ENDED).alias("_ended"),
    )
    seen_until = current.select(F.max(F.greatest("_bought", "_arrived"))).scalar()
    timed = current.where(F.col("_bought").isNotNull() & F.when(F.col("_arrived").isNull(), ~F.col("_ended")).otherwise(F.col("_arrived") >= F.col("_bought")))
    homes = customers.dropDuplicates(["customer_id"]).select("customer_id", "customer_state")
    origins = items.select("order_id", "seller_id").distinct().join(sellers.select("seller_id", "seller_state"), "seller_id").select("order_id", "seller_state").distinct()
    route = ["seller_state", "customer_state"]
    counts = (
        timed.join(homes, "customer_id")
        .join(origins, "order_id")
        .groupBy(*route, whole_days(F.col("_bought"), F.coalesce("_arrived", seen_until)).cast("int").alias("day"))
        .agg(F.count(F.lit(1)).alias("_orders"), F.count("_arrived").alias("deliveries"))
    )
    later = Window.partitionBy(*route).orderBy(F.desc("day"))
    until = Window.partitionBy(*route).orderBy("day")
    return (
        counts.withColumn("at_risk", F.sum("_orders").over(later))
        .where(F.col("deliveries") > 0)
        .select(*route, "day", "at_risk", "deliveries", F.product(1 - F.col("deliveries") / F.col("at_risk")).over(until).alias("undelivered_share"))
    )


def delivery_survival_by_route_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return delivery_survival_by_route(t.shop_orders, t.shop_customers, t.order_items, t.sellers)


def most_open_orders_by_seller(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Each seller's greatest number of orders awaiting handover at once, and when it was first reached.

    An order opens at purchase and closes when the carrier has it.  Openings less
    closings are summed per moment, then in order within a month, and the
    months' totals carry the level from one to the next.
    """
    spans = latest_order_versions(orders).select(
        "order_id", parse_time(F.col("order_purchase_timestamp")).alias("_from"), parse_time(F.col("order_delivered_carrier_date")).alias("_to"), _is_one_of(WAITING).alias("_waits")
    )
    open_ = spans.where(F.col("_from").isNotNull() & F.when(F.col("_to").isNull(), F.col("_waits")).otherwise(F.col("_to") > F.col("_from")))
    steps = F.explode(F.array(F.struct(F.col("_from").alias("at"), F.lit(1).alias("step")), F.struct(F.col("_to").alias("at"), F.lit(-1).alias("step"))))
    moments = (
        items.select("order_id", "seller_id")
        .distinct()
        .join(open_, "order_id")
        .select("seller_id", steps.alias("_s"))
        .where(F.col("_s.at").isNotNull())
        .groupBy("seller_id", F.col("_s.at").alias("at"))
        .agg(F.sum("_s.step").alias("step"))
        .withColumn("month", month_start(F.col("at")))
    )
    within = Window.partitionBy("seller_id", "month").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    # Of equal levels the earliest: the greatest negative time.
    level = F.struct(F.sum("step").over(within).alias("open"), (-seconds_since_1970(F.col("at"))).alias("_sooner"), "at")
    months = moments.select("seller_id", "month", "step", level.alias("_level")).groupBy("seller_id", "month").agg(F.max("_level").alias("_top"), F.sum("step").alias("_change"))
    before = F.coalesce(F.sum("_change").over(Window.partitionBy("seller_id").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    tops = months.select("seller_id", F.struct((before + F.col("_top.open")).alias("open"), F.col("_top._sooner"), F.col("_top.at")).alias("_top"))
    return tops.groupBy("seller_id").agg(F.max("_top").alias("_top")).select("seller_id", F.col("_top.open").alias("most_open"), F.col("_top.at").alias("reached_at"))


def most_open_orders_by_seller_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return most_open_orders_by_seller(t.shop_orders, t.order_items)


def category_price_breaks(orders: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Months in which a category's median price moved to another level, with the mean before and after.

    A further level must pay for itself: it has to lower the squared distance of
    monthly prices from their level by more than ``3 ln(n)`` times the series'
    noise, taken from the differences of neighbouring months.  Only one price
    per category and month reaches the search for levels.
    """
    categories = products.select("product_id", F.col("product_category_name").alias("category")).where("category is not null")
    monthly = (
        distinct_lines(items)
        .select("order_id", "product_id", "price")
        .join(categories, "product_id")
        .join(current_purchases(orders), "order_id")
        .groupBy("category", month_start(F.col("purchased_at")).alias("month"))
        .agg(F.median("price").alias("price"))
    )

    def breaks(series: pd.DataFrame) -> pd.DataFrame:
        series = series.dropna(subset="price").sort_values("month")
        prices = series["price"].to_numpy(float)
        noise = ((prices[1:] - prices[:-1]) ** 2).mean() / 2 if len(prices) > 1 else 0.0
        starts = [0, *level_shifts(prices, 3 * math.log(max(len(prices), 1)) * noise), len(prices)]
        means = [prices[a:b].mean() for a, b in zip(starts, starts[1:]) if b > a]
        rows = [(series["category"].iloc[k], series["month"].iloc[k], a, b) for k, a, b in zip(starts[1:-1], means, means[1:])]
        return pd.DataFrame(rows, columns=["category", "break_month", "price_before", "price_after"])

    return monthly.groupBy("category").applyInPandas(breaks, "category string, break_month date, price_before double, price_after double")


def category_price_breaks_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return category_price_breaks(t.shop_orders, t.order_items, t.products)
