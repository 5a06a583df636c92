"""Ten advanced marketplace queries in Spark SQL: CTEs, windows, unions, correlated subqueries.

The queries bind their input DataFrames as SQL relations (``spark.sql`` with
DataFrame arguments), so no temporary view is left in the session.  Catalyst
decorrelates the correlated subqueries into joins with aggregates, and every
window runs after aggregation, over few rows per partition.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agora.operators.versions import distinct_lines, distinct_payments, latest_order_versions
from agora.sources.tables import Tables
from agora.workspace import run_folder

# The accepted date text pattern, with braces doubled for ``spark.sql``'s templating.
_VALID_TIME = r"'^\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}\\z'"


def _purchase_ts(col: str) -> str:
    return f"CASE WHEN {col} RLIKE {_VALID_TIME} THEN try_cast({col} AS TIMESTAMP_NTZ) END"


def _frames(t: Tables) -> dict[str, DataFrame]:
    return {
        "orders": t.shop_orders,
        "current": latest_order_versions(t.shop_orders),
        "accounts": t.shop_customers.dropDuplicates(["customer_id"]),
        "lines": distinct_lines(t.order_items),
        "payments": distinct_payments(t.order_payments),
        "reviews": t.order_reviews,
        "products": t.products,
        "sellers": t.sellers,
    }


def repeat_buyers_by_state(spark: SparkSession, t: Tables) -> DataFrame:
    """Per customer state: persons with an order, persons with two or more, and their share."""
    return spark.sql(
        """
        WITH person_orders AS (
          SELECT a.customer_state AS state, a.customer_unique_id, count(DISTINCT o.order_id) AS n
          FROM {current} o JOIN {accounts} a ON o.customer_id = a.customer_id
          GROUP BY a.customer_state, a.customer_unique_id
        )
        SELECT state, count(*) AS persons, count_if(n >= 2) AS repeat_persons,
               CAST(round(count_if(n >= 2) * 100.0 / count(*), 2) AS DECIMAL(22,2)) AS repeat_pct
        FROM person_orders GROUP BY state
        """,
        **_frames(t),
    )


def top_categories_per_state(spark: SparkSession, t: Tables, k: int = 3) -> DataFrame:
    """The ``k`` categories with most item value of delivered orders in each customer state (ties share a rank)."""
    return spark.sql(
        """
        WITH value AS (
          SELECT a.customer_state AS state, p.product_category_name AS category, sum(l.price) AS items_value
          FROM {lines} l
          JOIN {current} o ON o.order_id = l.order_id
          JOIN {accounts} a ON a.customer_id = o.customer_id
          JOIN {products} p ON p.product_id = l.product_id
          WHERE o.order_status = 'delivered' AND p.product_category_name IS NOT NULL
          GROUP BY a.customer_state, p.product_category_name
        ), ranked AS (
          SELECT *, rank() OVER (PARTITION BY state ORDER BY items_value DESC) AS category_rank FROM value
        )
        SELECT state, category, CAST(items_value AS DECIMAL(22,2)) AS items_value, category_rank
        FROM ranked WHERE category_rank <= {k}
        """,
        k=k,
        **_frames(t),
    )


def orders_above_state_average(spark: SparkSession, t: Tables) -> DataFrame:
    """Per customer state: orders, and orders paid more than their state's mean paid value (correlated)."""
    return spark.sql(
        """
        WITH paid AS (
          SELECT o.order_id, a.customer_state AS state, sum(p.payment_value) AS value
          FROM {current} o
          JOIN {accounts} a ON a.customer_id = o.customer_id
          JOIN {payments} p ON p.order_id = o.order_id
          GROUP BY o.order_id, a.customer_state
        )
        SELECT x.state, count(*) AS orders_above_average
        FROM paid x
        WHERE x.value > (SELECT avg(y.value) FROM paid y WHERE y.state <=> x.state)
        GROUP BY x.state
        """,
        **_frames(t),
    )


def sellers_above_state_score(spark: SparkSession, t: Tables) -> DataFrame:
    """Sellers whose mean review score is above the mean of the sellers of their state (correlated)."""
    return spark.sql(
        """
        WITH seller_scores AS (
          SELECT s.seller_id, s.seller_state, CAST(sum(r.review_score) / count(r.review_score) AS DECIMAL(20,12)) AS mean_score  -- exact when compared
          FROM (SELECT DISTINCT seller_id, order_id FROM {lines}) l
          JOIN {sellers} s ON s.seller_id = l.seller_id
          JOIN (SELECT DISTINCT * FROM {reviews}) r ON r.order_id = l.order_id
          WHERE r.review_score IS NOT NULL
          GROUP BY s.seller_id, s.seller_state
        )
        SELECT seller_id, seller_state, CAST(round(mean_score, 2) AS DECIMAL(22,2)) AS mean_score
        FROM seller_scores x
        WHERE mean_score > (SELECT avg(y.mean_score) FROM seller_scores y WHERE y.seller_state = x.seller_state)
        """,
        **_frames(t),
    )


def delivery_outcomes(spark: SparkSession, t: Tables) -> DataFrame:
    """Current orders by delivery outcome: early, on the estimated day, late, not delivered (a union)."""
    ts = _purchase_ts
    return spark.sql(
        f"""
        WITH d AS (
          SELECT order_status,
                 CAST({ts('order_delivered_customer_date')} AS DATE) AS arrived,
                 CAST({ts('order_estimated_delivery_date')} AS DATE) AS due
          FROM {{current}}
        )
        SELECT 'early' AS outcome, count(*) AS orders FROM d WHERE order_status = 'delivered' AND arrived < due
        UNION ALL
        SELECT 'on estimated day', count(*) FROM d WHERE order_status = 'delivered' AND arrived = due
        UNION ALL
        SELECT 'late', count(*) FROM d WHERE order_status = 'delivered' AND arrived > due
        UNION ALL
        SELECT 'not delivered', count(*) FROM d WHERE order_status <> 'delivered' OR arrived IS NULL OR due IS NULL
        """,
        **_frames(t),
    )


def monthly_orders_moving_average(spark: SparkSession, t: Tables) -> DataFrame:
    """Current orders per purchase month and the mean over three calendar months (a window frame).

    A month without orders counts as 0; the first two months average those so far.
    """
    return spark.sql(
        f"""
        WITH m AS (
          SELECT trunc(CAST({_purchase_ts('order_purchase_timestamp')} AS DATE), 'MM') AS order_month, count(*) AS orders
          FROM {{current}} GROUP BY 1
        )
        SELECT order_month, orders,
               CAST(round(sum(orders) OVER (ORDER BY order_month RANGE BETWEEN INTERVAL '2' MONTH PRECEDING AND CURRENT ROW)
                            / least(3, months_between(order_month, min(order_month) OVER ()) + 1), 2) AS DECIMAL(22,2))
                 AS moving_avg_3m
        FROM m WHERE order_month IS NOT NULL
        """,
        **_frames(t),
    )


def seller_revenue_concentration(spark: SparkSession, t: Tables) -> DataFrame:
    """Share of item value sold by the top tenth of sellers (an approximate quantile in a CTE)."""
    return spark.sql(
        """
        WITH v AS (SELECT seller_id, sum(price) AS items_value FROM {lines} GROUP BY seller_id),
        cut AS (SELECT percentile_approx(items_value, 0.9, 10000) AS p90 FROM v)
        SELECT count_if(items_value >= (SELECT p90 FROM cut)) AS top_sellers, count(*) AS sellers,
               CAST(round(sum(CASE WHEN items_value >= (SELECT p90 FROM cut) THEN items_value ELSE 0 END) * 100.0
                          / sum(items_value), 2) AS DECIMAL(22,2)) AS top_share_pct
        FROM v
        """,
        **_frames(t),
    )


def unreviewed_delivered_orders(spark: SparkSession, t: Tables) -> DataFrame:
    """Per purchase month: current delivered orders with no review at all (NOT EXISTS)."""
    return spark.sql(
        f"""
        SELECT trunc(CAST({_purchase_ts('o.order_purchase_timestamp')} AS DATE), 'MM') AS order_month, count(*) AS unreviewed_orders
        FROM {{current}} o
        WHERE o.order_status = 'delivered' AND {_purchase_ts('o.order_purchase_timestamp')} IS NOT NULL
          AND NOT EXISTS (SELECT 1 FROM {{reviews}} r WHERE r.order_id = o.order_id)
        GROUP BY 1
        """,
        **_frames(t),
    )


def first_purchase_category(spark: SparkSession, t: Tables) -> DataFrame:
    """Persons per category of the first line of their first purchase (min-by aggregates, no sort per person).

    A first purchase without lines, or of a product without category, counts under NULL.
    """
    return spark.sql(
        f"""
        WITH firsts AS (
          SELECT a.customer_unique_id, min(struct({_purchase_ts('o.order_purchase_timestamp')} AS t, o.order_id AS order_id)).order_id AS order_id
          FROM {{current}} o JOIN {{accounts}} a ON a.customer_id = o.customer_id
          WHERE {_purchase_ts('o.order_purchase_timestamp')} IS NOT NULL
          GROUP BY a.customer_unique_id
        ), opening AS (SELECT order_id, min_by(product_id, order_item_id) AS product_id FROM {{lines}} GROUP BY order_id)
        SELECT p.product_category_name AS category, count(*) AS persons
        FROM firsts f LEFT JOIN opening l ON l.order_id = f.order_id LEFT JOIN {{products}} p ON p.product_id = l.product_id
        GROUP BY 1
        """,
        **_frames(t),
    )


def category_year_over_year(spark: SparkSession, t: Tables) -> DataFrame:
    """Item value per category and purchase year, with the change against the previous year (LAG)."""
    return spark.sql(
        f"""
        WITH y AS (
          SELECT p.product_category_name AS category, year({_purchase_ts('o.order_purchase_timestamp')}) AS purchase_year,
                 sum(l.price) AS items_value
          FROM {{lines}} l JOIN {{current}} o ON o.order_id = l.order_id JOIN {{products}} p ON p.product_id = l.product_id
          WHERE p.product_category_name IS NOT NULL
          GROUP BY 1, 2
        ), w AS (
          SELECT *, lag(items_value) OVER (PARTITION BY category ORDER BY purchase_year) AS prev_value,
                    lag(purchase_year) OVER (PARTITION BY category ORDER BY purchase_year) AS prev_year
          FROM y WHERE purchase_year IS NOT NULL
        )
        SELECT category, purchase_year, CAST(items_value AS DECIMAL(22,2)) AS items_value,
               CAST(CASE WHEN prev_year = purchase_year - 1 THEN prev_value END AS DECIMAL(22,2)) AS prev_value,
               CAST(CASE WHEN prev_year = purchase_year - 1 AND prev_value <> 0
                         THEN round((items_value - prev_value) * 100.0 / prev_value, 2) END AS DECIMAL(22,2)) AS change_pct
        FROM w
        """,
        **_frames(t),
    )


ADVANCED_QUERIES: dict[str, Callable[[SparkSession, Tables], DataFrame]] = {
    "repeat_buyers_by_state": repeat_buyers_by_state,
    "top_categories_per_state": top_categories_per_state,
    "orders_above_state_average": orders_above_state_average,
    "sellers_above_state_score": sellers_above_state_score,
    "delivery_outcomes": delivery_outcomes,
    "monthly_orders_moving_average": monthly_orders_moving_average,
    "seller_revenue_concentration": seller_revenue_concentration,
    "unreviewed_delivered_orders": unreviewed_delivered_orders,
    "first_purchase_category": first_purchase_category,
    "category_year_over_year": category_year_over_year,
}


def marketplace_advanced_queries(spark: SparkSession, t: Tables, out: str) -> DataFrame:
    """Write the ten advanced queries' results to folders of ``out``; one row per query with the rows it returned."""
    counts = []
    for name, query in ADVANCED_QUERIES.items():
        query(spark, t).write.parquet(f"{out}/{name}")
        counts.append(spark.read.parquet(f"{out}/{name}").agg(F.lit(name).alias("query"), F.count(F.lit(1)).alias("row_count")))
    return reduce(DataFrame.unionByName, counts)


def marketplace_advanced_queries_job(spark: SparkSession, root: str) -> DataFrame:
    return marketplace_advanced_queries(spark, Tables(spark, root), run_folder(spark, "advanced-queries"))


def _job(query: Callable[[SparkSession, Tables], DataFrame]) -> Callable[[SparkSession, str], DataFrame]:
    def run(spark: SparkSession, root: str) -> DataFrame:
        return query(spark, Tables(spark, root))

    run.__name__ = f"{query.__name__}_job"
    run.__doc__ = query.__doc__
    return run


repeat_buyers_by_state_job = _job(repeat_buyers_by_state)
top_categories_per_state_job = _job(top_categories_per_state)
orders_above_state_average_job = _job(orders_above_state_average)
sellers_above_state_score_job = _job(sellers_above_state_score)
delivery_outcomes_job = _job(delivery_outcomes)
monthly_orders_moving_average_job = _job(monthly_orders_moving_average)
seller_revenue_concentration_job = _job(seller_revenue_concentration)
unreviewed_delivered_orders_job = _job(unreviewed_delivered_orders)
first_purchase_category_job = _job(first_purchase_category)
category_year_over_year_job = _job(category_year_over_year)
