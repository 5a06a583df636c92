"""Small hand-made tables for golden and edge-case tests.

All rows are made up for the tests.  Ids are small integers: orders 1-6,
accounts 11-16, persons 101-105, products 201-203, sellers 301-303,
reviews 401-405.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from agora.sources.tables import SCHEMAS, with_money


def frame(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    """Table ``name`` with its declared schema; columns missing from a row are NULL; money exact."""
    fields = [f.name for f in SCHEMAS[name].fields]
    data = [tuple(row.get(f) for f in fields) for row in rows]
    return with_money(spark.createDataFrame(data, SCHEMAS[name]), name)


def _order(oid, cid, status, bought, arrived, due):
    return {
        "order_id": oid,
        "customer_id": cid,
        "order_status": status,
        "order_purchase_timestamp": bought,
        "order_delivered_customer_date": arrived,
        "order_estimated_delivery_date": due,
    }


def six_orders(spark: SparkSession) -> dict[str, DataFrame]:
    """Six orders: 1 fans out 2x2x2 and takes 7 days 23 hours; 2 arrives after midnight of its
    estimated day; 4 has a blank delivery date, no review and no category; 5 is canceled; 6 has no
    lines or payments."""
    orders = [
        _order(1, 11, "delivered", "2018-01-01 10:00:00", "2018-01-09 09:00:00", "2018-01-15 00:00:00"),
        _order(2, 12, "delivered", "2018-01-07 12:00:00", "2018-01-15 12:00:00", "2018-01-15 00:00:00"),
        _order(3, 13, "delivered", "2018-03-07 08:00:00", "2018-03-28 08:00:00", "2018-03-20 00:00:00"),
        _order(4, 14, "delivered", "2018-03-12 09:00:00", "", "2018-03-30 00:00:00"),
        _order(5, 15, "canceled", "2018-03-31 23:59:59", None, "2018-04-20 00:00:00"),
        _order(6, 16, "delivered", None, None, "2018-04-20 00:00:00"),
    ]
    customers = [
        {"customer_id": 11, "customer_unique_id": 101, "customer_state": "SP"},
        {"customer_id": 12, "customer_unique_id": 101, "customer_state": "SP"},
        {"customer_id": 13, "customer_unique_id": 102, "customer_state": "BA"},
        {"customer_id": 14, "customer_unique_id": 103, "customer_state": "BA"},
        {"customer_id": 15, "customer_unique_id": 104, "customer_state": "RJ"},
        {"customer_id": 16, "customer_unique_id": 105, "customer_state": "SP"},
    ]
    items = [
        {"order_id": 1, "order_item_id": 1, "product_id": 201, "seller_id": 301, "price": 40.0},
        {"order_id": 1, "order_item_id": 2, "product_id": 202, "seller_id": 302, "price": 60.0},
        {"order_id": 2, "order_item_id": 1, "product_id": 201, "seller_id": 301, "price": 50.0},
        {"order_id": 3, "order_item_id": 1, "product_id": 202, "seller_id": 303, "price": 30.0},
        {"order_id": 4, "order_item_id": 1, "product_id": 203, "seller_id": 303, "price": 20.0},
        {"order_id": 5, "order_item_id": 1, "product_id": 201, "seller_id": 302, "price": 10.0},
    ]
    payments = [
        {"order_id": 1, "payment_sequential": 1, "payment_type": "credit_card", "payment_value": 70.0},
        {"order_id": 1, "payment_sequential": 2, "payment_type": "voucher", "payment_value": 30.0},
        {"order_id": 2, "payment_sequential": 1, "payment_type": "credit_card", "payment_value": 50.0},
        {"order_id": 3, "payment_sequential": 1, "payment_type": "boleto", "payment_value": 30.0},
        {"order_id": 4, "payment_sequential": 1, "payment_type": "boleto", "payment_value": 20.0},
        {"order_id": 5, "payment_sequential": 1, "payment_type": "credit_card", "payment_value": 10.0},
    ]
    reviews = [
        {"review_id": 401, "order_id": 1, "review_score": 5},
        {"review_id": 402, "order_id": 1, "review_score": 4},
        {"review_id": 403, "order_id": 2, "review_score": 3},
        {"review_id": 404, "order_id": 3, "review_score": 1},
        {"review_id": 405, "order_id": 5, "review_score": 2},
    ]
    products = [
        {"product_id": 201, "product_category_name": "books"},
        {"product_id": 202, "product_category_name": "toys"},
        {"product_id": 203, "product_category_name": None},
    ]
    sellers = [
        {"seller_id": 301, "seller_state": "SP"},
        {"seller_id": 302, "seller_state": "SP"},
        {"seller_id": 303, "seller_state": "MG"},
    ]
    return {
        "orders": frame(spark, "shop_orders", orders),
        "customers": frame(spark, "shop_customers", customers),
        "items": frame(spark, "order_items", items),
        "payments": frame(spark, "order_payments", payments),
        "reviews": frame(spark, "order_reviews", reviews),
        "products": frame(spark, "products", products),
        "sellers": frame(spark, "sellers", sellers),
    }
