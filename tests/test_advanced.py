"""The advanced queries on a few made-up rows with hand-worked results."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from agora.functions.dates import is_bad_time_text, parse_time
from agora.plans import advanced
from agora.sources.tables import SCHEMAS


class _Rows:
    """Tables made of the given columns; all others are NULL."""

    def __init__(self, spark, **tables):
        for name, schema in SCHEMAS.items():
            columns, rows = tables.get(name, ((), []))
            records = [{**dict.fromkeys(schema.fieldNames()), **dict(zip(columns, r))} for r in rows]
            frame = spark.createDataFrame([tuple(r[c] for c in schema.fieldNames()) for r in records], schema)
            money = {c: F.col(c).cast("decimal(12,2)") for c in ("price", "freight_value", "payment_value") if c in frame.columns}
            setattr(self, name, frame.withColumns(money) if money else frame)


@pytest.fixture(scope="module")
def t(spark):
    at = lambda day: f"{day} 10:00:00"
    orders = [
        (1, 11, "delivered", at("2018-01-05"), at("2018-01-09"), "2018-01-20 00:00:00"),
        (2, 12, "delivered", at("2018-02-05"), at("2018-02-20"), "2018-02-20 00:00:00"),
        (3, 13, "delivered", at("2018-04-05"), at("2018-04-30"), "2018-04-20 00:00:00"),
        (4, 14, "shipped", at("2018-04-06"), None, "2018-04-20 00:00:00"),
        (5, 15, "delivered", at("2018-04-07") + "\n", at("2018-04-09"), "2018-04-20 00:00:00"),
    ]
    return _Rows(
        spark,
        shop_orders=(("order_id", "customer_id", "order_status", "order_purchase_timestamp", "order_delivered_customer_date", "order_estimated_delivery_date"), orders),
        shop_customers=(("customer_id", "customer_unique_id", "customer_state"), [(11, 1, "SP"), (12, 1, "SP"), (13, 2, "SP"), (14, 3, "RJ"), (15, 4, "RJ")]),
        # Person 1's first order has no lines.
        order_items=(("order_id", "order_item_id", "product_id", "seller_id", "price"), [(2, 1, 7, 21, 10.0), (3, 1, 8, 22, 30.0), (3, 2, 7, 21, 5.0), (4, 1, 8, 23, 60.0)]),
        products=(("product_id", "product_category_name"), [(7, "toys"), (8, "books")]),
        sellers=(("seller_id", "seller_state"), [(21, "SP"), (22, "SP"), (23, "RJ")]),
        order_payments=(("order_id", "payment_sequential", "payment_type", "payment_value"), [(1, 1, "boleto", 10.0), (2, 1, "boleto", 30.0), (3, 1, "boleto", 20.0), (4, 1, "boleto", 5.0)]),
        order_reviews=(("review_id", "order_id", "review_score"), [(1, 2, 4), (2, 3, 4), (3, 4, 1)]),
    )


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_orders_queries(spark, t):
    month = lambda r: (str(r[0]), *r[1:])
    assert [month(r) for r in _rows(advanced.monthly_orders_moving_average(spark, t))] == [
        ("2018-01-01", 1, Decimal("1.00")), ("2018-02-01", 1, Decimal("1.00")), ("2018-04-01", 2, Decimal("1.00"))
    ]
    assert [month(r) for r in _rows(advanced.unreviewed_delivered_orders(spark, t))] == [("2018-01-01", 1)]
    outcomes = dict(_rows(advanced.delivery_outcomes(spark, t)))
    assert outcomes["early"] == 2 and outcomes["on estimated day"] == 1 and sum(outcomes.values()) == 5


def test_people_and_sellers(spark, t):
    assert _rows(advanced.first_purchase_category(spark, t)) == [("books", 2), (None, 1)]  # person 4 has no valid purchase
    assert _rows(advanced.sellers_above_state_score(spark, t)) == []  # both sellers of SP have the same mean
    buyers = {r[0]: r for r in advanced.repeat_buyers_by_state(spark, t).collect()}
    assert set(buyers) == {"SP", "RJ"} and list(buyers["SP"])[1:3] == [2, 1]
    above = {r[0]: r[1] for r in advanced.orders_above_state_average(spark, t).collect()}
    assert above["SP"] == 1 and not above.get("RJ")


def test_values(spark, t):
    yearly = advanced.category_year_over_year(spark, t)
    assert _rows(yearly.select("category", "purchase_year", "items_value")) == [("books", 2018, Decimal("90.00")), ("toys", 2018, Decimal("15.00"))]
    assert advanced.seller_revenue_concentration(spark, t).first()["sellers"] == 3
    assert advanced.top_categories_per_state(spark, t).where("state = 'SP'").count() == 2


def test_combined_run_writes_every_result(spark, t, scratch_dir):
    counts = dict(map(tuple, advanced.marketplace_advanced_queries(spark, t, f"{scratch_dir}/advanced").collect()))
    assert set(counts) == set(advanced.ADVANCED_QUERIES)
    for name, n in counts.items():
        assert spark.read.parquet(f"{scratch_dir}/advanced/{name}").count() == n


def test_time_text_with_a_line_break_is_invalid(spark):
    rows = spark.createDataFrame([("2017-02-28 23:59:59\n",), ("2017-02-28 23:59:59\r\n",), ("2017-02-28 23:59:59",)], "x string")
    found = rows.select(parse_time(F.col("x")).isNull(), is_bad_time_text(F.col("x"))).collect()
    assert [tuple(r) for r in found] == [(True, True), (True, True), (False, False)]
