"""The fifteen core analyses on the six-order fixture, rows in their documented order."""

from __future__ import annotations

from decimal import Decimal as D

import datetime as dt
import pytest

from agora.plans import customers, delivery, sales, sellers
from tests.fixtures import six_orders


@pytest.fixture(scope="module")
def t(spark):
    return six_orders(spark)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_order_status_mix(t):
    assert rows(sales.order_status_mix(t["orders"])) == [("delivered", 5, D("83.33")), ("canceled", 1, D("16.67"))]


def test_late_delivery_summary(t):
    assert rows(delivery.late_delivery_summary(t["orders"])) == [(2, 2, 4, D("50.00"))]


def test_revenue_by_customer_state(t):
    got = rows(sales.revenue_by_customer_state(t["orders"], t["customers"], t["payments"]))
    assert got == [("SP", 2, D("150.00"), D("75.00")), ("BA", 2, D("50.00"), D("25.00"))]


def test_monthly_order_volume(t):
    assert rows(sales.monthly_order_volume(t["orders"])) == [(dt.date(2018, 1, 1), 2), (dt.date(2018, 3, 1), 3)]


def test_top_categories_by_revenue(t):
    got = rows(sales.top_categories_by_revenue(t["items"], t["products"], t["payments"], t["orders"]))
    assert got == [("books", 2, D("150.00"), D("43.33")), ("toys", 2, D("130.00"), D("50.00"))]


def test_category_review_scores(t):
    args = (t["reviews"], t["orders"], t["items"], t["products"])
    assert rows(customers.category_review_scores(*args)) == []
    assert rows(customers.category_review_scores(*args, min_reviews=3)) == [("toys", D("3.33"), 3), ("books", D("3.50"), 4)]


def test_top_sellers_with_scores(t):
    got = rows(sellers.top_sellers_with_scores(t["items"], t["payments"], t["orders"], t["reviews"]))
    assert got == [(301, 2, D("250.00"), D("4.20")), (302, 1, D("200.00"), D("4.50")), (303, 2, D("50.00"), D("1.00"))]


def test_payment_method_mix(t):
    assert rows(sales.payment_method_mix(t["payments"])) == [
        ("credit_card", 3, D("130.00"), D("43.33"), D("61.90")),
        ("boleto", 2, D("50.00"), D("25.00"), D("23.81")),
        ("voucher", 1, D("30.00"), D("30.00"), D("14.29")),
    ]


def test_delivery_time_by_state(t):
    assert rows(delivery.delivery_time_by_state(t["orders"], t["customers"])) == [("BA", D("21.0"), 1), ("SP", D("7.5"), 2)]


def test_score_by_delivery_band(t):
    assert rows(delivery.score_by_delivery_band(t["orders"], t["reviews"])) == [
        ("01 - up to 7 days", D("4.50"), 2),
        ("02 - 8 to 14 days", D("3.00"), 1),
        ("04 - over 20 days", D("1.00"), 1),
    ]


def test_basket_size_profile(t):
    assert rows(customers.basket_size_profile(t["items"], t["payments"])) == [(1, 4, D("27.50")), (4, 1, D("200.00"))]


def test_purchase_frequency(t):
    assert rows(customers.purchase_frequency(t["orders"], t["customers"])) == [(1, 4, D("80.00")), (2, 1, D("20.00"))]


def test_late_rate_by_state(t):
    assert rows(delivery.late_rate_by_state(t["orders"], t["customers"])) == [("BA", 2, 1, D("50.00")), ("SP", 2, 1, D("50.00"))]


def test_weekday_sales(t):
    assert rows(sales.weekday_sales(t["orders"], t["payments"])) == [
        ("Sunday   ", 0, 1, D("50.00")),
        ("Monday   ", 1, 3, D("120.00")),
        ("Wednesday", 3, 1, D("30.00")),
        ("Saturday ", 6, 1, D("10.00")),
    ]


def test_revenue_by_seller_state(t):
    got = rows(sellers.revenue_by_seller_state(t["items"], t["sellers"], t["payments"], t["orders"]))
    assert got == [("SP", 2, D("250.00"), D("125.00")), ("MG", 1, D("50.00"), D("50.00"))]
