"""Plan shape: built-in expressions only, pruned scans, no Cartesian products, top-k without a full sort."""

from __future__ import annotations

import pytest

from agora.plans import customers, delivery, sales, sellers
from agora.sources.tables import Tables


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def t(spark, data_dir):
    return Tables(spark, f"{data_dir}/sf0.01")


def core(t):
    return {
        "order_status_mix": sales.order_status_mix(t.shop_orders),
        "revenue_by_customer_state": sales.revenue_by_customer_state(t.shop_orders, t.shop_customers, t.order_payments),
        "top_categories_by_revenue": sales.top_categories_by_revenue(t.order_items, t.products, t.order_payments, t.shop_orders),
        "top_sellers_with_scores": sellers.top_sellers_with_scores(t.order_items, t.order_payments, t.shop_orders, t.order_reviews),
        "basket_size_profile": customers.basket_size_profile(t.order_items, t.order_payments),
        "score_by_delivery_band": delivery.score_by_delivery_band(t.shop_orders, t.order_reviews),
    }


def test_no_python_and_no_cartesian_product(t):
    for name, df in core(t).items():
        text = plan(df)
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text, name
        assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text, name


def test_top_k_uses_take_ordered(t):
    for name in ("top_categories_by_revenue", "top_sellers_with_scores"):
        assert "TakeOrderedAndProject" in plan(core(t)[name]), name


def test_scans_read_only_needed_columns(t):
    text = plan(sales.payment_method_mix(t.order_payments))
    assert "ReadSchema: struct<order_id:bigint,payment_type:string,payment_value:double>" in text


def test_status_filter_reaches_the_scan(t):
    text = plan(delivery.late_delivery_summary(t.shop_orders))
    assert "PushedFilters: [IsNotNull(order_status), EqualTo(order_status,delivered)" in text


def test_city_folding_runs_on_aggregated_spellings(t):
    text = plan(customers.normalized_city_counts(t.shop_customers))
    python_at = text.index("ArrowEvalPython")
    # Children print below their parent: the Python step must sit above an
    # aggregate per (state, spelling), not on raw account rows.
    below = text[python_at:]
    assert "HashAggregate(keys=[customer_state" in below and "customer_city" in below.split("HashAggregate", 1)[1].split("\n", 1)[0]
