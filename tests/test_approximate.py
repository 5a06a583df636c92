"""Approximate and sampled queries stay inside their error bounds."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from agora.functions.dates import month_start, parse_time
from agora.operators.sampling import stratified_sample
from agora.operators.versions import distinct_payments, latest_order_versions
from agora.plans import customers, delivery, orders, products, sales
from agora.sources.tables import Tables


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def t(spark, data_dir, request):
    return Tables(spark, f"{data_dir}/{request.param}")


def test_distinct_customers_within_two_percent(t):
    est = {r.order_month: r.persons_estimate for r in customers.distinct_customers_approx(t.shop_orders, t.shop_customers).collect()}
    exact = (
        t.shop_orders.select("customer_id", month_start(parse_time(F.col("order_purchase_timestamp"))).alias("m"))
        .where(F.col("m").isNotNull())
        .join(t.shop_customers, "customer_id")
        .groupBy("m")
        .agg(F.count_distinct("customer_unique_id").alias("n"))
        .collect()
    )
    assert set(est) == {r.m for r in exact}
    for r in exact:
        assert abs(est[r.m] - r.n) <= 0.02 * r.n


def _rank_ok(values, value, q, slack):
    n = len(values)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, v in enumerate(values) if v == value]
    return any(abs(rank - target) <= slack for rank in ranks)


def test_order_value_quantiles_within_rank_error(t):
    current = latest_order_versions(t.shop_orders).select("order_id")
    paid = sorted(
        float(r.paid)
        for r in distinct_payments(t.order_payments)
        .where(F.col("payment_value").isNotNull())
        .groupBy("order_id")
        .agg(F.sum("payment_value").alias("paid"))
        .join(current, "order_id", "left_semi")
        .collect()
    )
    for r in sales.order_value_quantiles(t.shop_orders, t.order_payments).collect():
        assert r.order_count == len(paid)
        assert _rank_ok(paid, r.value, r.quantile, 0.01 * len(paid))


def test_delivery_day_quantiles_within_rank_error(t):
    got = delivery.delivery_days_quantiles_by_state(t.shop_orders, t.shop_customers).collect()
    kept = (
        latest_order_versions(t.shop_orders)
        .where(F.col("order_status") == "delivered")
        .select("customer_id", delivery.delivery_days().alias("d"))
        .where(F.col("d").isNotNull())
        .join(t.shop_customers.dropDuplicates(["customer_id"]), "customer_id")
        .collect()
    )
    by_state = {}
    for r in kept:
        by_state.setdefault(r.customer_state, []).append(r.d)
    for r in got:
        days = sorted(by_state[r.state])
        assert r.order_count == len(days)
        assert _rank_ok(days, r.median_days, 0.5, 0.01 * len(days) + 1)
        assert _rank_ok(days, r.p90_days, 0.9, 0.01 * len(days) + 1)


def test_heavy_hitters_bounds(t):
    n = t.order_items.count()
    truth = {r.product_id: r["count"] for r in t.order_items.groupBy("product_id").count().collect()}
    got = {r.product_id: r.line_count_estimate for r in products.heavy_hitter_products(t.order_items).collect()}
    for pid, c in truth.items():
        if c >= 0.001 * n:
            assert pid in got
        if c < 0.0009 * n:
            assert pid not in got
    for pid, est in got.items():
        assert truth[pid] - 0.0001 * n <= est <= truth[pid]


def test_stratified_sample_sizes(t):
    current = latest_order_versions(t.shop_orders)
    sizes = {r.order_status: r["count"] for r in current.groupBy("order_status").count().collect()}
    sample = orders.stratified_order_sample(t.shop_orders)
    assert sample.count() == sample.select("order_id").distinct().count()
    got = {r.order_status: r["count"] for r in sample.groupBy("order_status").count().collect()}
    for status, n in sizes.items():
        k = got.get(status, 0)
        assert abs(k - 0.1 * n) <= 3 * math.sqrt(n * 0.1 * 0.9) + 1


def test_large_stratum_is_spread_over_tasks(spark):
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name) for name in settings}
    rows = spark.range(8000).select("id", F.when(F.col("id") >= 8, "delivered").alias("status"))
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        kept = stratified_sample(rows, "status", "id", 0.5).groupBy("status", F.spark_partition_id().alias("task")).count().collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    delivered = [r["count"] for r in kept if r.status == "delivered"]
    assert abs(sum(delivered) - 3996) <= 2 and max(delivered) < 2000
    assert sum(r["count"] for r in kept if r.status is None) == 4
