"""Basket rules against brute force, address periods by hand, and low reviews arriving before their orders."""

from __future__ import annotations

import os
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from agora.plans import campaigns, reconciliation
from agora.plans.sql import reference_sql
from agora.sources.tables import read_table
from agora.streaming import jobs
from tests.fixtures import frame
from tests.oracle import assert_same_rows, duckdb_rows
from tests.test_streaming import _arrival_files, _land


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_basket_rules_match_brute_force(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    category = {r[0]: r[1] for r in read_table(spark, root, "products").select("product_id", "product_category_name").collect()}
    baskets = defaultdict(set)
    for order, product in read_table(spark, root, "order_items").select("order_id", "product_id").collect():
        if category.get(product) is not None:
            baskets[order].add(category[product])
    count = Counter(s for b in baskets.values() for k in range(1, len(b) + 1) for s in combinations(sorted(b), k))
    total = len(baskets)
    want = []
    for together, n in count.items():
        if len(together) > 1 and n >= 2 and 1000 * n >= total:
            for last in together:
                first = tuple(c for c in together if c != last)
                want.append((" + ".join(first), last, n, n / count[first], n / count[first] / (count[(last,)] / total)))
    assert want
    assert_same_rows(campaigns.category_basket_rules_job(spark, root).collect(), want)


def test_no_baskets_give_no_rules(spark):
    assert campaigns.category_basket_rules(frame(spark, "order_items", []), frame(spark, "products", [])).count() == 0


def test_unusual_days_of_no_orders(spark):
    assert campaigns.unusual_sales_days(frame(spark, "shop_orders", [])).count() == 0


def test_leftover_cents_go_to_the_largest_fractions(spark):
    items = [{"order_id": o, "order_item_id": k, "price": p, "freight_value": 0.0} for o, k, p in [(1, 1, 1.0), (1, 2, 1.0), (1, 3, 1.0), (2, 1, 0.0), (2, 2, 0.0), (3, 1, 5.0)]]
    payments = [{"order_id": o, "payment_sequential": k, "payment_value": v} for o, k, v in [(1, 1, 0.5), (1, 2, 0.5), (2, 1, 0.05), (3, 1, None)]]
    got = reconciliation.paid_value_by_line(frame(spark, "order_items", items), frame(spark, "order_payments", payments)).collect()
    assert {(r.order_id, r.order_item_id): int(r.allocated_value * 100) for r in got} == {
        (1, 1): 34, (1, 2): 33, (1, 3): 33, (2, 1): 3, (2, 2): 2, (3, 1): 0,
    }


def test_low_reviews_wait_for_their_orders(spark, data_dir, scratch_dir):
    root = f"{data_dir}/odd"
    at = lambda name: os.path.join(scratch_dir, name)
    reviews, orders = (_arrival_files(spark, root, t, scratch_dir, parts=3) for t in ("order_reviews", "shop_orders"))
    run = lambda: jobs.run_low_review_cases(spark, at("reviews"), at("orders"), at("checkpoint"), at("cases"), max_files_per_trigger=2).awaitTermination()
    _land(reviews[:2], at("reviews"))
    _land(orders[:1], at("orders"))
    run()
    _land(orders[1:], at("orders"))
    _land(reviews[2:], at("reviews"))
    run()
    run()
    got = jobs.current_cases(spark.read.parquet(at("cases"))).collect()
    assert_same_rows(got, duckdb_rows(root, reference_sql("streaming_low_review_cases")))
