"""Price levels, survival, purchase sequences and audiences on values worked out by hand or by brute force (rows made up for the tests)."""

from __future__ import annotations

import itertools
import os
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from agora.operators.breaks import level_shifts
from agora.operators.medians import exact_medians
from agora.plans import audiences, delivery, timelines
from agora.sources.tables import Tables
from tests.fixtures import frame


def _cost(values, shifts, penalty):
    bounds = [0, *shifts, len(values)]
    return sum(((values[a:b] - values[a:b].mean()) ** 2).sum() for a, b in zip(bounds, bounds[1:])) + penalty * len(shifts)


def test_level_shifts_are_the_cheapest():
    rng = np.random.default_rng(4)
    for n in (1, 2, 5, 9):
        for _ in range(20):
            values, penalty = np.round(rng.normal(size=n) + 3 * (rng.random(n) > 0.6), 1), float(rng.random())
            every = [s for k in range(n) for s in itertools.combinations(range(1, n), k)]
            least = min(_cost(values, s, penalty) for s in every)
            wanted = next(list(s) for s in every if _cost(values, s, penalty) < least + 1e-9)
            assert level_shifts(values, penalty) == wanted
    assert level_shifts(np.full(40, 0.1), 0.0) == []
    assert level_shifts(np.array([]), 1.0) == []


def _sales(spark, lines):
    """Orders, lines and products from ``(order, customer, status, bought, handed over, delivered, seller, product, price)``."""
    orders = [
        {"order_id": o, "customer_id": c, "order_status": s, "order_purchase_timestamp": b, "order_delivered_carrier_date": h, "order_delivered_customer_date": d}
        for o, c, s, b, h, d, *_ in lines
    ]
    items = [{"order_id": r[0], "order_item_id": k, "seller_id": r[6], "product_id": r[7], "price": float(r[8])} for k, r in enumerate(lines)]
    return frame(spark, "shop_orders", orders), frame(spark, "order_items", items)


def test_planted_price_break(spark):
    bought = [f"201{7 + m // 12}-{m % 12 + 1:02d}-10 12:00:00" for m in range(24)]
    lines = [(m, 1, "delivered", at, None, None, 1, 1, 100 + m % 3 + 50 * (m >= 14)) for m, at in enumerate(bought)]
    lines += [(100 + m, 1, "delivered", at, None, None, 1, 2, 80) for m, at in enumerate(bought)]
    products = frame(spark, "products", [{"product_id": 1, "product_category_name": "moved"}, {"product_id": 2, "product_category_name": "flat"}])
    found = timelines.category_price_breaks(*_sales(spark, lines), products).collect()
    assert [(r.category, str(r.break_month)) for r in found] == [("moved", "2018-03-01")]
    assert found[0].price_before == pytest.approx(101, abs=0.2) and found[0].price_after == pytest.approx(151, abs=0.2)


def test_survival_counts_orders_under_way(spark):
    day = lambda d: f"2018-01-{d:02d} 00:00:00"
    # Delivered after 2, 2 and 5 days; one under way for 4 days, one canceled.
    lines = [
        (1, 1, "delivered", day(1), None, day(3), 7, 1, 5), (2, 1, "delivered", day(1), None, day(3), 7, 1, 5), (3, 1, "delivered", day(5), None, day(10), 7, 1, 5),
        (4, 1, "shipped", day(6), None, None, 7, 1, 5), (5, 1, " Canceled", day(6), None, None, 7, 1, 5), (6, 1, "delivered", day(6), None, day(5), 7, 1, 5),
    ]
    customers = frame(spark, "shop_customers", [{"customer_id": 1, "customer_state": None}])
    orders, items = _sales(spark, lines)
    found = timelines.delivery_survival_by_route(orders, customers, items, frame(spark, "sellers", [{"seller_id": 7, "seller_state": "SP"}])).collect()
    assert sorted((r.customer_state, r.day, r.at_risk, r.deliveries, r.undelivered_share) for r in found) == [(None, 2, 4, 2, 0.5), (None, 5, 1, 1, 0.0)]


def test_open_orders_across_months(spark):
    lines = [
        (1, 1, "created", "2018-01-31 23:00:00", None, None, 7, 1, 5), (1, 1, "created", "2018-01-31 23:00:00", None, None, 7, 1, 5),
        (2, 1, "delivered", "2018-02-01 01:00:00", "2018-03-01 00:00:00", None, 7, 1, 5), (3, 1, "delivered", "2018-03-01 00:00:00", "2018-03-02 00:00:00", None, 7, 1, 5),
        (4, 1, "delivered", "2018-04-01 00:00:00", "2018-04-01 00:00:00", None, 8, 1, 5), (5, 1, "shipped", "2018-04-01 00:00:00", None, None, 8, 1, 5),
    ]
    found = timelines.most_open_orders_by_seller(*_sales(spark, lines)).collect()
    assert [(r.seller_id, r.most_open, str(r.reached_at)) for r in found] == [(7, 2, "2018-02-01 01:00:00")]


def _follows(purchases, sequence):
    at = None
    for category in sequence:
        at = min((t for t, c in purchases if c == category and (at is None or t > at)), default=None)
        if at is None:
            return False
    return True


@pytest.mark.parametrize("folder, percent", [("sf0.001", 10), ("odd", 8)])
def test_purchase_sequences_match_brute_force(spark, data_dir, folder, percent):
    t = Tables(spark, os.path.join(data_dir, folder))
    rows = (
        audiences._line_categories(t.order_items, t.products)
        .join(audiences.current_purchases(t.shop_orders), "order_id")
        .join(t.shop_customers.dropDuplicates(["customer_id"]), "customer_id")
        .select("customer_unique_id", "purchased_at", "category")
        .collect()
    )
    persons = defaultdict(set)
    for person, at, category in rows:
        persons[person].add((at, category))
    persons = [p for p in persons.values() if len({at for at, _ in p}) > 1]
    least = max(2, -(-len(persons) * percent // 100))
    names, wanted, grown = sorted({c for p in persons for _, c in p}), {}, [()]
    while grown:
        counts = {s + (c,): sum(_follows(p, s + (c,)) for p in persons) for s in grown for c in names}
        grown = [s for s, n in counts.items() if n >= least]
        wanted |= {" > ".join(s): counts[s] for s in grown if len(s) > 1}
    found = audiences.category_purchase_sequences(t.shop_orders, t.shop_customers, t.order_items, t.products, percent).collect()
    assert {r.sequence: r.person_count for r in found} == wanted
    assert all(r.person_share == r.person_count / len(persons) for r in found)


def test_audiences_of_separate_parts_can_be_merged(spark):
    # Two categories with 150,000 and 200,000 buyers, 50,000 of them shared: more than a summary holds.
    people = spark.range(300_000)
    items = people.where("id < 150000").selectExpr("id order_id", "1L product_id").union(people.where("id >= 100000").selectExpr("id order_id", "2L product_id"))
    orders, customers = people.selectExpr("id order_id", "id customer_id"), people.selectExpr("id customer_id", "id customer_unique_id")
    products = frame(spark, "products", [{"product_id": 1, "product_category_name": "a"}, {"product_id": 2, "product_category_name": "b"}])
    parts = [audiences.audience_summaries(orders.where(F.col("order_id") % 3 == k), customers, items, products) for k in range(3)]
    for summaries in (audiences.merged_summaries(*parts), audiences.merged_summaries(parts[2], audiences.merged_summaries(parts[1], parts[0]))):
        found = audiences.audience_overlaps(summaries).first()
        assert found.either_estimate == pytest.approx(300_000, rel=0.02) and found.both_estimate == pytest.approx(50_000, abs=0.005 * 300_000)


def test_medians_of_uneven_groups(spark):
    values = {"even": [4, 1, 3, 9], "odd": [7, 7, -2], None: [5], "skewed": [1] * 50 + [8] * 50, "empty": [None]}
    rows = spark.createDataFrame([(key, v) for key, vs in values.items() for v in vs], "key string, v long")
    assert {r.key: r.median for r in exact_medians(rows, ["key"], "v").collect()} == {"even": 3.5, "odd": 7.0, None: 5.0, "skewed": 4.5}


def test_cause_of_late_deliveries(spark):
    at = lambda hour: f"2018-01-{1 + hour // 24:02d} {hour % 24:02d}:00:00"
    # Hours of approval, handover, delivery and the estimate after the purchase.
    hours = {1: (2, 10, 20, 90), 2: (4, 12, 22, 90), 3: (8, 21, 31, 30), 4: (3, 11, 21, 20), 5: (8, 16, 31, 30)}
    state = {1: "SP", 2: "SP", 3: "SP", 4: "SP", 5: None}
    orders = [
        {"order_id": o, "customer_id": o, "order_status": "delivered", "order_purchase_timestamp": at(0), "order_approved_at": at(a), "order_delivered_carrier_date": at(h), "order_delivered_customer_date": at(d), "order_estimated_delivery_date": at(e)}
        for o, (a, h, d, e) in hours.items()
    ]
    customers = frame(spark, "shop_customers", [{"customer_id": o, "customer_state": s} for o, s in state.items()])
    found = lambda rows: {r.order_id: (r.cause, r.excess_hours) for r in delivery.late_delivery_causes(frame(spark, "shop_orders", rows), customers).collect()}
    # Order 3 loses 5 hours in approval and 5 in handling; order 5's state has no punctual order.
    assert found(orders) == {3: ("approval", 5.0), 4: ("none", 0.0), 5: ("approval", 5.0)}
    assert found(orders[2:]) == {o: (None, None) for o in (3, 4, 5)} and found([]) == {}
