"""Graph jobs against brute force: an exact linear solve and a union-find."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from agora.operators.graph import group_pagerank, min_label_components, weighted_pagerank
from agora.operators.pairs import copurchase_degrees, copurchase_pairs
from agora.plans.graphs import copurchase_product_rank, seller_customer_components
from agora.sources.tables import Tables
from tests.fixtures import frame


def _exact_pagerank(edges, damping=0.85):
    nodes = sorted({a for a, _, _ in edges} | {b for _, b, _ in edges})
    index = {v: i for i, v in enumerate(nodes)}
    a = np.zeros((len(nodes), len(nodes)))
    for x, y, w in edges:
        a[index[x], index[y]] += w
        a[index[y], index[x]] += w
    m = damping * (a / a.sum(axis=1)[:, None]).T
    r = np.linalg.solve(np.eye(len(nodes)) - m, np.full(len(nodes), (1 - damping) / len(nodes)))
    return dict(zip(nodes, r))


def test_pagerank_small_graph(spark):
    # A made-up graph: a weighted triangle with a tail, and a separate pair.
    edges = [(1, 2, 3), (2, 3, 1), (1, 3, 2), (3, 4, 5), (7, 8, 1)]
    df = spark.createDataFrame(edges, "a long, b long, weight long")
    got = {r.node: (r.rank_value, r.degree) for r in weighted_pagerank(df).collect()}
    exact = _exact_pagerank(edges)
    assert abs(sum(v for v, _ in got.values()) - 1.0) < 1e-9
    for node, value in exact.items():
        assert abs(got[node][0] - value) <= 1e-4 * value
    assert got[3][1] == 3 and got[7][1] == 1


def test_pagerank_on_copurchase_graph(spark, data_dir):
    items = Tables(spark, f"{data_dir}/odd").order_items
    pairs = copurchase_pairs(items).collect()
    edges = [(r.product_a, r.product_b, r.orders_together) for r in pairs]
    df = spark.createDataFrame(edges, "a long, b long, weight long")
    got = {r.node: r.rank_value for r in weighted_pagerank(df).collect()}
    exact = _exact_pagerank(edges)
    assert set(got) == set(exact)
    assert max(abs(got[k] - v) / v for k, v in exact.items()) <= 1e-4
    assert abs(sum(got.values()) - 1.0) < 1e-6


def test_copurchase_pairs_brute_force(spark, data_dir):
    items = Tables(spark, f"{data_dir}/odd").order_items
    baskets = {}
    for r in items.select("order_id", "product_id").collect():
        baskets.setdefault(r.order_id, set()).add(r.product_id)
    counts = {}
    for products in baskets.values():
        ordered = sorted(products)
        for i, a in enumerate(ordered):
            for b in ordered[i + 1 :]:
                counts[(a, b)] = counts.get((a, b), 0) + 1
    expected = {k: v for k, v in counts.items() if v >= 2}
    got = {(r.product_a, r.product_b): r.orders_together for r in copurchase_pairs(items, 2).collect()}
    assert got == expected


def _made_up_baskets(spark):
    # Made-up orders of 1 to 12 lines over 25 products, some lines repeated.
    rnd = random.Random(7)
    rows = []
    for order in range(60):
        for line, product in enumerate(rnd.randint(1, 25) for _ in range(rnd.choice([1, 2, 2, 3, 3, 4, 6, 9, 12]))):
            rows.append((order, line, product))
            if rnd.random() < 0.1:
                rows.append((order, line, product))
    baskets = {}
    for order, _, product in rows:
        baskets.setdefault(order, set()).add(product)
    counts = {}
    for products in baskets.values():
        for pair in itertools.combinations(sorted(products), 2):
            counts[pair] = counts.get(pair, 0) + 1
    items = spark.createDataFrame(rows, "order_id long, order_item_id int, product_id long")
    return items, counts


@pytest.mark.parametrize("large_order", [2, 3, 5, 1000])
def test_pairs_of_large_orders_brute_force(spark, large_order):
    items, counts = _made_up_baskets(spark)
    for min_orders in (1, 2, 3):
        got = {(r.product_a, r.product_b): r.orders_together for r in copurchase_pairs(items, min_orders, large_order).collect()}
        assert got == {k: v for k, v in counts.items() if v >= min_orders}


@pytest.mark.parametrize("large_order", [2, 4, 1000])
def test_degrees_brute_force(spark, large_order):
    items, counts = _made_up_baskets(spark)
    neighbours = {}
    for a, b in counts:
        neighbours.setdefault(a, set()).add(b)
        neighbours.setdefault(b, set()).add(a)
    got = {r.product_id: r.degree for r in copurchase_degrees(items, large_order).collect()}
    assert got == {k: len(v) for k, v in neighbours.items()}


@pytest.mark.parametrize("chunk", [2, 1000])
def test_group_pagerank_equals_edge_pagerank(spark, chunk):
    items, counts = _made_up_baskets(spark)
    memberships = items.select(F.col("order_id").alias("group"), F.col("product_id").alias("node")).distinct()
    got = {r.node: r.rank_value for r in group_pagerank(memberships, chunk=chunk).collect()}
    exact = _exact_pagerank([(a, b, w) for (a, b), w in counts.items()])
    assert set(got) == set(exact)
    assert max(abs(got[k] - v) / v for k, v in exact.items()) <= 1e-4


def test_copurchase_rank_on_odd_rows(spark, data_dir):
    items = Tables(spark, f"{data_dir}/odd").order_items
    edges = [(r.product_a, r.product_b, r.orders_together) for r in copurchase_pairs(items).collect()]
    exact = _exact_pagerank(edges)
    degree = {}
    for a, b, _ in edges:
        degree[a] = degree.get(a, 0) + 1
        degree[b] = degree.get(b, 0) + 1
    got = {r.product_id: (r.rank_value, r.degree) for r in copurchase_product_rank(items).collect()}
    assert set(got) == set(exact)
    assert max(abs(got[k][0] - v) / v for k, v in exact.items()) <= 1e-4
    assert {k: d for k, (_, d) in got.items()} == degree


def _union_find(links):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for s, p in links:
        ra, rb = find(("s", s)), find(("p", p))
        if ra != rb:
            parent[ra] = rb
    groups = {}
    for node in list(parent):
        groups.setdefault(find(node), []).append(node)
    return groups


def test_components_brute_force(spark):
    # A made-up bipartite graph: a chain s5-p1-s3-p2-s9, a star s4-{p3,p4}, and s8-p5.
    links = [(5, 1), (3, 1), (3, 2), (9, 2), (4, 3), (4, 4), (8, 5)]
    df = spark.createDataFrame(links, "left long, right long")
    got = {(r.node_side, r.node): r.component for r in min_label_components(df).collect()}
    for members in _union_find(links).values():
        smallest = min(n for side, n in members if side == "s")
        for side, n in members:
            assert got[("left" if side == "s" else "right", n)] == smallest


@pytest.mark.parametrize("order", ["falling", "shuffled"])
def test_components_on_long_chains(spark, order):
    # Made-up chains of 40 sellers joined through one person between neighbours,
    # with the smallest id at the far end or anywhere, plus a separate pair.
    import random

    ids = list(range(100, 140))
    if order == "falling":
        ids.reverse()
    else:
        random.Random(7).shuffle(ids)
    links = [(s, 1000 + i) for i, s in enumerate(ids)] + [(s, 1000 + i - 1) for i, s in enumerate(ids) if i > 0]
    links += [(7, 5000), (8, 5000)]
    df = spark.createDataFrame(links, "left long, right long")
    got = {(r.node_side, r.node): r.component for r in min_label_components(df).collect()}
    for members in _union_find(links).values():
        smallest = min(n for side, n in members if side == "s")
        for side, n in members:
            assert got[("left" if side == "s" else "right", n)] == smallest


def test_seller_components_on_odd_rows(spark, data_dir):
    t = Tables(spark, f"{data_dir}/odd")
    got = seller_customer_components(t.order_items, t.shop_orders, t.shop_customers).collect()
    accounts = {r.customer_id: r.customer_unique_id for r in t.shop_customers.collect()}
    owners = {}
    for r in t.shop_orders.select("order_id", "customer_id").distinct().collect():
        if r.customer_id in accounts:
            owners.setdefault(r.order_id, set()).add(accounts[r.customer_id])
    links = {(r.seller_id, p) for r in t.order_items.select("order_id", "seller_id").collect() for p in owners.get(r.order_id, ())}
    groups = _union_find(links)
    expected = {}
    for members in groups.values():
        sellers = [n for side, n in members if side == "s"]
        persons = [n for side, n in members if side == "p"]
        for s in sellers:
            expected[s] = (min(sellers), len(sellers), len(persons))
    assert {r.seller_id: (r.component_id, r.component_sellers, r.component_persons) for r in got} == expected
