"""Recommendations against brute force, and against popularity on held-out purchases (small rows made up for the tests)."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict

from agora.plans import recommendations
from agora.sources.tables import Tables


def test_recommendations_match_brute_force(spark):
    rng = random.Random(3)
    category = {p: rng.choice(["toys", "books", "garden", None]) for p in range(60)}
    rows = {(person, min(int(rng.expovariate(0.06)), 59)) for person in range(80) for _ in range(rng.choice([1, 1, 2, 9]))}
    rows |= {(500, p) for p in range(57)}  # bought all but three products
    sold = {p for _, p in rows}
    bought = spark.createDataFrame([(u, p, category[p]) for u, p in rows], "person long, product_id long, category string").checkpoint()
    loyalty = {r.category: r.loyalty for r in recommendations.category_loyalty(bought).collect()}
    assert min(loyalty.values()) >= 1
    buyers, own = Counter(p for _, p in rows), defaultdict(set)
    for person, product in rows:
        own[person].add(product)

    def best(person):
        known = {category[p] for p in own[person]} - {None}
        score = {p: buyers[p] * (loyalty[category[p]] if category[p] in known else 1) for p in sold - own[person]}
        return sorted(score, key=lambda p: (-score[p], p))[:5]

    lists = recommendations.product_lists(bought).checkpoint()
    found = defaultdict(dict)
    for r in recommendations.recommend(recommendations.best_unbought(bought, lists)).collect():
        found[r.customer_unique_id][r.rank] = r.product_id
    wanted = {person: dict(enumerate(best(person), start=1)) for person in own}
    assert dict(found) == {person: ranks for person, ranks in wanted.items() if ranks}


def test_recommendations_keep_up_with_popularity(spark, data_dir, scratch_dir):
    out = os.path.join(scratch_dir, "products")
    rows = recommendations.product_recommendations_run(Tables(spark, f"{data_dir}/sf0.1"), out)
    metrics = spark.read.json(f"{out}/metrics").first()
    assert metrics.buyers_of_new_products >= 100 and metrics.hits >= 0.9 * metrics.baseline_hits
    assert rows.count() == rows.select("customer_unique_id", "product_id").distinct().count() == 5 * rows.select("customer_unique_id").distinct().count()
