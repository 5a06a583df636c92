"""The prefix trie and the bit-sliced search against brute force."""

from __future__ import annotations

from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest

from agora.llm import bit_slices, prefix_trie, vector_search
from agora.llm.slot_table import SlotTable

TURNS = "conv_id long, turn long, role string, text string, depth long, hi string"


def _trie(rows, silent=()):
    """Every node by its sequence of turns, from all conversations held in memory."""
    turns = defaultdict(list, {c: [] for c in silent})
    for conv_id, turn, role, text, *_ in rows:
        if conv_id is not None:
            turns[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    whole = {c: tuple(t[2:] for t in sorted(own)) for c, own in turns.items()}
    members = defaultdict(list)
    for c, sequence in whole.items():
        for d in range(len(sequence) + 1):
            members[sequence[:d]].append(c)
    out = []
    for node, own in members.items():
        under = [n for n in members if n[: len(node)] == node]
        children = [n for n in under if len(n) == len(node) + 1]
        leaves = [n for n in under if not any(len(m) == len(n) + 1 and m[: len(n)] == n for m in members)]
        saved = sum((len(members[n]) - 1) * len(n[-1][1]) for n in under if n)
        ends = ",".join(str(c) for c in sorted(own) if whole[c] == node)
        out.append((min(own), len(node), min(members[node[:-1]]) if node else None, len(own), len(children), len(leaves), saved, sha256(ends.encode()).hexdigest()))
    return Counter(out)


@pytest.mark.parametrize("shard", [2, 10_000])
def test_trie_matches_brute_force(spark, monkeypatch, shard):
    monkeypatch.setattr(prefix_trie, "SHARD", shard)
    rng = np.random.default_rng(5)
    # Made-up turns from a few texts, so that many conversations start alike.
    rows = [(int(c), t, "user" if t % 2 == 0 else "assistant", "abc"[rng.integers(0, 2 + t % 2)] * int(rng.integers(1, 3))) for c in rng.permutation(9000)[:60] for t in range(rng.integers(1, 7))]
    rows += [(9001, None, None, None), (9001, None, None, None), (9001, 0, "user", ""), (None, 0, "user", "a"), (9002, 0, "userab", ""), (9003, 0, "user", "ab"), (-4, 0, "user", "ab")]
    rows += [(9100, t, "user", "long " * 50) for t in range(40)]
    turns = spark.createDataFrame([(*r, 0, "x") for r in rows], TURNS).repartition(4)
    silent = spark.createDataFrame([(c,) for c in (9500, 9001, None, 9500)], "conv_id long")
    assert Counter(tuple(r) for r in prefix_trie.prefix_trie(turns, silent).collect()) == _trie(rows, [9500])


def test_trie_of_nothing(spark):
    assert prefix_trie.prefix_trie(spark.createDataFrame([], TURNS)).count() == 0


def test_slot_table():
    rng = np.random.default_rng(1)
    for n in (0, 1, 2, 3, 50, 20_000):
        keys = rng.integers(0, 2**64, (n, 2), np.uint64)
        keys[: n // 2, 0] = 7  # halves may repeat
        table = SlotTable(keys)
        assert sorted(table.slots(keys)) == list(range(n))
        if n:
            with pytest.raises(KeyError):
                table.slots(rng.integers(0, 2**64, (4, 2), np.uint64))


def test_sums_of_bit_slices():
    rng = np.random.default_rng(2)
    values, weights = rng.integers(0, 1000, (130, 9)), rng.integers(0, 40, 9)
    total = bit_slices.weighted_sum(bit_slices.sliced(values), weights)
    assert (bit_slices.values_at(total, np.arange(130)) == values @ weights).all()
    assert (bit_slices.weighted_sum(bit_slices.sliced(values), 0 * weights) == 0).all()


def _best(rows, queries, k):
    usable = [(i, v) for i, v in rows if i is not None and v is not None and all(x is not None and abs(x) < 1e6 for x in v)]
    steps = [(i, [int(np.floor(256 * np.float64(np.float32(x)))) for x in v]) for i, v in usable]
    out = Counter()
    for q, v in steps:
        if q in queries:
            scored = sorted((-sum(a * b for a, b in zip(v, w)), i) for i, w in steps if i != q)
            out.update((q, n, i, -s) for n, (s, i) in enumerate(scored[:k], 1))
    return out


def test_search_matches_brute_force(spark):
    rng = np.random.default_rng(3)
    rows = [(int(k), [float(x) for x in np.float32(rng.normal(size=6))]) for k in rng.permutation(300)]
    same = rows[0][1]
    nan, inf = float("nan"), float("inf")
    rows += [(1000 + k, same) for k in range(80)]  # ties over many blocks
    rows += [(2000, None), (2001, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (2002, [nan] * 6), (2003, [inf, *same[1:]]), (None, same), (2004, []), (2005, [1.5]), (2006, [-90000.0] * 6), (2007, [0.0] * 6), (1003, same)]
    vectors = vector_search.quantised(spark.createDataFrame([(i, v, "x") for i, v in rows], "vec_id long, embedding array<float>, block string").repartition(3))
    queries = {r[0] for r in rows if r[0] is not None and (r[0] % 40 == 0 or r[0] > 1990)} | {1003}
    asked = vectors.where(vectors.vec_id.isin(sorted(queries)))
    for block in (50, 10_000):
        found = vector_search.nearest(vector_search.bit_sliced_index(vectors, block), asked, 5).collect()
        assert Counter(tuple(r) for r in found) == _best(rows, queries, 5)


def test_search_in_few_or_no_vectors(spark):
    schema = "vec_id long, embedding array<float>"
    few = vector_search.quantised(spark.createDataFrame([(0, [1.0]), (50, [2.0])], schema))
    index = vector_search.bit_sliced_index(few)
    assert sorted(tuple(r) for r in vector_search.nearest(index, few).collect()) == [(0, 1, 50, 131072), (50, 1, 0, 131072)]
    none = few.limit(0)
    assert vector_search.nearest(index, none).count() == 0
    assert vector_search.nearest(vector_search.bit_sliced_index(none), few).count() == 0
