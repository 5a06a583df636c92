"""The corpus operators on small tables with odd rows, against brute force."""

from __future__ import annotations

import os
import re
from base64 import b64encode
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from agora.llm import chat, exact_dedup, main_text, mixing, packing, pseudonyms, quality, sharding, simhash, warc
from agora.llm.corpus import numbered

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string, doc string, kept string"
WORDS = [f"{a}{b}" for a in ("the", "on", "ri", "mo", "ta") for b in ("ver", "lan", "st", "ing", "es", "x")]


def _text(seed: int, n: int) -> str:
    rng = np.random.default_rng(seed)
    return " ".join(WORDS[k] for k in rng.integers(0, len(WORDS), n))


def _rows():
    texts = [_text(k, 60 + k) for k in range(12)]
    texts += [texts[3], texts[3].upper(), texts[4] + " end", None, "", " \t\n", None, "Ä ä", "ä ä", "one two", _text(99, 30_000), "a b c " * 40, "x\nx\n\ny\nx"]
    rows = [(k, t, "en", None, None, "r", "d", None) for k, t in enumerate(texts)]
    return [*rows, rows[5], rows[5], (None, texts[6], *rows[6][2:]), (None, "only here", *rows[6][2:]), (5, "other text", *rows[6][2:])]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(_rows(), SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def tokenizer():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, packing.TOKENIZER)


def _lower(text):
    return (text or "").encode().lower()


def test_exact_duplicates(docs, empty):
    found = exact_dedup.exact_duplicates(numbered(docs)).collect()
    groups = defaultdict(list)
    for r in _rows():
        groups[sha256(_lower(r[1])).hexdigest()].append(r[0])
    top = lambda ids: max((i for i in ids if i is not None), default=None)
    wanted = Counter((i, h, top(ids), len(ids)) for h, ids in groups.items() for i in ids)
    assert Counter((r.doc_id, r.text_sha256, r.keep_id, r.group_size) for r in found) == wanted
    assert Counter(r.text_sha256 for r in found if r.kept) == Counter(dict.fromkeys(groups, 1))
    kept = exact_dedup.distinct_documents(docs)
    assert kept.columns == docs.columns and kept.count() == len(groups)
    assert exact_dedup.distinct_documents(empty).count() == 0


def _simhash(text):
    words = _lower(text).split()
    grams = [b" ".join(words[k : k + 3]) for k in range(len(words) - 2)] or ([b" ".join(words)] if words else [])
    hashes = [simhash.xxh64_intdigest(g, 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates(docs, empty):
    rows = _rows()
    prints = [_simhash(r[1]) for r in rows]
    group = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if (prints[a] ^ prints[b]).bit_count() <= 3:
                group = [group[b] if g == group[a] else g for g in group]
    lead = {g: min((r[0] for r, h in zip(rows, group) if h == g and r[0] is not None), default=None) for g in group}
    found = simhash.near_duplicates(numbered(docs)).collect()
    signed = lambda v: v - (1 << 64) if v >> 63 else v
    assert Counter((r.doc_id, r.fingerprint, r.component_id) for r in found) == Counter((r[0], signed(p), lead[g]) for r, p, g in zip(rows, prints, group))
    assert simhash.representative_documents(docs).count() == len(lead)
    assert simhash.representative_documents(empty).count() == 0


def test_links_survive_crowded_anchors(spark):
    chain = [0]
    for k in range(0, 60, 3):
        chain.append(chain[-1] | 7 << k)
    distinct = spark.createDataFrame([(v,) for v in chain], "fingerprint long")
    for block in (2, 20_000):
        links = simhash.linked(distinct, 3, block)
        both = links.selectExpr("member as left", "first as right").union(links.selectExpr("first", "first"))
        assert simhash.min_label_components(both).select("component").distinct().count() == 1


def test_sharding(spark, docs, empty):
    rows = sharding.slotted(docs, 64)
    loads = sharding.slot_loads(rows, 64)
    dealt = sharding.first_map(spark, 3, 64)
    balanced = sharding.rebalanced(dealt, loads, 3)
    assert balanced.count() == 64
    found = sharding.located(rows, balanced, loads).collect()
    assert sorted(r.size for r in found) == sorted(len((r[1] or "").encode()) + 1 for r in _rows())
    for shard in {r.shard for r in found}:
        own = sorted(r.slot for r in found if r.shard == shard)
        assert own == list(range(len(own)))
    even = spark.range(6400).selectExpr("cast(id % 64 as int) virtual_slot", "id % 7 + 1 as size")
    loads = sharding.slot_loads(even, 64)
    grown = sharding.rebalanced(balanced, loads, 4).join(loads, "virtual_slot").groupBy("shard").agg(F.sum("bytes").alias("b")).collect()
    assert len(grown) == 4 and max(r.b for r in grown) < 1.1 * min(r.b for r in grown)
    nothing = sharding.slotted(empty, 64)
    assert sharding.located(nothing, dealt, sharding.slot_loads(nothing, 64)).count() == 0


def test_packing_tiles_every_document(docs, empty, tokenizer):
    from zlib import crc32

    from tokenizers import Tokenizer

    model = Tokenizer.from_file(tokenizer)
    wanted = Counter()
    for r in _rows():
        wanted[r[0], len(model.encode(r[1] or "", add_special_tokens=False).ids) + 1] += 1
    pieces = packing.packed_documents(docs, tokenizer).collect()
    sizes, sequences = Counter(), defaultdict(list)
    for p in pieces:
        sizes[p.doc_id, p.doc_tokens] += p.length
        sequences[p.sequence_id].append((p.offset, p.length))
    assert sizes == Counter({k: k[1] * n for k, n in wanted.items()})
    for own in sequences.values():
        own.sort()
        ends = [a + b for a, b in own]
        assert [a for a, _ in own] == [0, *ends[:-1]]
        assert ends[-1] == 2048 or ends[-1].bit_count() == 1  # no padding anywhere
    long = np.array(model.encode(_text(99, 30_000), add_special_tokens=False).ids + [1], "<u4")
    for p in pieces:
        if p.doc_tokens == len(long):
            assert p.ids_crc32 == crc32(long[p.start : p.start + p.length].tobytes())
    assert packing.packed_documents(empty, tokenizer).count() == 0


def _measures(text):
    text = text or ""
    words = [w for w in re.split("[\x20\x09-\x0d]+", text) if w]
    seen = Counter(zip(words, words[1:], words[2:]))
    repeated = {k + j for k in range(len(words) - 2) if seen[tuple(words[k : k + 3])] > 1 for j in range(3)}
    lines = [x for x in text.split("\n") if re.search("[^\x20\x09-\x0d]", x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_quality(spark, docs, empty):
    labels = spark.createDataFrame([(k, 1, 0) for k in range(12)] + [(None, 1, 0)], "doc_id long, quality int, toxic int")
    weights = quality.weights_of(quality.ngram_model(docs, quality.trusted_ids(labels)))
    found = quality.judged(docs, weights).collect()
    assert Counter((r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in found) == Counter(_measures(r[1]) for r in _rows())
    assert all(not r.kept for r in found if r.base_failed) and any(r.kept for r in found)
    good = quality.good_documents(docs, labels)
    assert good.columns == docs.columns and good.count() == sum(r.kept for r in found)
    assert quality.good_documents(empty, labels.limit(0)).count() == 0


def test_junk_counts_wherever_it_stands(spark):
    # Made-up junk in front of words, inside them, and as one long string without a space.
    def spoiled(kind, k):
        words = _text(k, 80).split()
        if kind == "front":
            return " ".join("%%%" + w for w in words)
        if kind == "middle":
            return " ".join(w[:2] + "%%%" + w[2:] for w in words)
        return " ".join(words) + " " + b64encode(np.random.default_rng(k).bytes(3000)).decode() + "ing"

    rows = [(k, _text(k, 80), "clean") for k in range(200)]
    rows += [(1000 * n + k, spoiled(kind, k), kind) for n, kind in enumerate(("front", "middle", "unbroken"), 1) for k in range(30)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kind string")
    labels = spark.createDataFrame([(k, 1, 0) for k in range(100)], "doc_id long, quality int, toxic int")
    kept = quality.good_documents(docs, labels).groupBy("kind").count().collect()
    assert {r.kind: r["count"] for r in kept} == {"clean": 200}


def test_mixing_meets_its_targets(spark, empty):
    # Made-up texts: a third insult someone.
    rows = [(k, _text(k, 80) + (" scum idiot" if k % 3 == 0 else ""), k % 3 == 0) for k in range(300)]
    docs = spark.createDataFrame([(*r[:2], k) for k, r in enumerate(rows)], "doc_id long, text string, row long")
    labels = spark.createDataFrame([(k, "toxic" if bad else "clean") for k, _, bad in rows[:200]], "doc_id long, domain string")
    found = mixing.mixed(docs, labels, {"clean": 0.9, "toxic": 0.1}).collect()
    totals = np.array([np.array(r.posteriors) * r.rate * r.tokens for r in found]).sum(0)
    assert abs(totals[1] / totals.sum() - 0.1) < 0.01 and min(r.rate for r in found) >= 0
    assert all((r.posteriors[1] > 0.5) == (r.doc_id % 3 == 0) for r in found if r.doc_id >= 200)
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert mixing.detoxified_mixture(empty, none).count() == 0


@pytest.mark.parametrize("toxic", [5, 300])
def test_toxic_text_is_only_thinned_out(spark, toxic):
    # Made-up texts: the first ones insult someone.
    rows = [(k, _text(k, 80) + (" scum idiot" if k < toxic else "")) for k in range(1000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(k, 1, int(k < toxic)) for k in range(1000)], "doc_id long, quality int, toxic int")
    times = Counter(r.doc_id for r in mixing.detoxified_mixture(docs, labels).collect())
    assert set(times.values()) == {1} and all(k in times for k in range(toxic, 1000))
    left = sum(k < toxic for k in times)
    assert left == 5 if toxic == 5 else 5 <= left <= 25  # 2 % of what is left are 14


def test_mixing_takes_odd_rows(spark, docs):
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert mixing.detoxified_mixture(docs, none).columns == docs.columns


def test_archived_pages(spark, tmp_path):
    rows = [(1, "http://a/\r\nX: y", "<p>é</p>"), (2, None, "<p>é</p>"), (3, "u", None), (4, "u", ""), (5, "u", "z" * 500_000), (5, "u", "z" * 500_000), (None, "u", "q")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    folder = f"{tmp_path}/archives"
    warc.write_archives(pages, folder)
    found = warc.archived_pages(warc.read_archives(spark, folder)).collect()
    size = lambda html: len((html or "").encode())
    kinds = {1: ("revisit", 2), 2: ("response", None), 3: ("revisit", 4), 4: ("response", None), 5: ("response", None), None: ("response", None)}
    assert Counter((r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in found) == Counter(
        (p, size(h), warc.payload_digest((h or "").encode()), *kinds[p]) for p, _, h in rows
    )


def test_conversations(spark):
    # Made-up turns, out of order.
    rows = [(1, 1, "assistant", "</s> b"), (1, 0, "user", "a"), (2, 0, None, None), (None, 0, "user", "x"), (2, 0, None, None)]
    found = {r.conv_id: r for r in chat.conversation_digests(chat.formatted_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))).collect()}
    assert found[1].turns_sha256 == sha256(b"user\na\nassistant\n</s> b\n").hexdigest()
    assert (found[1].loss_chars, found[1].loss_sha256) == (6, sha256(b"</s> b").hexdigest())
    assert (found[2].n_turns, found[2].turns_sha256, found[None].n_turns) == (2, sha256(b"\n\n\n\n").hexdigest(), 1)


def test_pseudonymised_and_main_texts(spark, docs, empty):
    found = pseudonyms.pseudonymised_texts(docs, b"made up for the test").collect()
    assert Counter((r.doc_id, r.text) for r in found) == Counter(r[:2] for r in _rows())  # nothing personal in them
    assert pseudonyms.pseudonymised_texts(empty, b"x").count() == 0
    page = "<nav><a href='/'>home</a></nav><article><h1>T</h1><p>Some  text.</p></article><footer>c</footer>"
    pages = spark.createDataFrame([(1, "u", page), (1, "u", page), (2, None, None), (None, "u", "")], "page_id long, url string, html string")
    out = main_text.main_texts(pages, main_text.trained_labeller()).collect()
    assert Counter((r.page_id, r.text, r.n_chars) for r in out) == Counter([(1, "T Some text.", 12)] * 2 + [(2, "", 0), (None, "", 0)])
    assert main_text.main_texts(pages.limit(0), main_text.trained_labeller(50)).count() == 0
