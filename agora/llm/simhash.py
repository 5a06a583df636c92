"""SimHash near-duplicates by anchor-point covering.

A document's fingerprint has a bit set where more than half of its shingles'
hashes have it set.  Documents whose fingerprints differ in few bits are linked,
and links chain into groups.  Equal fingerprints are folded first.  Each distinct
one is then copied to its anchors (``covering``), where it is compared with all
others; an anchor returns who belongs together there, one row per fingerprint,
instead of the pairs.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from agora.llm.corpus import numbered, read_corpus, rows_kept, written
from agora.llm.covering import MOST_BITS, anchors
from agora.operators.graph import min_label_components

SHINGLE = 3
MAX_BITS = 3
SEED = 42
#: Fingerprints that one task compares at one anchor; larger anchors are split into pairs of blocks.
BLOCK = 20_000

_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def fingerprint(text: bytes, shingle: int = SHINGLE) -> int:
    """SimHash of a UTF-8 text: A-Z lower-cased, split at ASCII white space; 0 if it has no words."""
    words = text.lower().split()
    if not words:
        return 0
    grams = map(b" ".join, zip(*(words[k:] for k in range(shingle)))) if len(words) > shingle else [b" ".join(words)]
    hashes = np.fromiter(map(xxh64_intdigest, grams, repeat(SEED)), np.uint64)
    columns = hashes.view(np.uint8).reshape(-1, 8)
    ones = np.concatenate([np.bincount(columns[:, k], minlength=256) @ _BITS for k in range(8)])
    return int.from_bytes(np.packbits(2 * ones > len(hashes), bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """``(row, doc_id, fingerprint)``, the fingerprint's 64 bits as a signed long."""

    def compute(batches):
        for batch in batches:
            texts = batch["text"].cast(pa.large_binary()).to_pylist()
            known = {t: fingerprint(t or b"", shingle) for t in set(texts)}
            values = np.array([known[t] for t in texts], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch["row"], batch["doc_id"], pa.array(values)], ["row", "doc_id", "fingerprint"])

    return docs.mapInArrow(compute, "row long, doc_id long, fingerprint long")


def _near(a: np.ndarray, b, bits: int) -> np.ndarray:
    return np.bitwise_count(a ^ b) <= bits


def _by_search(values: np.ndarray, bits: int) -> np.ndarray:
    """Per value the index of its group's first: each found value is compared only with those not found yet."""
    label, left = np.arange(len(values)), np.arange(len(values))
    while len(left):
        first, left = left[0], left[1:]
        found = [first]
        while found and len(left):
            near = _near(values[left], values[found.pop()], bits)
            label[left[near]] = first
            found.extend(left[near])
            left = left[~near]
    return label


def _groups(anchor: np.ndarray, values: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """``(value, first of its group)`` for values linked to another one at a common anchor; ``anchor`` is sorted."""
    starts = np.flatnonzero(np.r_[True, anchor[1:] != anchor[:-1]])
    sizes = np.diff(np.r_[starts, len(anchor)])
    members, firsts = [], []
    pair = starts[sizes == 2]
    pair = pair[_near(values[pair], values[pair + 1], bits)]
    members.append(values[pair + 1])
    firsts.append(values[pair])
    for a, n in zip(starts[sizes > 2], sizes[sizes > 2]):
        own = values[a : a + n]
        label = _by_search(own, bits)
        other = label != np.arange(n)
        members.append(own[other])
        firsts.append(own[label[other]])
    return np.concatenate(members), np.concatenate(firsts)


def _compared(bits: int, block: int | None):
    """Compare rows that come sorted by anchor.  Anchors with over ``block`` rows are handed back row by row."""

    def rows(member, first, anchor=None):
        n = len(member)
        return pa.RecordBatch.from_arrays(
            [pa.array(member.view(np.int64)), pa.array(first.view(np.int64)), pa.nulls(n, pa.int64()) if anchor is None else pa.array(anchor)],
            ["member", "first", "crowded"],
        )

    def compare(batches):
        anchor, values, crowded = np.zeros(0, np.int64), np.zeros(0, np.uint64), None
        for batch in batches:
            anchor = np.r_[anchor, batch["anchor"].to_numpy(zero_copy_only=False)]
            values = np.r_[values, batch["fingerprint"].to_numpy(zero_copy_only=False).view(np.uint64)]
            if crowded is not None:
                same = int(np.searchsorted(anchor, crowded, side="right"))
                yield rows(values[:same], values[:same], anchor[:same])
                anchor, values = anchor[same:], values[same:]
                if not len(anchor):
                    continue
                crowded = None
            last = int(np.searchsorted(anchor, anchor[-1]))
            if last:
                yield rows(*_groups(anchor[:last], values[:last], bits))
            anchor, values = anchor[last:], values[last:]
            if block and len(anchor) > block:
                crowded = anchor[-1]
                yield rows(values, values, anchor)
                anchor, values = anchor[:0], values[:0]
        if len(anchor):
            yield rows(*_groups(anchor, values, bits))

    return compare


def _at_anchors(rows: DataFrame, bits: int, block: int | None) -> DataFrame:
    ordered = rows.repartition("anchor").sortWithinPartitions("anchor")
    return ordered.mapInArrow(_compared(bits, block), "member long, first long, crowded long")


def _to_anchors(batches):
    for batch in batches:
        values = batch["fingerprint"].to_numpy(zero_copy_only=False)
        which, anchor = anchors(values.view(np.uint64))
        yield pa.RecordBatch.from_arrays([pa.array(anchor.view(np.int64)), pa.array(values[which])], ["anchor", "fingerprint"])


def linked(distinct: DataFrame, max_bits: int = MAX_BITS, block: int = BLOCK) -> DataFrame:
    """``(member, first)``: links that connect all ``fingerprint`` of ``distinct`` at most ``max_bits`` apart, directly or in chains.

    An anchor with more than ``block`` fingerprints is split: its members are
    dealt into blocks, and every two blocks meet in a task of their own.
    """
    if not 0 <= max_bits <= MOST_BITS:
        raise ValueError(f"anchors find pairs up to {MOST_BITS} bits apart, not {max_bits}")
    found = written(_at_anchors(distinct.mapInArrow(_to_anchors, "anchor long, fingerprint long"), max_bits, block), "anchor-groups")
    crowded = found.where("crowded is not null").select("crowded", F.col("member").alias("fingerprint"))
    sizes = crowded.groupBy("crowded").agg(F.ceil(2 * F.count(F.lit(1)) / block).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("fingerprint"), F.col("blocks")).cast("int")
    met = crowded.join(sizes, "crowded").select("crowded", "fingerprint", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    tiles = met.select(F.xxhash64("crowded", F.least("own", "other"), F.greatest("own", "other")).alias("anchor"), "fingerprint")
    split = _at_anchors(tiles, max_bits, None)
    return found.where("crowded is null").select("member", "first").unionByName(split.select("member", "first"))


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE, max_bits: int = MAX_BITS) -> DataFrame:
    """``(row, doc_id, fingerprint, component_id, kept)`` for each ``(row, doc_id, text)``.

    ``component_id`` is the smallest id among the documents that links reach,
    the document itself included; its row stays (the smallest ``row`` if the id
    repeats).  Null ids come last; a null or blank text has fingerprint 0.
    """
    signed = written(fingerprints(docs, shingle), "fingerprints")
    lead = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row"))
    distinct = written(signed.groupBy("fingerprint").agg(lead.alias("lead")), "distinct-fingerprints")
    links = linked(distinct.select("fingerprint"), max_bits)
    both = links.select(F.col("member").alias("left"), F.col("first").alias("right")).unionByName(links.select(F.col("first").alias("left"), F.col("first").alias("right")))
    labels = min_label_components(both).where("node_side = 'left'").select(F.col("node").alias("fingerprint"), "component")
    known = distinct.join(labels, "fingerprint", "left").select("fingerprint", "lead", F.coalesce("component", "fingerprint").alias("component"))
    known = written(known, "labelled-fingerprints")
    leads = known.groupBy("component").agg(F.min("lead").alias("lead"))
    places = known.select("fingerprint", "component").join(leads, "component").select("fingerprint", "lead")
    return signed.join(places, "fingerprint").select(
        "row", "doc_id", "fingerprint", F.col("lead.doc_id").alias("component_id"), (F.col("row") == F.col("lead.row")).alias("kept")
    )


def near_duplicates_job(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its fingerprint in hexadecimal and its group."""
    found = near_duplicates(numbered(read_corpus(spark, root, "documents")))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id", "kept")


def representative_documents(docs: DataFrame) -> DataFrame:
    """One row of ``docs`` for each group of near-duplicates, with the columns of ``docs``."""
    return rows_kept(docs, near_duplicates, "documents-to-group")
