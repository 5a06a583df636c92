"""Aligning the tokens of two tokenizers over the same text.

Both token sequences tile the bytes of a text.  Every token points to the token
that overlaps it and reaches farthest to the right; following these pointers
ends at a token whose end both tokenizers share.  Doubling the pointers, all
tokens at once, finds these ends in few steps: tokens with the same end form one
group, the smallest stretch that both tokenizers cut alike.

Overlapping tokens are linked.  How many documents link two ids tells which ids
of one vocabulary stand for which of the other, as needed to carry embeddings or
a teacher's probabilities from one model to another.

A null or empty text, or one that a tokenizer doesn't give back byte by byte, has
no tokens.  Repeated rows are documents of their own, also when links are counted.
"""

from __future__ import annotations

import json
import os
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agora.llm.corpus import numbered, read_corpus, written
from agora.llm.tokens import byte_of, plain_encoder

BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"
#: Characters aligned at once, unless a single text is longer.
AT_ONCE = 1_000_000


class Vocabulary:
    """A tokenizer with the bytes of its tokens."""

    def __init__(self, encode, tokens: list[bytes]):
        self._encode, self.tokens = encode, tokens
        self.lengths = np.array([len(t) for t in tokens], np.int64)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text; none where the tokens don't spell a space and the text."""
        spelled = lambda ids: b"".join(map(self.tokens.__getitem__, ids))
        return [np.array(ids if spelled(ids) == b" " + text.encode() else [], np.int64) for text, ids in zip(texts, self._encode(texts))]

    def labels(self, end: str) -> np.ndarray:
        """For id k, ``k,`` at 2k and ``k`` with ``end`` at 2k + 1, as fixed-width bytes."""
        return np.array([f"{k}{mark}" for k in range(len(self.tokens)) for mark in (",", end)], bytes)


@lru_cache(maxsize=2)
def byte_level(path: str) -> Vocabulary:
    """The byte-level tokenizer file at ``path``, once per process."""
    with open(path, encoding="utf-8") as file:
        ids = json.load(file)["model"]["vocab"]
    of, encode = byte_of(), plain_encoder(path)
    tokens = [b""] * (max(ids.values()) + 1)
    for token, k in ids.items():
        tokens[k] = bytes(of[c] for c in token) if all(c in of for c in token) else token.encode()
    return Vocabulary(lambda texts: [encode(" " + text) for text in texts], tokens)


@lru_cache(maxsize=2)
def pieces(path: str) -> Vocabulary:
    """The piece tokenizer file at ``path``, which puts the first space itself, once per process."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    piece = [model.id_to_piece(k) for k in range(model.get_piece_size())]
    tokens = [bytes([int(p[3:5], 16)]) if model.is_byte(k) else p.replace("▁", " ").encode() for k, p in enumerate(piece)]
    return Vocabulary(lambda texts: model.encode(texts, num_threads=1), tokens)


def group_ends(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each token of both tilings, the number in ``b`` of the last token of its group."""
    n = len(a_ends)
    of_a = n + np.searchsorted(b_ends, a_ends)  # the token of b that holds the last byte
    of_b = np.searchsorted(a_ends, b_ends)
    farthest = np.concatenate([of_a, np.where(a_ends[of_b] == b_ends, n + np.arange(len(b_ends)), of_b)])
    while not np.array_equal(beyond := farthest[farthest], farthest):
        farthest = beyond
    return farthest[:n] - n, farthest[n:] - n


def _starts(counts: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(counts)])


def aligned_texts(texts: list[str], a: Vocabulary, b: Vocabulary, a_labels: np.ndarray, b_labels: np.ndarray):
    """Per text ``(n_a, n_b, n_groups, groups_sha256, pairs, times)``, as columns.

    ``pairs`` has each linked pair of ids once, ``a`` in the upper and ``b`` in
    the lower 32 bits, and ``times`` how often it is linked.
    """
    ids = [(x, y) if len(x) and len(y) else (x[:0], y[:0]) for x, y in zip(a.encode(texts), b.encode(texts))]
    n_a, n_b = (np.array([len(x[k]) for x in ids], np.int64) for k in (0, 1))
    a_ids, b_ids = (np.concatenate([x[k] for x in ids]) for k in (0, 1))
    if not len(a_ids):
        none = [[]] * len(texts)
        return n_a, n_b, n_a, [""] * len(texts), none, none
    a_ends, b_ends = np.cumsum(a.lengths[a_ids]), np.cumsum(b.lengths[b_ids])
    a_group, b_group = group_ends(a_ends, b_ends)

    # Groups written out, each token's label at its place: a group's tokens of a, then those of b.
    last_a, last_b = np.diff(a_group, append=-1) != 0, np.diff(b_group, append=-1) != 0
    labels = np.empty(len(a_ids) + len(b_ids), max(a_labels.dtype, b_labels.dtype))
    labels[np.arange(len(a_ids)) + np.searchsorted(b_group, a_group)] = a_labels[2 * a_ids + last_a]
    labels[np.arange(len(b_ids)) + np.searchsorted(a_group, b_group, side="right")] = b_labels[2 * b_ids + last_b]
    bounds = _starts(n_a + n_b)
    as_text = lambda k: labels[bounds[k] : bounds[k + 1]].tobytes().replace(b"\0", b"")[:-1]
    digests = [sha256(as_text(k)).hexdigest() if n_a[k] else "" for k in range(len(texts))]
    n_groups = np.diff(_starts(last_b)[_starts(n_b)])

    # Every stretch between neighbouring ends lies in one token of each: a link.
    cuts = np.sort(np.concatenate([a_ends, b_ends]), kind="stable")  # merges the two
    cuts = cuts[np.diff(cuts, append=-1) != 0]
    at_a, at_b = np.searchsorted(a_ends, cuts), np.searchsorted(b_ends, cuts)
    text = np.repeat(np.arange(len(texts)), n_a)[at_a]
    width = len(b.tokens)
    links, times = np.unique((text * len(a.tokens) + a_ids[at_a]) * width + b_ids[at_b], return_counts=True)
    text, pair = np.divmod(links, len(a.tokens) * width)
    offsets = pa.array(_starts(np.bincount(text, minlength=len(texts))), pa.int32())
    as_lists = lambda values: pa.ListArray.from_arrays(offsets, values)
    return n_a, n_b, n_groups, digests, as_lists(pa.array(pair // width << 32 | pair % width)), as_lists(pa.array(times, pa.int32()))


def _in_turns(sizes: list[int]):
    """Slices of neighbouring texts with about ``AT_ONCE`` characters."""
    start = total = 0
    for k, size in enumerate(sizes):
        if k > start and total + size > AT_ONCE:
            yield slice(start, k)
            start = k
            total = 0
        total += size
    if sizes:
        yield slice(start, len(sizes))


_ALIGNED = pa.schema(
    [("row", pa.int64()), ("doc_id", pa.int64()), ("n_a", pa.int64()), ("n_b", pa.int64()), ("n_groups", pa.int64()), ("groups_sha256", pa.string())]
    + [("pairs", pa.list_(pa.int64())), ("times", pa.list_(pa.int32()))]
)


def aligned(docs: DataFrame, a_path: str, b_path: str) -> DataFrame:
    """``docs``, as ``(row, doc_id, text)``, with the columns of ``aligned_texts``."""

    def align(batches):
        a, b = byte_level(a_path), pieces(b_path)
        a_labels, b_labels = a.labels("|"), b.labels(";")
        for batch in batches:
            texts = [t or "" for t in batch["text"].to_pylist()]
            for some in _in_turns([len(t) for t in texts]):
                rows = batch.slice(some.start, some.stop - some.start)
                columns = [rows["row"], rows["doc_id"], *aligned_texts(texts[some], a, b, a_labels, b_labels)]
                yield pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c, t) for c, t in zip(columns, _ALIGNED.types)], schema=_ALIGNED)

    schema = "row long, doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string, pairs array<long>, times array<int>"
    return docs.select("row", F.col("doc_id").cast("long"), "text").mapInArrow(align, schema)


def link_counts(alignment: DataFrame) -> DataFrame:
    """``(pair, n, best)``: documents that link the pair, and whether no other pair of its first id has more."""
    counts = written(alignment.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count(F.lit(1)).alias("n")), "link-counts")
    first = F.shiftright("pair", 32)
    most = counts.groupBy(first.alias("a")).agg(F.max("n").alias("most"))
    return counts.withColumn("a", first).join(most, "a").select("pair", "n", (F.col("n") == F.col("most")).alias("best"))


def alignment_scores(alignment: DataFrame, counts: DataFrame) -> DataFrame:
    """``(row, n_best, count_sum)`` over the links of each row that has any.

    A linked pair is in one document at least, so pairs that are in no other are
    left out of the join: most pairs are rare, and what is left stays small.
    """
    known = written(counts.where("n > 1 or best"), "common-links")
    links = alignment.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("link")).select("row", F.col("link.pairs").alias("pair"), F.col("link.times").alias("times"))
    return (
        links.join(known, "pair", "left")
        .groupBy("row")
        .agg(F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.col("times") * F.coalesce("n", F.lit(1))).alias("count_sum"))
    )


def aligned_documents(docs: DataFrame, a_path: str, b_path: str) -> DataFrame:
    """Per document: tokens, groups, links, and how common its links are among all ``docs``."""
    alignment = written(aligned(numbered(docs), a_path, b_path), "aligned-tokens")
    scores = alignment_scores(alignment, link_counts(alignment))
    zero = lambda column: F.coalesce(column, F.lit(0)).cast("long").alias(column)
    return alignment.drop("pairs", "times").join(scores, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", (F.col("n_a") + F.col("n_b") - F.col("n_groups")).alias("n_links"), zero("n_best"), zero("count_sum"), "groups_sha256"
    )


def aligned_documents_job(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Every document aligned; ``tokenizers``, or else TOKENIZER_DIR, is the folder of both tokenizer files."""
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    return aligned_documents(read_corpus(spark, root, "documents"), os.path.join(folder, BYTE_TOKENIZER), os.path.join(folder, PIECE_TOKENIZER))
