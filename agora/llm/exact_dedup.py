"""Exact duplicates by counting quotient filters.

Texts are equal when identical after lower-casing A-Z only.  Each text gets a
SHA-256 digest whose first 64 bits are its fingerprint.  Every partition packs
its fingerprints into counting quotient filters, one per range of fingerprints;
the filters of a range are merged and yield the fingerprints counted more than
once.  Only texts with such a fingerprint are compared byte by byte.  Within a
batch equal texts are folded before they are shuffled, so a text copied over a
third of all rows travels about once per batch.
"""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agora.llm.corpus import numbered, read_corpus, rows_kept, written
from agora.llm.quotient_filter import counted, merged, packed

#: Fingerprints that one merged filter holds at most, about.
FILTER_SIZE = 1_000_000


def _normal(column: pa.Array) -> pa.Array:
    return pc.ascii_lower(pc.fill_null(column, ""))


def _digests(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    digests = [sha256(t).digest() for t in texts.cast(pa.large_binary()).to_pylist()]
    first = np.frombuffer(b"".join(digests), ">u8").reshape(-1, 4)[:, 0].astype(np.uint64)
    return first, pa.array([d.hex() for d in digests], pa.string())


def _signed(batches):
    for batch in batches:
        fingerprint, digest = _digests(_normal(batch["text"]))
        yield pa.RecordBatch.from_arrays(
            [batch["row"], batch["doc_id"], pa.array(fingerprint.view(np.int64)), digest], ["row", "doc_id", "fingerprint", "text_sha256"]
        )


def _filters(shared_bits: int):
    """One filter per partition and range of fingerprints, ranges being told by the first ``shared_bits`` bits."""

    def build(batches):
        parts = [counted(b["fingerprint"].to_numpy(zero_copy_only=False).view(np.uint64)) for b in batches]
        if not parts:
            return
        values, counts = counted(np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts]))
        if not len(values):
            return
        ranges = (values >> np.uint64(64 - shared_bits)).astype(np.int64)
        starts = np.flatnonzero(np.r_[True, ranges[1:] != ranges[:-1]])
        for a, b in zip(starts, [*starts[1:], len(values)]):
            yield pa.RecordBatch.from_pydict({"range": pa.array([ranges[a]], pa.int64()), "filter": pa.array([packed(values[a:b], counts[a:b], shared_bits)], pa.binary())})

    return build


def _repeated(table: pa.Table) -> pa.Table:
    values, counts = merged(table["filter"].to_pylist())
    return pa.table({"fingerprint": values[counts > 1].view(np.int64)})


def _folded(batches):
    """Distinct normalised texts of each batch with their largest id and their count."""
    for batch in batches:
        texts = _normal(batch["text"])
        fingerprint, digest = _digests(texts)
        table = pa.table({"digest": digest, "doc_id": batch["doc_id"], "at": pa.array(np.arange(len(texts)))})
        found = table.group_by("digest").aggregate([("doc_id", "max"), ("at", "min"), ("at", "count")])
        at = found["at_min"].combine_chunks()
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(fingerprint.view(np.int64)).take(at),
                found["digest"].combine_chunks(),
                texts.take(at),
                found["doc_id_max"].combine_chunks(),
                found["at_count"].combine_chunks().cast(pa.int64()),
            ],
            ["fingerprint", "text_sha256", "normal", "doc_id", "copies"],
        )


def repeated_fingerprints(signed: DataFrame) -> DataFrame:
    """``(fingerprint)`` of those that ``signed`` holds more than once."""
    # At least two ranges: a shift by all 64 bits isn't defined.
    shared_bits = max(1, (signed.count() // FILTER_SIZE).bit_length())
    filters = signed.select("fingerprint").mapInArrow(_filters(shared_bits), "range long, filter binary")
    return filters.groupBy("range").applyInArrow(_repeated, "fingerprint long")


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """``(row, doc_id, keep_id, group_size, kept, text_sha256)`` for each ``(row, doc_id, text)``.

    Of equal texts the row with the largest ``doc_id`` stays; of several such
    rows the one with the smallest ``row``.  A null text counts as empty, and a
    null id is smaller than any other.
    """
    signed = written(docs.mapInArrow(_signed, "row long, doc_id long, fingerprint long, text_sha256 string"), "signed-texts")
    suspects = written(repeated_fingerprints(signed), "repeated-fingerprints")
    texts = docs.select("doc_id", "text").mapInArrow(_folded, "fingerprint long, text_sha256 string, normal string, doc_id long, copies long")
    equal = (
        texts.join(suspects, "fingerprint", "left_semi")
        .groupBy("fingerprint", "text_sha256", "normal")
        .agg(F.max("doc_id").alias("keep_id"), F.sum("copies").alias("group_size"))
        .where("group_size > 1")
        .select("text_sha256", "keep_id", "group_size")
    )
    groups = written(equal, "equal-texts")
    # Joined on the id too, so that the rows of a large group spread over the tasks.
    own = signed.select(F.col("text_sha256").alias("digest"), "doc_id", "row")
    stays = (
        groups.join(own, (F.col("text_sha256") == F.col("digest")) & F.col("keep_id").eqNullSafe(F.col("doc_id")))
        .groupBy("text_sha256", "keep_id", "group_size")
        .agg(F.min("row").alias("keep_row"))
    )
    # Written, so that the last join reads plain shuffles, whose skewed parts Spark can split.
    known = written(stays, "copies-that-stay")
    alone = F.col("group_size").isNull()
    return signed.join(known, "text_sha256", "left").select(
        "row",
        "doc_id",
        F.when(alone, F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
        (alone | (F.col("row") == F.col("keep_row"))).alias("kept"),
        "text_sha256",
    )


def exact_duplicates_job(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the copy that stays for it."""
    return exact_duplicates(numbered(read_corpus(spark, root, "documents"))).drop("row")


def distinct_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay, with the columns of ``docs``."""
    return rows_kept(docs, exact_duplicates, "documents-to-dedupe")
