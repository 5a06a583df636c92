"""Exact nearest vectors by inner product, on a bit-sliced index.

Vectors are quantised to integers, and blocks of them are stored as bit slices.
A query adds the slices, weighted by its own components, for all vectors of a
block at once, and takes the best from the top slice down.  Blocks and groups of
queries have a fixed size, so a task's memory doesn't depend on the tables.

Vectors that are null, or hold a null, a non-finite component or one of a million
or more, take no part; nor do those without id.  Shorter vectors count as filled
up with zeros.  Repeated ids are vectors of their own, but never match each other.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from agora.llm.bit_slices import sliced, top_rows, values_at, weighted_sum
from agora.llm.corpus import read_corpus, written

#: Steps per unit of a component.
STEPS = 256
LARGEST = 1_000_000
#: Vectors in a block, about, and queries answered together.
BLOCK, TOGETHER = 16_384, 256
#: One in so many vectors is a query of the registered job.
QUERY_EVERY = 50
MATCHES = 5


def quantised(vectors: DataFrame) -> DataFrame:
    """``(vec_id, components)``, the latter as integers."""
    usable = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < LARGEST, F.lit(False)))
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * STEPS))
    return vectors.where(F.col("vec_id").isNotNull() & usable).select(F.col("vec_id").cast("long"), steps.alias("components"))


def _matrix(lists: pa.ChunkedArray, width: int = 0) -> np.ndarray:
    """One row per list, filled up with zeros to the longest or to ``width``."""
    sizes = lists.combine_chunks().value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    out = np.zeros((len(sizes), max(width, sizes.max(initial=0))), np.int64)
    out[np.arange(out.shape[1]) < sizes[:, None]] = lists.combine_chunks().flatten().to_numpy()
    return out


_BLOCK = "block long, ids binary, attributes long, lowest long, slices binary"


def bit_sliced_index(vectors: DataFrame, block: int = BLOCK) -> DataFrame:
    """The index of ``quantised`` vectors, written: a row per block, its vectors in order of ``vec_id``."""

    def build(batches):
        rows = pa.Table.from_batches(batches) if (batches := list(batches)) else None
        if rows is None or not len(rows):
            return
        rows = rows.sort_by("vec_id")
        values = _matrix(rows["components"])
        lowest = int(values.min(initial=0))
        slices = sliced(values - lowest)
        columns = [[TaskContext.get().partitionId()], [rows["vec_id"].to_numpy().tobytes()], [values.shape[1]], [lowest], [slices.tobytes()]]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], [c.split()[0] for c in _BLOCK.split(", ")])

    return written(vectors.repartition(vectors.count() // block + 1).mapInArrow(build, _BLOCK), "bit-sliced-index")


def block_matches(ids: np.ndarray, slices: np.ndarray, lowest: int, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """``(ids, scores)`` of the ``k`` best vectors of a block for ``query``.

    Stored values are shifted to start at zero, and where the query is negative the
    flipped bits stand for the distance to the largest value.  Both change every
    sum by the same amount, which is taken off the scores in the end.
    """
    negative = query < 0
    flipped = slices ^ np.where(negative, ~np.uint64(0), np.uint64(0))[:, None, None]
    total = weighted_sum(flipped, np.abs(query))
    others = np.zeros(slices.shape[-1] * 64, bool)
    others[: len(ids)] = ids != query_id
    best = top_rows(total, np.packbits(others, bitorder="little").view("<u8"), k)
    largest = (1 << slices.shape[1]) - 1
    return ids[best], values_at(total, best) + largest * int(query[negative].sum()) + lowest * int(query.sum())


_MATCHES = pa.schema([("query", pa.int64()), ("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())])


def nearest(index: DataFrame, queries: DataFrame, k: int = MATCHES) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` highest scores of each of ``queries``, equal ones by ``vec_id``."""

    def search(block: pa.Table, some: pa.Table) -> pa.Table:
        found = []
        if len(block) and len(some):
            ids, slices = (np.frombuffer(block[c][0].as_py(), t) for c, t in (("ids", "<i8"), ("slices", "<u8")))
            attributes, lowest = block["attributes"][0].as_py(), block["lowest"][0].as_py()
            slices = slices.reshape(attributes, -1, -(-len(ids) // 64)) if attributes else np.zeros((0, 1, -(-len(ids) // 64)), "<u8")
            for query, query_id, vector in zip(some["query"].to_pylist(), some["vec_id"].to_pylist(), _matrix(some["components"], attributes)):
                matches, scores = block_matches(ids, slices, lowest, query_id, vector[:attributes], k)
                found.append((np.full(len(matches), query), np.full(len(matches), query_id), matches, scores))
        columns = [np.concatenate(c) for c in zip(*found)] if found else [[]] * 4
        return pa.Table.from_arrays([pa.array(c, pa.int64()) for c in columns], schema=_MATCHES)

    asked = written(queries.select(F.monotonically_increasing_id().alias("query"), "vec_id", "components"), "vector-queries")
    groups = asked.count() // TOGETHER + 1
    last = index.agg(F.coalesce(F.max("block"), F.lit(0)).alias("last")).first()["last"]
    dealt = asked.select("*", F.pmod(F.xxhash64("query"), F.lit(groups)).alias("group"), F.explode(F.sequence(F.lit(0).cast("long"), F.lit(last).cast("long"))).alias("block"))
    copies = index.withColumn("group", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(groups - 1).cast("long"))))
    matches = copies.groupBy("block", "group").cogroup(dealt.groupBy("block", "group")).applyInArrow(search, "query long, query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "vec_id"))
    return matches.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors_job(spark: SparkSession, root: str) -> DataFrame:
    """The best matches of every fiftieth vector id among all other vectors of ``root``."""
    vectors = written(quantised(read_corpus(spark, root, "embeddings")), "quantised-vectors")
    return nearest(bit_sliced_index(vectors), vectors.where(F.col("vec_id") % QUERY_EVERY == 0))
