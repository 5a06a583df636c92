"""Packing documents into token windows by minimum bin slack.

Each document becomes its token ids and an end mark.  Whole windows are cut off
its front; what remains is shorter than a window.  Only the histogram of these
remaining lengths, at most one entry per length, decides how windows are
filled: minimum bin slack finds combinations that fill a window exactly.
Lengths that no combination fills are laid end to end and cut where a window
ends; the last, unfilled window is cut into powers of two, which need no
padding.  Documents then look up their place by their length and their rank
among documents of that length, so planning never sees the documents.
"""

from __future__ import annotations

import os
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from agora.llm.bin_slack import fillings
from agora.llm.corpus import numbered, read_corpus, written
from agora.llm.tokens import token_ids

WINDOW = 2048
END = 1
TOKENIZER = "byte_bpe_50k.json"
#: Rows ranked together by one task, about.
RANKED = 50_000


def tokenized(docs: DataFrame, tokenizer: str, window: int = WINDOW) -> DataFrame:
    """``(row, doc_id, tokens, crcs, ids)`` for each ``(row, doc_id, text)``.

    ``ids`` are little-endian 32-bit, with the end mark; ``crcs`` has the CRC-32
    of each whole window and then of the rest, if any.  A null text is empty.
    """

    def encode(batches):
        ids_of, end = token_ids(tokenizer), END.to_bytes(4, "little")
        for batch in batches:
            ids = [ids_of(t or "") + end for t in batch["text"].to_pylist()]
            crcs = [[crc32(x[a : a + 4 * window]) for a in range(0, len(x), 4 * window)] for x in ids]
            yield pa.RecordBatch.from_arrays(
                [batch["row"], batch["doc_id"], pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(crcs, pa.list_(pa.int64())), pa.array(ids, pa.binary())],
                ["row", "doc_id", "tokens", "crcs", "ids"],
            )

    return docs.mapInArrow(encode, "row long, doc_id long, tokens long, crcs array<long>, ids binary")


class Plan:
    """Where the k-th remainder of each length goes."""

    def __init__(self, stock: dict[int, int], window: int):
        full, aside = fillings(stock, window)
        spans, taken, self.sequences = [], dict.fromkeys(stock, 0), 0
        for times, used in full:
            offset = 0
            for length, n in sorted(used.items(), reverse=True):
                spans.append((length, taken[length], n, self.sequences, offset))
                taken[length] += times * n
                offset += n * length
            self.sequences += times
        self.line = sum(x * n for x, n in aside.items())
        at = 0
        for length, n in sorted(aside.items(), reverse=True):
            spans.append((length, taken[length], 0, at, 0))  # 0 a window: laid in line from token ``at`` on
            at += n * length
        spans.sort()
        self.spans = np.array(spans, np.int64).reshape(-1, 5)
        self.keys = self.spans[:, 0] << 44 | self.spans[:, 1]
        # The line's windows, the last one in powers of two.
        rest = self.line % window
        sizes = [1 << b for b in reversed(range(rest.bit_length())) if rest >> b & 1]
        self.tail_starts = self.line - rest + np.cumsum([0, *sizes])[:-1].astype(np.int64)
        self.window, self.first_in_line = window, self.sequences
        self.sequences += self.line // window + len(sizes)

    def pieces(self, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, ...]:
        """``(which, start, length, sequence, offset)`` of the pieces of the given remainders."""
        span = self.spans[np.searchsorted(self.keys, length << 44 | rank, side="right") - 1]
        nth, n = rank - span[:, 1], span[:, 2]
        placed = np.flatnonzero(n > 0)
        each = np.maximum(n, 1)
        out = [(placed, np.zeros(len(placed), np.int64), length[placed], (span[:, 3] + nth // each)[placed], (span[:, 4] + nth % each * length)[placed])]
        todo = np.flatnonzero(n == 0)
        at = (span[:, 3] + nth * length)[todo]
        end, begun = at + length[todo], at
        while len(todo):
            whole = self.line // self.window * self.window
            k = np.searchsorted(self.tail_starts, at, side="right") - 1
            in_tail = at >= whole
            bounds = np.r_[self.tail_starts, self.line]
            start = np.where(in_tail, bounds[np.maximum(k, 0)], at // self.window * self.window)
            stop = np.where(in_tail, bounds[np.minimum(np.maximum(k, 0) + 1, len(bounds) - 1)], start + self.window)
            upto = np.minimum(stop, end)
            sequence = self.first_in_line + np.where(in_tail, self.line // self.window + k, at // self.window)
            out.append((todo, at - begun, upto - at, sequence, at - start))
            more = upto < end
            todo, at, end, begun = todo[more], upto[more], end[more], begun[more]
        return tuple(np.concatenate(x).astype(np.int64) for x in zip(*out))


def _placed(plan: Plan):
    def place(batches):
        for batch in batches:
            length, rank = (batch[c].to_numpy(zero_copy_only=False) for c in ("rest", "rank"))
            which, start, size, sequence, offset = plan.pieces(length, rank)
            rows = batch.take(pa.array(which))
            yield pa.RecordBatch.from_arrays(
                [rows["row"], rows["doc_id"], rows["tokens"], pa.array(rows["front"].to_numpy() + start), pa.array(size), pa.array(np.where(size == length[which], rows["crc"].to_numpy(), -1)), pa.array(sequence), pa.array(offset)],
                ["row", "doc_id", "doc_tokens", "start", "length", "crc", "sequence_id", "offset"],
            )

    return place


def packed(tokens: DataFrame, window: int = WINDOW) -> DataFrame:
    """``(doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset)`` per piece of the written table ``tokens``."""
    parts = max(1, tokens.count() // RANKED)
    rest, fronts = F.col("tokens") % window, F.floor(F.col("tokens") / window)
    rows = tokens.select("row", "doc_id", "tokens", "crcs", rest.alias("rest"), fronts.cast("long").alias("fronts"), F.pmod(F.xxhash64("row"), F.lit(parts)).alias("part"))

    # Ranks: those before in the same part, and all those of earlier parts.
    tails = rows.where("rest > 0")
    counts = written(tails.groupBy("rest", "part").agg(F.count(F.lit(1)).alias("n")), "remainder-counts")
    plan = Plan({r["rest"]: r["n"] for r in counts.groupBy("rest").agg(F.sum("n").alias("n")).collect()}, window)
    earlier = Window.partitionBy("rest").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = counts.select("rest", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0).cast("long")).alias("base"))
    ranked = tails.select(
        "row", "doc_id", "tokens", (F.col("fronts") * window).alias("front"), "rest", "part", F.element_at("crcs", -1).alias("crc"),
        F.row_number().over(Window.partitionBy("rest", "part").orderBy("row")).alias("nth"),
    ).join(bases, ["rest", "part"])
    placed = written(
        ranked.select("row", "doc_id", "tokens", "front", "rest", "crc", (F.col("base") + F.col("nth") - 1).alias("rank")).mapInArrow(
            _placed(plan), "row long, doc_id long, doc_tokens long, start long, length long, crc long, sequence_id long, offset long"
        ),
        "placed-remainders",
    )
    columns = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    whole = placed.where("crc >= 0").withColumnRenamed("crc", "ids_crc32").select(columns)
    # Written, so that Spark sees how few they are before it decides how to join them with all ids.
    cut = (
        written(placed.where("crc < 0"), "cut-remainders")
        .join(tokens.select("row", "ids"), "row")
        .withColumn("ids_crc32", F.crc32(F.substring("ids", (F.col("start") * 4 + 1).cast("int"), (F.col("length") * 4).cast("int"))))
        .select(columns)
    )

    long = rows.where("fronts > 0")
    sums = long.groupBy("part").agg(F.sum("fronts").alias("n"))
    part_bases = sums.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n") + plan.sequences).alias("base"))
    before = F.sum("fronts").over(Window.partitionBy("part").orderBy("row")) - F.col("fronts")
    fronts_of = (
        long.withColumn("before", before)
        .join(part_bases, "part")
        .select("doc_id", F.col("tokens").alias("doc_tokens"), (F.col("base") + F.col("before")).alias("first"), F.posexplode(F.slice("crcs", F.lit(1), F.col("fronts").cast("int"))).alias("k", "ids_crc32"))
        .select(
            "doc_id", (F.col("k") * window).cast("long").alias("start"), F.lit(window).cast("long").alias("length"), "ids_crc32", "doc_tokens",
            (F.col("first") + F.col("k")).alias("sequence_id"), F.lit(0).cast("long").alias("offset"),
        )
    )
    return whole.unionByName(cut).unionByName(fronts_of)


def packed_documents(docs: DataFrame, tokenizer: str) -> DataFrame:
    """The pieces of all ``docs``, tokenized with the file ``tokenizer``."""
    return packed(written(tokenized(numbered(docs), tokenizer), "document-tokens"))


def packed_documents_job(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Every document packed; ``tokenizers``, or else TOKENIZER_DIR, is the folder of the tokenizer file."""
    return packed_documents(read_corpus(spark, root, "documents"), os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], TOKENIZER))
