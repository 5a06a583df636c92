"""The trie of conversation prefixes, to share work between conversations that start alike.

A node is a distinct sequence of first turns.  The conversations that start with
it are its members, and the one with the smallest id is its owner.  A
conversation that owns a node owns all nodes after it on its way, so each node is
counted by exactly one conversation, and conversations can be dealt to shards in
any way: each shard adds up its own nodes over their ancestors, and the sums of
all shards add up to those of the whole trie.  No shard needs a whole subtree,
however many conversations begin alike.

In a shard, a minimal perfect hash gives each distinct prefix a slot.  Counts
are scattered into flat arrays and added to the parents' slots, deepest first.

Turns come in order of ``turn``, null first, equal ones in order of role and text;
a null role or text is empty.  Repeated rows are turns of their own.  Rows without
``conv_id`` belong to no conversation and take no part.
"""

from __future__ import annotations

from hashlib import blake2b, sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agora.llm.corpus import read_corpus, written
from agora.llm.slot_table import SlotTable

#: Prefixes that a shard holds, about; more if a conversation is longer.
SHARD = 10_000
#: Ids joined into one text at most, when a node's conversations are listed.
IDS = 4096

_NO_TURN = bytes(16)
_NODE = ["hi", "lo"]
_PARENT = ["parent_hi", "parent_lo"]
_PREFIXES = "conv_id long, depth long, hi long, lo long, parent_hi long, parent_lo long, chars long, ends boolean"


def _as_longs(digests: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(digests), "<i8").reshape(-1, 2)


def _prefix_batch(rows: list[tuple]) -> pa.RecordBatch:
    conv_id, depth, digest, parent, chars, ends = zip(*rows)
    (hi, lo), (parent_hi, parent_lo) = _as_longs(digest).T, _as_longs([p or _NO_TURN for p in parent]).T
    root = np.array([p is None for p in parent])
    columns = [pa.array(conv_id, pa.int64()), pa.array(depth, pa.int64()), pa.array(hi), pa.array(lo), pa.array(parent_hi, mask=root), pa.array(parent_lo, mask=root)]
    return pa.RecordBatch.from_arrays([*columns, pa.array(chars, pa.int64()), pa.array(ends)], [c.split()[0] for c in _PREFIXES.split(", ")])


def prefixes(turns: DataFrame) -> DataFrame:
    """One row per conversation and number of first turns, from none to all.

    ``hi`` and ``lo`` are the digest of the prefix, ``chars`` the length of its last
    text; ``ends`` marks whole conversations.  Turns stream through in sorted
    order, so a conversation of any length takes the memory of one batch.
    """

    def digest(batches):
        held = None  # the latest prefix, until it is known whether its conversation goes on
        for batch in batches:
            out = []
            for conv_id, role, text in zip(*(batch[c].to_pylist() for c in ("conv_id", "role", "text"))):
                if held is None or held[0] != conv_id:
                    if held is not None:
                        out.append((*held, True))
                    held = conv_id, 0, _NO_TURN, None, 0
                out.append((*held, False))
                parent, role = held[2], role.encode()
                turn = blake2b(parent + len(role).to_bytes(8, "little") + role, digest_size=16)
                turn.update(text.encode())
                held = conv_id, held[1] + 1, turn.digest(), parent, len(text)
            if out:
                yield _prefix_batch(out)
        if held is not None:
            yield _prefix_batch([(*held, True)])

    empty = lambda column: F.coalesce(F.col(column), F.lit("")).alias(column)
    rows = turns.where("conv_id is not null").select(F.col("conv_id").cast("long"), "turn", empty("role"), empty("text"))
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text").mapInArrow(digest, _PREFIXES)


def _without_turns(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """The one prefix of each of ``conversations`` that has no row in ``turns``."""
    silent = conversations.select(F.col("conv_id").cast("long")).where("conv_id is not null").distinct().join(turns.select("conv_id"), "conv_id", "left_anti")
    none, zero = F.lit(None).cast("long"), F.lit(0).cast("long")
    return silent.select("conv_id", zero.alias("depth"), zero.alias("hi"), zero.alias("lo"), none.alias("parent_hi"), none.alias("parent_lo"), zero.alias("chars"), F.lit(True).alias("ends"))


_SUMS = ["n_children", "n_leaves", "saved_tokens"]


def subtree_sums(shard: pa.Table) -> pa.Table:
    """``(hi, lo, n_children, n_leaves, saved_tokens)`` of the shard's prefixes, from the nodes its conversations own."""
    column = lambda name: shard[name].to_numpy()
    digests = np.column_stack([column("hi"), column("lo")]).view(np.uint64)
    order = np.lexsort(digests.T)
    new = np.ones(len(order), bool)
    new[1:] = (np.diff(digests[order], axis=0) != 0).any(axis=1)
    table = SlotTable(digests[order[new]])
    slots = table.slots(digests)

    depth, parent = np.zeros(len(table), np.int64), np.zeros(len(table), np.int64)
    depth[slots] = column("depth")
    below = column("depth") > 0
    above = np.column_stack([column("parent_hi"), column("parent_lo")]).view(np.uint64)
    parent[slots[below]] = table.slots(above[below])

    children, sums = np.zeros(len(table), np.int64), np.zeros((len(table), 2), np.int64)
    owned = column("owned") > 0
    np.add.at(children, parent[slots[owned & below]], 1)
    sums[slots[owned], 0], sums[slots[owned], 1] = column("leaf")[owned], column("saved")[owned]
    deepest_first = np.argsort(-depth, kind="stable")
    for level in np.split(deepest_first, np.flatnonzero(np.diff(depth[deepest_first])) + 1)[:-1]:
        np.add.at(sums, parent[level], sums[level])
    keys = table.keys.view(np.int64)
    return pa.table({name: pa.array(np.ascontiguousarray(v)) for name, v in zip([*_NODE, *_SUMS], [*keys.T, children, *sums.T])})


def _ends(paths: DataFrame) -> DataFrame:
    """``(hi, lo, ends_sha256)``: a digest of the ids of the conversations that end at a node.

    Ids are sorted and joined in blocks of neighbouring ids.  The blocks of a
    node then stream through one task, since this digest can't be put together
    from parts.
    """

    def digest(batches):
        node = total = None
        as_batch = lambda done: pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], [*_NODE, "ends_sha256"])
        for batch in batches:
            done = []
            for *key, ids in zip(*(batch[c].to_pylist() for c in (*_NODE, "ids"))):
                if key == node:
                    total.update(b",")
                else:
                    if node is not None:
                        done.append((*node, total.hexdigest()))
                    node, total = key, sha256()
                total.update(ids.encode())
            if done:
                yield as_batch(done)
        if node is not None:
            yield as_batch([(*node, total.hexdigest())])

    in_order = F.transform(F.array_sort(F.collect_list("conv_id")), lambda c: c.cast("string"))
    blocks = paths.where("ends").groupBy(*_NODE, F.floor(F.col("conv_id") / F.lit(IDS)).alias("block")).agg(F.concat_ws(",", in_order).alias("ids"))
    return blocks.repartition(*_NODE).sortWithinPartitions(*_NODE, "block").mapInArrow(digest, "hi long, lo long, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per node of the trie of ``turns``.

    ``conversations`` may name conversations that count even if they have no turn;
    they end at the root.  Without any conversation there is no node.
    ``conv_id`` is the smallest member, ``saved_tokens`` the characters of the
    subtree's texts that need no second pass if members share them, and
    ``ends_sha256`` a digest of the ids of the conversations that end here.
    """
    found = prefixes(turns)
    paths = written(found if conversations is None else found.unionByName(_without_turns(turns, conversations)), "prefixes")
    nodes = written(
        paths.groupBy(*_NODE).agg(
            F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"), F.count(F.lit(1)).alias("n_convs"), F.min("chars").alias("chars"),
            F.min("ends").alias("leaf"), *(F.min(p).alias(p) for p in _PARENT),
        ),
        "prefix-nodes",
    )
    own = nodes.select("conv_id", "depth", F.col("leaf").cast("long").alias("leaf"), ((F.col("n_convs") - 1) * F.col("chars")).alias("saved"), F.lit(1).cast("long").alias("owned"))
    shards = paths.count() // SHARD + 1
    sums = (
        paths.select("conv_id", "depth", *_NODE, *(F.coalesce(p, F.lit(0)).alias(p) for p in _PARENT))
        .join(own, ["conv_id", "depth"], "left")
        .fillna(0, ["leaf", "saved", "owned"])
        .groupBy(F.pmod(F.xxhash64("conv_id"), F.lit(shards)).alias("shard"))
        .applyInArrow(subtree_sums, "hi long, lo long, n_children long, n_leaves long, saved_tokens long")
        .groupBy(*_NODE)
        .agg(*(F.sum(s).alias(s) for s in _SUMS))
    )
    owners = nodes.select(*(F.col(n).alias(p) for n, p in zip(_NODE, _PARENT)), F.col("conv_id").alias("parent_conv_id"))
    return (
        nodes.join(sums, _NODE)
        .join(_ends(paths), _NODE, "left")
        .join(owners, _PARENT, "left")
        .select("conv_id", "depth", "parent_conv_id", "n_convs", *_SUMS, F.coalesce("ends_sha256", F.lit(sha256().hexdigest())).alias("ends_sha256"))
    )


def prefix_trie_job(spark: SparkSession, root: str) -> DataFrame:
    """The trie of all conversations of ``root``."""
    return prefix_trie(read_corpus(spark, root, "conversations"))
