"""Sharding by fixed virtual slots.

Every record is hashed into one of a few thousand slots, for good.  Which shard
holds a slot is written in a small table, and only that table changes when the
load moves: rebalancing weighs the slots, leaves as many as it can where they
are and gives the others to the lightest shards.  Each edit is a new version of
the map, so readers of an older layout can still find their records.

All of it is DataFrame work; the only rows that meet in one place are the
slots, whose number is fixed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from agora.llm.corpus import read_corpus, written
from agora.workspace import run_folder

SLOTS = 4096


def slotted(docs: DataFrame, slots: int = SLOTS) -> DataFrame:
    """``(doc_id, size, text_crc32, virtual_slot)`` for each row of ``docs``.

    ``size`` is the UTF-8 length of the text plus 1; a null text counts as
    empty.  Id and checksum are hashed together, so rows without an id, or many
    sharing one, still spread.  Repeated rows share a slot.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    )
    return rows.withColumn("virtual_slot", F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(slots)).cast("int"))


def slot_loads(rows: DataFrame, slots: int = SLOTS) -> DataFrame:
    """``(virtual_slot, bytes, records)`` for every slot, empty ones included."""
    every = rows.sparkSession.range(slots).select(F.col("id").cast("int").alias("virtual_slot"))
    loads = rows.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("records"))
    return every.join(loads, "virtual_slot", "left").na.fill(0, ["bytes", "records"])


def first_map(spark: SparkSession, shards: int, slots: int = SLOTS) -> DataFrame:
    """``(virtual_slot, shard)``: slots dealt out in turn, before any load is known."""
    return spark.range(slots).select(F.col("id").cast("int").alias("virtual_slot"), F.pmod("id", F.lit(shards)).cast("int").alias("shard"))


def rebalanced(slot_map: DataFrame, loads: DataFrame, shards: int) -> DataFrame:
    """The map edited so that ``shards`` shards hold nearly equal bytes.

    Each shard keeps its largest slots up to the mean load.  The others, the
    small ones, go one by one, largest first, to the shard that is lightest by
    then.  Slots of shards that no longer exist move as well.
    """
    mean = loads.agg(F.sum("bytes") / shards).scalar()
    in_order = Window.partitionBy("shard").orderBy(F.desc("bytes"), "virtual_slot").rowsBetween(Window.unboundedPreceding, 0)
    held = slot_map.join(loads, "virtual_slot").withColumn("stays", (F.sum("bytes").over(in_order) <= mean) & (F.col("shard") < shards))
    slot = F.struct((-F.col("bytes")).alias("order"), F.col("virtual_slot"), F.col("bytes"))
    gathered = held.agg(
        F.sort_array(F.collect_list(F.when(~F.col("stays"), slot))).alias("moving"),
        F.array(*[F.coalesce(F.sum(F.when(F.col("stays") & (F.col("shard") == k), F.col("bytes"))), F.lit(0).cast("long")) for k in range(shards)]).alias("loads"),
    )
    none_yet = F.from_json(F.lit("[]"), "array<struct<virtual_slot:int,shard:int>>")

    def place(state, x):
        lightest = (F.array_position(state["loads"], F.array_min(state["loads"])) - 1).cast("int")
        return F.struct(
            F.transform(state["loads"], lambda load, k: F.when(k == lightest, load + x["bytes"]).otherwise(load)).alias("loads"),
            F.concat(state["placed"], F.array(F.struct(x["virtual_slot"].alias("virtual_slot"), lightest.alias("shard")))).alias("placed"),
        )

    placed = F.aggregate("moving", F.struct(F.col("loads").alias("loads"), none_yet.alias("placed")), place, lambda state: state["placed"])
    moved = gathered.select(F.explode_outer(placed).alias("slot")).where("slot is not null").select("slot.*")
    return held.where("stays").select("virtual_slot", "shard").unionByName(moved)


def store_map(slot_map: DataFrame, folder: str, version: int) -> DataFrame:
    """Write ``slot_map`` as ``version`` of the map kept in ``folder``; fails if that version exists."""
    path = f"{folder}/version={version}"
    slot_map.coalesce(1).write.parquet(path)
    return slot_map.sparkSession.read.schema(slot_map.schema).parquet(path)


def located(rows: DataFrame, slot_map: DataFrame, loads: DataFrame) -> DataFrame:
    """``rows`` with ``shard`` and ``slot``, the record's position in its shard, counted from 0 without gaps.

    A shard's records lie slot after slot, so a position is the records of the
    slots before it plus the rank within the slot.
    """
    before = Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(Window.unboundedPreceding, -1)
    starts = slot_map.join(loads, "virtual_slot").select("virtual_slot", "shard", F.coalesce(F.sum("records").over(before), F.lit(0)).alias("start"))
    rank = F.row_number().over(Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32"))
    return rows.withColumn("rank", rank).join(starts, "virtual_slot").withColumn("slot", F.col("start") + F.col("rank") - 1).drop("rank", "start")


def sharded_documents_job(spark: SparkSession, root: str, shards: int = 8) -> DataFrame:
    """Every document's place among ``shards`` shards of nearly equal bytes."""
    folder = run_folder(spark, "slot-map")
    rows = written(slotted(read_corpus(spark, root, "documents")), "slotted-documents")
    loads = written(slot_loads(rows), "slot-loads")
    dealt = store_map(first_map(spark, shards), folder, 1)
    balanced = store_map(rebalanced(dealt, loads, shards), folder, 2)
    return located(rows, balanced, loads).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
    )
