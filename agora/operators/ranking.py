"""Rank rows within groups without sending a whole group to one task.

``rank() OVER (PARTITION BY g ORDER BY v DESC)`` sorts each group in a single
task, so a group holding a third of the rows becomes one huge task.  Here the
rows are range-partitioned on ``(g, v desc)`` instead, which splits a large
group over many partitions while keeping equal ``(g, v)`` pairs together.
Each partition ranks its rows within the group, and the group's row counts in
all earlier partitions (whose values are all strictly larger) are added as an
offset, computed from a table of one row per (partition, group).  The result
equals the window rank: ties share a rank and the next rank is skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def rank_within_group(df: DataFrame, group: str, value: str, name: str = "rank", partitions: int | None = None) -> DataFrame:
    """``df`` plus ``name``: 1 + rows of the same ``group`` with a strictly larger ``value``.

    NULL values rank after all others, as ``desc_nulls_last`` orders them.
    ``partitions`` sets the number of ranges (default: the session's shuffle
    partitions).
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = [F.asc_nulls_first(group), F.desc_nulls_last(value)]
    placed = df.repartitionByRange(n, *order).withColumn("_part", F.spark_partition_id()).checkpoint()
    counts = placed.groupBy("_part", group).agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", group, F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    local = Window.partitionBy("_part", group).orderBy(F.desc_nulls_last(value))
    left = placed.withColumn("_local", F.rank().over(local)).alias("l")
    right = offsets.withColumnRenamed(group, "_group").alias("r")
    same = (F.col("l._part") == F.col("r._part")) & F.col(f"l.{group}").eqNullSafe(F.col("r._group"))
    ranked = left.join(right, same, "inner").select("l.*", "r._offset")
    return ranked.withColumn(name, (F.col("_offset") + F.col("_local")).cast("int")).drop("_part", "_local", "_offset")
