"""Exact medians of groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def exact_medians(rows: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """``keys`` and the ``median`` (double) of ``value``; an even count gives the mean of the middle two.

    Equal values are counted before the shuffle, and a group's counts are then
    summed in order of value, which can spill.  A group holding most of the rows
    so costs one task no more than its distinct values.  NULL values don't count;
    NULL keys form a group.
    """
    counts = rows.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_n"))
    group = Window.partitionBy(*keys)
    placed = counts.withColumns({"_up_to": F.sum("_n").over(group.orderBy(value)), "_all": F.sum("_n").over(group)})

    def at(position: Column) -> Column:
        return F.min(F.when(F.col("_up_to") >= position, F.col(value)))

    middle = at(F.floor((F.col("_all") + 1) / 2)) + at(F.floor(F.col("_all") / 2) + 1)
    return placed.groupBy(*keys).agg((middle / 2).cast("double").alias("median"))
