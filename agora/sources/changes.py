"""Tables kept current by merging new rows: plain Parquet, a union and an aggregation.

A batch job merges the table so far with its new rows and writes the result to a
new folder.  A stream appends what each micro-batch changed, and the newest row of
a key counts.  A micro-batch that is written again after a failure brings the same
rows with the same number, so nothing changes; neither does what an interrupted
write left.  Merge a long-lived stream's changes into a new folder now and then.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Number of the micro-batch that brought a row.
BATCH = "_batch"


def merged_table(merge: Callable[[DataFrame], DataFrame], rows: DataFrame, target: str, current: DataFrame | None = None) -> DataFrame:
    """``merge`` of the table ``current``, if any, and new ``rows``, written to the new folder ``target`` and read back."""
    merged = merge(rows if current is None else current.unionByName(rows))
    merged.write.parquet(target)
    return rows.sparkSession.read.schema(merged.schema).parquet(target)


def append_changes(rows: DataFrame, batch_id: int, folder: str) -> None:
    """Add the rows that micro-batch ``batch_id`` changed to ``folder``."""
    rows.withColumn(BATCH, F.lit(batch_id).cast("long")).write.mode("append").parquet(folder)


def newest_rows(changes: DataFrame, keys: list[str]) -> DataFrame:
    """The row of each key that the latest micro-batch brought."""
    values = [c for c in changes.columns if c not in (*keys, BATCH)]
    return changes.groupBy(*keys).agg(F.max_by(F.struct(*values), BATCH).alias("_v")).select(*keys, *(F.col(f"_v.{c}").alias(c) for c in values))
