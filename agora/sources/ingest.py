"""Curated ingest of the eight extracts.

Per table: read with the declared schema, collapse exact repeats, check each
remaining row, and write two tables: the curated rows (date texts as
zone-less timestamps, ``''`` as NULL, money as ``decimal(12,2)``, everything
else unchanged) and the quarantined rows (raw values plus the failing column
and reason).  Every run writes into a new folder and gives the same tables for
the same extracts.  Checked rows are persisted once and feed both writes.
"""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from agora.functions.dates import is_bad_time_text, parse_time
from agora.functions.numbers import money
from agora.sources.tables import DATE_COLUMNS, MONEY_COLUMNS, SCHEMAS, read_table
from agora.workspace import run_folder

#: The extracts of the shop itself; located zip codes are reference data and used as they come.
INGESTED = tuple(name for name in SCHEMAS if name != "geolocation")


def rejection(name: str) -> Column:
    """``(column, reason)`` of the first failed check of a row of table ``name``, NULL if it passes."""
    key = SCHEMAS[name].fields[0].name
    checks = [(key, "missing key", F.col(key).isNull())]
    checks += [(c, "invalid date text", is_bad_time_text(F.col(c))) for c in DATE_COLUMNS.get(name, ())]
    if name == "order_reviews":
        checks.append(("review_score", "score out of range", ~F.col("review_score").between(1, 5)))
    reason = F.lit(None).cast("struct<reject_column:string,reject_reason:string>")
    for column, why, failed in reversed(checks):
        hit = F.struct(F.lit(column).alias("reject_column"), F.lit(why).alias("reject_reason"))
        reason = F.when(F.coalesce(failed, F.lit(False)), hit).otherwise(reason)
    return reason


def curated_columns(name: str) -> list[Column]:
    """Typed curated columns of table ``name``: timestamps for dates, exact money, others unchanged."""
    out = []
    for field in SCHEMAS[name].fields:
        c = F.col(field.name)
        if field.name in DATE_COLUMNS.get(name, ()):
            c = parse_time(c)
        elif field.name in MONEY_COLUMNS.get(name, ()):
            c = money(c)
        out.append(c.alias(field.name))
    return out


def ingest_table(spark: SparkSession, root: str, name: str, out: str) -> DataFrame:
    """Ingest table ``name`` into ``out/curated/<name>`` and ``out/quarantine/<name>``; return its summary row.

    Repeats are dropped twice: as they came, and again once typed, when texts
    such as ``''`` and NULL have become the same value.
    """
    raw = read_table(spark, root, name)
    checked = raw.distinct().withColumn("_reject", rejection(name)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        checked.where(F.col("_reject").isNull()).select(*curated_columns(name)).distinct().write.parquet(f"{out}/curated/{name}")
        held_back = checked.where(F.col("_reject").isNotNull())
        held_back.select(*raw.columns, "_reject.reject_column", "_reject.reject_reason").write.parquet(f"{out}/quarantine/{name}")
    finally:
        checked.unpersist()
    read = raw.agg(F.count(F.lit(1)).alias("rows_read"))
    written = spark.read.parquet(f"{out}/curated/{name}").agg(F.count(F.lit(1)).alias("rows_written"))
    held = spark.read.parquet(f"{out}/quarantine/{name}").agg(F.count(F.lit(1)).alias("rows_quarantined"))
    counts = [read.first()[0], written.first()[0], held.first()[0]]
    return spark.createDataFrame(
        [(name, counts[0], counts[0] - counts[1] - counts[2], counts[1], counts[2])],
        "table_name string, rows_read bigint, duplicates_dropped bigint, rows_written bigint, rows_quarantined bigint",
    )


def ingest_marketplace_tables(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Ingest the extracts under ``root`` into the new folder ``out``; one summary row per table.

    Nothing is replaced: a second run takes another folder.
    """
    rows = [ingest_table(spark, root, name, out) for name in INGESTED]
    summary = reduce(DataFrame.unionByName, rows).coalesce(1)
    summary.write.parquet(f"{out}/summary")
    return spark.read.parquet(f"{out}/summary")


def ingest_marketplace_tables_job(spark: SparkSession, root: str) -> DataFrame:
    return ingest_marketplace_tables(spark, root, run_folder(spark, "ingest"))
