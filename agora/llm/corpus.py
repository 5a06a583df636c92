"""Reading corpus tables and keeping intermediate results of corpus jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agora.workspace import run_folder


def read_corpus(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Table ``<root>/<table>.parquet``, read lazily."""
    return spark.read.parquet(f"{root.rstrip('/')}/{table}.parquet")


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new folder of the shared checkpoint folder and read back.

    Cuts the lineage: later stages, and tasks repeated after an executor was
    lost, read the files instead of computing ``df`` again.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(docs: DataFrame) -> DataFrame:
    """``(row, doc_id, text)`` of ``docs``, ``row`` telling repeated rows apart within this DataFrame."""
    return docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")


def rows_kept(docs: DataFrame, decide, name: str) -> DataFrame:
    """The rows of ``docs`` that ``decide`` keeps, with the columns of ``docs``.

    ``decide`` takes ``(row, doc_id, text)`` and returns ``(row, kept)``.  The
    documents are written once with their row numbers, so that the decisions
    meet exactly the rows they were made for, whatever ids or columns repeat.
    """
    copy = written(docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")), name)
    decided = decide(copy.select("row", F.col("doc.doc_id").alias("doc_id"), F.col("doc.text").alias("text")))
    # Written, so that Spark knows their size and moves the texts only if it has to.
    dropped = written(decided.where(~F.col("kept")).select("row"), name + "-dropped")
    return copy.join(dropped, "row", "left_anti").select("doc.*")
