"""From raw documents to packed training sequences, stage by stage.

Each stage takes ``(spark, docs, root)``: what the stage before kept, and the
folder of the corpus tables.  Every result is written before the next stage
reads it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from agora.llm import exact_dedup, mixing, packing, quality, simhash
from agora.llm.corpus import read_corpus, written


def keep_good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    return quality.good_documents(docs, read_corpus(spark, root, "labels"))


def drop_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one of equal texts."""
    return exact_dedup.distinct_documents(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one of each group of near-duplicates."""
    return simhash.representative_documents(docs)


def mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Thin out toxic text to its target share."""
    return mixing.detoxified_mixture(docs, read_corpus(spark, root, "labels"))


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Lay the documents' tokens into windows; returns the pieces."""
    return packing.packed_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER))


STAGES = [
    ("quality rules", keep_good),
    ("exact dedup", drop_copies),
    ("near-duplicates", drop_near_copies),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents of ``root``."""
    docs = read_corpus(spark, root, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
