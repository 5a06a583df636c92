"""Curated ingest laws, and the report run finishing after a stop without redoing work."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import AnalysisException

from agora.plans.report import REPORT_ANALYSES, SHARED_STEPS
from agora.sources.ingest import INGESTED, ingest_marketplace_tables
from agora.sources.tables import Tables


def test_ingest_laws_and_rerun(spark, data_dir, scratch_dir):
    root = f"{data_dir}/odd"
    out = os.path.join(scratch_dir, "ingest")
    first = {r.table_name: r for r in ingest_marketplace_tables(spark, root, out).collect()}
    for r in first.values():
        assert r.rows_read == r.rows_written + r.rows_quarantined + r.duplicates_dropped
    for name in INGESTED:
        curated = spark.read.parquet(f"{out}/curated/{name}")
        assert curated.count() == curated.distinct().count()
    quarantine = spark.read.parquet(f"{out}/quarantine/shop_orders")
    assert {"reject_column", "reject_reason"} <= set(quarantine.columns)
    typed = dict(spark.read.parquet(f"{out}/curated/shop_orders").dtypes)
    assert typed["order_purchase_timestamp"] == "timestamp_ntz"
    assert dict(spark.read.parquet(f"{out}/curated/order_payments").dtypes)["payment_value"] == "decimal(12,2)"
    second = {r.table_name: r for r in ingest_marketplace_tables(spark, root, out + "-again").collect()}
    assert second == first
    with pytest.raises(AnalysisException, match="already exists"):
        ingest_marketplace_tables(spark, root, out)
    kept = {r.table_name: r.rows_written for r in first.values()}
    assert {name: spark.read.parquet(f"{out}/curated/{name}").count() for name in INGESTED} == kept


def test_report_shares_steps_between_analyses(spark, data_dir):
    tables = Tables(spark, f"{data_dir}/odd")
    for step in SHARED_STEPS:
        kept = step(tables).persist()
        try:
            plans = {n: analysis(tables)._jdf.queryExecution().withCachedData().toString() for n, analysis in REPORT_ANALYSES.items()}
        finally:
            kept.unpersist()
        assert sum("InMemoryRelation" in plan for plan in plans.values()) > 1
