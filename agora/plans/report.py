"""One command running the fifteen marketplace analyses over one snapshot of the extracts.

The first start records a manifest of the input files (path, size and
modification time); every analysis, and every restart, reads exactly those
files, so all results describe the same snapshot and a changed file stops the
run.  Each analysis is written to its own folder; one whose folder is
complete (``_SUCCESS``) is not redone after a stop.  Steps that several
analyses have in common, such as payments per order, are computed once a run.
The summary counts the rows of the written results.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agora.operators.shares import category_lines_per_order, order_rows, payments_per_order, reviews_per_order
from agora.plans import customers, delivery, sales, sellers
from agora.plans.common import is_delivered
from agora.sources.tables import SCHEMAS, Tables, table_path
from agora.workspace import _fs_and_path, list_names, path_exists, read_text, run_folder, write_text

REPORT_TABLES = ("shop_orders", "shop_customers", "order_items", "order_payments", "order_reviews", "products", "sellers")

# The analyses of the report, in their listed order, each with default parameters.
REPORT_ANALYSES: dict[str, Callable[[Tables], DataFrame]] = {
    "order_status_mix": lambda t: sales.order_status_mix(t.shop_orders),
    "late_delivery_summary": lambda t: delivery.late_delivery_summary(t.shop_orders),
    "revenue_by_customer_state": lambda t: sales.revenue_by_customer_state(t.shop_orders, t.shop_customers, t.order_payments),
    "monthly_order_volume": lambda t: sales.monthly_order_volume(t.shop_orders),
    "top_categories_by_revenue": lambda t: sales.top_categories_by_revenue(t.order_items, t.products, t.order_payments, t.shop_orders),
    "category_review_scores": lambda t: customers.category_review_scores(t.order_reviews, t.shop_orders, t.order_items, t.products),
    "top_sellers_with_scores": lambda t: sellers.top_sellers_with_scores(t.order_items, t.order_payments, t.shop_orders, t.order_reviews),
    "payment_method_mix": lambda t: sales.payment_method_mix(t.order_payments),
    "delivery_time_by_state": lambda t: delivery.delivery_time_by_state(t.shop_orders, t.shop_customers),
    "score_by_delivery_band": lambda t: delivery.score_by_delivery_band(t.shop_orders, t.order_reviews),
    "basket_size_profile": lambda t: customers.basket_size_profile(t.order_items, t.order_payments),
    "purchase_frequency": lambda t: customers.purchase_frequency(t.shop_orders, t.shop_customers),
    "late_rate_by_state": lambda t: delivery.late_rate_by_state(t.shop_orders, t.shop_customers),
    "weekday_sales": lambda t: sales.weekday_sales(t.shop_orders, t.order_payments),
    "revenue_by_seller_state": lambda t: sellers.revenue_by_seller_state(t.order_items, t.sellers, t.order_payments, t.shop_orders),
}

# Steps that several analyses of the report have in common; later steps may build on earlier ones.
SHARED_STEPS: tuple[Callable[[Tables], DataFrame], ...] = (
    lambda t: payments_per_order(t.order_payments),
    lambda t: reviews_per_order(t.order_reviews),
    lambda t: order_rows(t.shop_orders.where(is_delivered())),
    lambda t: category_lines_per_order(t.order_items, t.products),
    lambda t: sellers.delivered_orders_by_seller(t.order_items, t.order_payments, t.shop_orders),
    lambda t: delivery.deliveries(t.shop_orders),
    lambda t: delivery.deliveries_with_buyers(t.shop_orders, t.shop_customers),
)


def _list_files(spark: SparkSession, path: str) -> list[dict]:
    """The data files of a table, in sub-folders too, but none that Spark takes for hidden."""
    fs, hpath = _fs_and_path(spark, path)
    top = fs.getFileStatus(hpath).getPath().toString()
    found, listing = [], fs.listFiles(hpath, True)
    while listing.hasNext():
        status = listing.next()
        inner = status.getPath().toString()[len(top) :].strip("/").split("/")
        if not any(name.startswith(("_", ".")) for name in inner):
            found.append(status)
    return [{"path": s.getPath().toString(), "size": s.getLen(), "mtime": s.getModificationTime()} for s in found]


def snapshot_manifest(spark: SparkSession, root: str, out: str) -> dict[str, list[str]]:
    """The run's pinned input files, recorded on first start and checked on every restart."""
    manifest_path = f"{out}/_manifest.json"
    text = read_text(spark, manifest_path)
    if text is None:
        manifest = {name: _list_files(spark, table_path(root, name)) for name in REPORT_TABLES}
        write_text(spark, manifest_path, json.dumps(manifest, sort_keys=True))
    else:
        manifest = json.loads(text)
        for name, files in manifest.items():
            now = {entry["path"]: entry for entry in _list_files(spark, table_path(root, name))}
            for entry in files:
                if now.get(entry["path"]) != entry:
                    raise RuntimeError(f"input file changed since the run started: {entry['path']}")
    return {name: [f["path"] for f in files] for name, files in manifest.items()}


def finished_folder(spark: SparkSession, out: str, name: str) -> str | None:
    """Where the result of analysis ``name`` lies; None if no attempt has finished.

    Each attempt writes a folder of its own, so one that was cut off is left alone.
    """
    attempts = (f"{out}/{name}/{attempt}" for attempt in sorted(list_names(spark, f"{out}/{name}")))
    return next((folder for folder in attempts if path_exists(spark, f"{folder}/_SUCCESS")), None)


def marketplace_report_run(spark: SparkSession, root: str, out: str, only: list[str] | None = None) -> DataFrame:
    """Run (or finish) the report into ``out``; returns ``(analysis, row_count)`` per analysis.

    ``only`` limits this call to some analyses (as a run stopped part-way
    would have done); a later call without it finishes the rest.
    """
    files = snapshot_manifest(spark, root, out)
    files.update({name: [table_path(root, name)] for name in SCHEMAS if name not in files})
    tables = Tables(spark, root, files)
    # Spark puts a persisted step in place of the same step of an analysis.  Kept on disk, it takes no memory from the joins.
    shared = [step(tables).persist(StorageLevel.DISK_ONLY) for step in SHARED_STEPS]
    try:
        for name, analysis in REPORT_ANALYSES.items():
            if only is not None and name not in only:
                continue
            if finished_folder(spark, out, name) is None:
                analysis(tables).write.parquet(f"{out}/{name}/{uuid.uuid4().hex[:12]}")
    finally:
        for step in reversed(shared):
            step.unpersist()
    counts = [
        spark.read.parquet(finished_folder(spark, out, name)).agg(F.lit(name).alias("analysis"), F.count(F.lit(1)).alias("row_count"))
        for name in REPORT_ANALYSES
        if only is None or name in only
    ]
    return reduce(DataFrame.unionByName, counts)


def marketplace_report_run_job(spark: SparkSession, root: str) -> DataFrame:
    return marketplace_report_run(spark, root, run_folder(spark, "marketplace-report"))
