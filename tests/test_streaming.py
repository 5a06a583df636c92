"""Streaming jobs reach the batch result whatever the file split, arrival order or restarts."""

from __future__ import annotations

import os
import shutil

import pytest
from pyspark.sql import functions as F

from agora.operators.versions import latest_order_versions
from agora.plans.orders import upsert_latest_orders
from agora.plans.reviews import latest_reviews, upsert_latest_reviews
from agora.plans.sql import reference_sql
from agora.sources.changes import newest_rows
from agora.sources.tables import read_table
from agora.streaming import jobs, timeouts
from tests.fixtures import frame
from tests.oracle import assert_same_rows, duckdb_rows

STREAMS = {
    "streaming_order_status_counts": ("shop_orders", jobs.run_order_status_counts),
    "streaming_monthly_orders": ("shop_orders", jobs.run_monthly_orders),
    "streaming_payment_totals": ("order_payments", jobs.run_payment_totals),
    "streaming_late_delivery_alerts": ("shop_orders", jobs.run_late_delivery_alerts),
    "streaming_daily_seller_revenue": ("order_items", jobs.run_daily_seller_revenue),
    "streaming_review_score_by_day": ("order_reviews", jobs.run_review_score_by_day),
    "streaming_order_current_state": ("shop_orders", jobs.run_order_current_state),
}


def _current(spark, name, changes):
    keys = jobs.RESULT_KEYS.get(name.removeprefix("streaming_"))
    rows = spark.read.parquet(changes)
    return newest_rows(rows, keys) if keys else latest_order_versions(rows)


def _arrival_files(spark, root, table, scratch, parts=6):
    """The table split into ``parts`` files, newest rows first, so early rows arrive late."""
    staging = os.path.join(scratch, "staging", table)
    read_table(spark, root, table).repartition(parts).write.parquet(staging)
    files = sorted(f for f in os.listdir(staging) if f.endswith(".parquet"))
    return [os.path.join(staging, f) for f in reversed(files)]


def _land(files, landing):
    os.makedirs(landing, exist_ok=True)
    for path in files:
        shutil.copy(path, os.path.join(landing, os.path.basename(path)))


def test_incremental_load_keeps_each_distinct_row_once(spark, data_dir, scratch_dir):
    root = f"{data_dir}/odd"
    files = _arrival_files(spark, root, "shop_orders", scratch_dir)
    landing = os.path.join(scratch_dir, "landing")
    checkpoint = os.path.join(scratch_dir, "checkpoint")
    table = os.path.join(scratch_dir, "table")
    _land(files[:3], landing)
    jobs.run_orders_incremental_load(spark, landing, table, checkpoint, max_files_per_trigger=1).awaitTermination()
    _land(files[3:], landing)
    jobs.run_orders_incremental_load(spark, landing, table, checkpoint).awaitTermination()
    got = spark.read.parquet(table).collect()
    assert_same_rows(got, duckdb_rows(root, reference_sql("orders_incremental_load")))


def test_stage_timeouts_survive_restarts_and_late_rows(spark, data_dir, scratch_dir):
    root = f"{data_dir}/odd"
    files = _arrival_files(spark, root, "shop_orders", scratch_dir, parts=4)
    landing, checkpoint, changes = (os.path.join(scratch_dir, n) for n in ("landing", "checkpoint", "changes"))
    _land(files[:2], landing)
    timeouts.run_stage_timeouts(spark, landing, checkpoint, changes, max_files_per_trigger=1).awaitTermination()
    early = timeouts.current_alerts(spark.read.parquet(changes)).count()
    _land(files[2:], landing)
    timeouts.run_stage_timeouts(spark, landing, checkpoint, changes).awaitTermination()
    told = spark.read.parquet(changes)
    assert told.count() == told.select("order_id", "change").distinct().count() and early > 0
    assert_same_rows(timeouts.current_alerts(told).collect(), duckdb_rows(root, reference_sql("order_stage_timeouts")))


def test_silent_orders_are_alerted_and_alerts_withdrawn(spark, scratch_dir):
    # Made-up orders, one file after the other: 1 stays silent while 2 moves the clock on, then 1 turns out to be approved in time.
    landing, checkpoint, changes = (os.path.join(scratch_dir, n) for n in ("landing", "checkpoint", "changes"))
    at = lambda day: f"2018-03-{day:02d} 12:00:00"
    arrivals = [(1, "created", at(1), None), (2, "created", at(8), None), (1, "canceled", at(1), None), (3, "canceled", at(2), at(10))]
    seen = []
    for order_id, status, bought, approved in arrivals:
        rows = [{"order_id": order_id, "order_status": status, "order_purchase_timestamp": bought, "order_approved_at": approved}]
        frame(spark, "shop_orders", rows).coalesce(1).write.mode("append").parquet(landing)
        timeouts.run_stage_timeouts(spark, landing, checkpoint, changes).awaitTermination()
        told = timeouts.current_alerts(spark.read.schema(timeouts._CHANGES).parquet(changes)).collect()
        seen.append(sorted((r.order_id, r.stage, str(r.deadline), r.ended_at and str(r.ended_at)) for r in told))
    assert seen == [[], [(1, "approval", at(8), None)], [], []]


def test_newer_rows_replace_waiting_deadlines(spark, scratch_dir):
    # Made-up orders: 1 is canceled before its deadline, 2 stays silent, 3 moves the clock on.
    landing, checkpoint, changes = (os.path.join(scratch_dir, n) for n in ("landing", "checkpoint", "changes"))
    at = lambda day: f"2018-03-{day:02d} 12:00:00"
    for arrivals in ([(1, "created", at(1)), (2, "created", at(2))], [(1, "canceled", None)], [(3, "created", at(10))]):
        rows = [{"order_id": order_id, "order_status": status, "order_purchase_timestamp": bought} for order_id, status, bought in arrivals]
        frame(spark, "shop_orders", rows).coalesce(1).write.mode("append").parquet(landing)
        query = timeouts.run_stage_timeouts(spark, landing, checkpoint, changes)
        query.awaitTermination()
    told = lambda: sorted((r.order_id, r.change, len(r.alerts)) for r in spark.read.schema(timeouts._CHANGES).parquet(changes).collect())
    assert told() == [(2, 1, 1)]
    # Millions of orders need state that Spark keeps itself, without calling Python for each.
    assert [state.operatorName for state in query.lastProgress.stateOperators] == ["stateStoreSave"]
    # A micro-batch that is repeated after a stop tells nothing twice.
    again = spark.createDataFrame([(3, [], 0)], f"order_id long, {timeouts._ALERTS}, latest long")
    timeouts._tell(again, 2, checkpoint, changes)
    assert told() == [(2, 1, 1)]


def test_orders_merge_in_any_batches(spark, data_dir, scratch_dir):
    orders = read_table(spark, f"{data_dir}/odd", "shop_orders")
    table = None
    for k, remainder in enumerate((1, 0, 2, 0)):  # the last batch comes twice
        table = upsert_latest_orders(orders.where(F.xxhash64("customer_id", "order_status") % 3 == F.lit(remainder)), f"{scratch_dir}/{k}", table)
    rest = upsert_latest_orders(orders, f"{scratch_dir}/all", table)
    assert_same_rows(rest.collect(), latest_order_versions(orders).collect())


def test_reviews_merge_in_any_batches(spark, data_dir, scratch_dir):
    reviews = read_table(spark, f"{data_dir}/odd", "order_reviews")
    table = None
    for k, part in enumerate((2, 0, 1, 0)):
        table = upsert_latest_reviews(reviews.where(F.pmod(F.xxhash64("review_answer_timestamp"), F.lit(3)) == part), f"{scratch_dir}/{k}", table)
    assert_same_rows(table.collect(), latest_reviews(reviews).collect())
