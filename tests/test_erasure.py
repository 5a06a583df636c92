"""Erasure removes everything of the requested persons and nothing else (rows made up for the tests)."""

from __future__ import annotations

import os

from agora.plans.erasure import PERSONAL_TABLES, erase_persons
from agora.sources.tables import table_path


def _write(spark, root):
    tables = {
        # Person 1 has accounts 11 and 12; accounts 13 (person 2) appears twice; 14 has no orders.
        "shop_customers": ([(11, 1, "x"), (12, 1, None), (13, 2, "x"), (13, 2, "x"), (14, 3, "")], "customer_id long, customer_unique_id long, note string"),
        # Order 102 names person 1 only in an earlier version; order 104 has no known account.
        "shop_orders": ([(101, 11), (102, 12), (102, 13), (103, 13), (104, 99), (104, 99), (105, None)], "order_id long, customer_id long"),
        "order_items": ([(101, 1), (102, 1), (103, 1), (103, 1), (777, 1)], "order_id long, order_item_id int"),
        "order_payments": ([], "order_id long, payment_value double"),
        "order_reviews": ([(102, "late"), (None, "lost"), (105, None)], "order_id long, review_comment_message string"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(table_path(root, name))


def _tables(spark, root):
    return {name: sorted(map(tuple, spark.read.parquet(table_path(root, name)).collect()), key=repr) for name in PERSONAL_TABLES}


def test_only_the_requested_persons_are_erased(spark, scratch_dir):
    source, once, again, twice = (os.path.join(scratch_dir, name) for name in ("source", "once", "again", "twice"))
    _write(spark, source)
    requests = spark.createDataFrame([(1,), (1,), (55,)], "customer_unique_id long")
    counts = {r.table_name: (r.rows_read, r.rows_erased, r.rows_kept) for r in erase_persons(spark, source, requests, once).collect()}
    assert counts == {"shop_customers": (5, 2, 3), "shop_orders": (7, 3, 4), "order_items": (5, 2, 3), "order_payments": (0, 0, 0), "order_reviews": (3, 1, 2)}
    left = _tables(spark, once)
    assert left["shop_customers"] == [(13, 2, "x"), (13, 2, "x"), (14, 3, "")]
    assert left["shop_orders"] == [(103, 13), (104, 99), (104, 99), (105, None)]
    assert left["order_items"] == [(103, 1), (103, 1), (777, 1)]
    assert left["order_reviews"] == [(105, None), (None, "lost")]
    # A second run gives the same tables, and there is nothing more to erase in them.
    erase_persons(spark, source, requests, again)
    assert _tables(spark, again) == left
    assert all(r.rows_erased == 0 for r in erase_persons(spark, once, requests, twice).collect())
    assert _tables(spark, twice) == left


def test_no_requests(spark, scratch_dir):
    source, out = os.path.join(scratch_dir, "source"), os.path.join(scratch_dir, "out")
    _write(spark, source)
    erase_persons(spark, source, spark.createDataFrame([], "customer_unique_id long"), out)
    assert _tables(spark, out) == _tables(spark, source)
