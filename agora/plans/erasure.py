"""Erase persons from the extracts on their request."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from agora.sources.tables import table_path

#: The tables that hold personal data, each with the column that leads to the person.
PERSONAL_TABLES = {
    "shop_customers": "customer_id",
    "shop_orders": "order_id",
    "order_items": "order_id",
    "order_payments": "order_id",
    "order_reviews": "order_id",
}


def personal_keys(customers: DataFrame, orders: DataFrame, requests: DataFrame) -> dict[str, DataFrame]:
    """The accounts (``customer_id``) of the requested ``customer_unique_id`` and the orders (``order_id``) of those accounts.

    An order counts as theirs if any of its versions names one of the accounts.
    """
    accounts = customers.join(requests, "customer_unique_id", "left_semi").select("customer_id").distinct()
    return {"customer_id": accounts, "order_id": orders.join(accounts, "customer_id", "left_semi").select("order_id").distinct()}


def erase_persons(spark: SparkSession, root: str, requests: DataFrame, out: str) -> DataFrame:
    """Write the tables under ``root`` to the new folder ``out`` without the persons in ``requests``.

    ``requests`` has the column ``customer_unique_id``.  All columns of the
    extracts are kept, and all rows of everyone else, repeats and orphans included.
    The extracts themselves stay as they are, so a run that was stopped is simply
    started again with another folder.  Raises if anything of a requested person is left.

    Columns: table_name, rows_read, rows_erased, rows_kept.
    """
    tables = {name: spark.read.parquet(table_path(root, name)) for name in PERSONAL_TABLES}
    # Cached, not checkpointed: no file should list the erased persons.
    keys = {key: ids.persist() for key, ids in personal_keys(tables["shop_customers"], tables["shop_orders"], requests).items()}
    try:
        counts = []
        for name, key in PERSONAL_TABLES.items():
            rows = tables[name]
            rows.join(keys[key], key, "left_anti").select(*rows.columns).write.parquet(table_path(out, name))
            counts.append((name, rows.count(), rows.join(keys[key], key, "left_semi").count(), spark.read.parquet(table_path(out, name)).count()))
        _check_erased(spark, out, requests, keys, counts)
    finally:
        for ids in keys.values():
            ids.unpersist()
    return spark.createDataFrame(counts, "table_name string, rows_read bigint, rows_erased bigint, rows_kept bigint")


def _check_erased(spark: SparkSession, out: str, requests: DataFrame, keys: dict[str, DataFrame], counts: list[tuple[str, int, int, int]]) -> None:
    for name, read, erased, kept in counts:
        if read != erased + kept:
            raise RuntimeError(f"{name}: {read} rows read, but {erased} erased and {kept} kept")
    ids = keys | {"customer_unique_id": requests}
    for name in PERSONAL_TABLES:
        written = spark.read.parquet(table_path(out, name))
        for key in ids.keys() & set(written.columns):
            if not written.join(ids[key], key, "left_semi").isEmpty():
                raise RuntimeError(f"{name} still holds a requested {key}")
