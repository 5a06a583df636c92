"""Alerts on orders that are stuck, as order versions stream in.

Spark keeps the earliest times of every order as the state of an aggregation.  The
latest purchase is the clock, so a deadline passes as later purchases arrive, without
a new row of the order itself: orders that may still be late are kept by the day of
their deadline, and each micro-batch looks at the days that its purchases passed.
A row may come at any time: it can add an alert, change it or withdraw it.

Whenever an order's alerts differ from those last told, they are appended as a whole
with a running number; the current table has the last of each order.  A micro-batch
that is repeated after a stop finds what it had told, and so tells nothing twice.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from agora.functions.dates import parse_time, seconds_since_1970, time_from_seconds
from agora.sources.changes import BATCH
from agora.streaming.jobs import extract_stream
from agora.workspace import path_exists, read_text, run_folder, write_text

#: The times of an order as it moves on.
TIMES = ("order_purchase_timestamp", "order_approved_at", "order_delivered_carrier_date", "order_delivered_customer_date")
#: Days that an order may take from each of its times to the next.
LIMITS = {"approval": 7, "handover": 7, "delivery": 20}
#: Orders with these statuses move no more.
FINAL = ("delivered", "canceled", "unavailable")

DAY = 86_400
#: Seconds before every time: the clock until a purchase arrives.
NEVER = -(2**60)

_STORE = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

_ALERTS = "alerts array<struct<stage: int, deadline: long, ended: long>>"
_CHANGES = f"order_id long, change long, {_ALERTS}"
_ORDERS = f"order_id long, {_ALERTS}, {BATCH} long"


def overdue(limits: list[int]) -> Column:
    """``(stage, deadline, ended)`` of each stage that didn't end by its deadline, once that has passed; all in seconds.

    A stage ends with the earliest later time of the order.  One without an end
    counts only while the order may still move on.
    """
    found = []
    for stage, days in enumerate(limits):
        deadline = F.col(TIMES[stage]) + F.lit(days * DAY)
        ended = F.array_min(F.array(*TIMES[stage + 1 :]))
        late = deadline.isNotNull() & F.when(ended.isNull(), ~F.col("final")).otherwise(ended > deadline)
        found.append(F.when(late, F.struct(F.lit(stage).alias("stage"), deadline.alias("deadline"), ended.alias("ended"))))
    return F.array_compact(F.array(*found))


def _silent_orders(spark: SparkSession, checkpoint: str, batch_id: int, since: int, clock: int) -> DataFrame | None:
    """Orders of earlier micro-batches, without a row since, that have a deadline from ``since`` to ``clock``."""
    if not path_exists(spark, f"{checkpoint}/waiting"):
        return None
    waiting = spark.read.schema(f"{_ORDERS}, day long").parquet(f"{checkpoint}/waiting")
    due = waiting.where(F.col("day").between(since // DAY, clock // DAY) & (F.col(BATCH) < batch_id))
    oldest = due.agg(F.min(BATCH)).first()[0]
    if oldest is None:
        return None
    newer = spark.read.schema(_ORDERS).parquet(f"{checkpoint}/orders").where(F.col(BATCH) > oldest).select("order_id", F.col(BATCH).alias("_newer"))
    last = newer.groupBy("order_id").agg(F.max("_newer").alias("_newer"))
    kept = due.join(last, "order_id", "left").where(F.col("_newer").isNull() | (F.col("_newer") <= F.col(BATCH)))
    return kept.select("order_id", "alerts").dropDuplicates(["order_id"])


def _tell(updates: DataFrame, batch_id: int, checkpoint: str, changes: str) -> None:
    """Append the alerts that differ from those last told, of orders with new rows and of silent ones."""
    spark = updates.sparkSession
    # Written once, since reading a micro-batch again would aggregate it again.
    arrived = f"{checkpoint}/orders/{BATCH}={batch_id}/attempt={uuid.uuid4().hex}"
    updates.write.parquet(arrived)
    rows = spark.read.schema(updates.schema).parquet(arrived)
    since = int(read_text(spark, f"{checkpoint}/clocks/{batch_id - 1}") or NEVER)
    clock = rows.agg(F.greatest(F.max("latest"), F.lit(since))).first()[0]

    orders = rows.select("order_id", "alerts")
    silent = _silent_orders(spark, checkpoint, batch_id, since, clock)
    now = orders if silent is None else orders.unionByName(silent)
    now = now.withColumn("alerts", F.filter("alerts", lambda a: a["deadline"] <= clock))
    if path_exists(spark, changes):
        told = spark.read.schema(_CHANGES).parquet(changes).groupBy("order_id").agg(F.max("change").alias("_change"), F.max_by("alerts", "change").alias("_told"))
        now = now.join(told, "order_id", "left")
    else:
        now = now.withColumns({"_change": F.lit(None).cast("long"), "_told": F.lit(None).cast(now.schema["alerts"].dataType)})
    differs = F.when(F.col("_told").isNull(), F.size("alerts") > 0).otherwise(F.col("alerts") != F.col("_told"))
    now.where(differs).select("order_id", (F.coalesce("_change", F.lit(0)) + 1).alias("change"), "alerts").write.mode("append").parquet(changes)

    days = F.array_distinct(F.transform(F.filter("alerts", lambda a: a["deadline"] > clock), lambda a: F.floor(a["deadline"] / DAY)))
    waiting = orders.select("order_id", "alerts", F.lit(batch_id).cast("long").alias(BATCH), F.explode(days).alias("day"))
    waiting.hint("rebalance", "day").write.mode("append").partitionBy("day").parquet(f"{checkpoint}/waiting")
    write_text(spark, f"{checkpoint}/clocks/{batch_id}", str(clock))


def run_stage_timeouts(
    spark: SparkSession, source: str, checkpoint: str, changes: str, once: bool = True, max_files_per_trigger: int | None = None, limits: dict[str, int] = LIMITS
) -> StreamingQuery:
    """Start the stream from the orders arriving in ``source``; changes of alerts are appended to the folder ``changes``."""
    session = spark.newSession()  # the state store is chosen per session
    session.conf.set(_STORE, _ROCKSDB)
    # A new session has the default number, and each partition keeps a store of some megabytes.
    session.conf.set("spark.sql.shuffle.partitions", spark.conf.get("spark.sql.shuffle.partitions"))
    time = lambda c: seconds_since_1970(parse_time(F.col(c)))
    rows = extract_stream(session, source, "shop_orders", max_files_per_trigger).select(
        "order_id", *(time(c).alias(c) for c in TIMES), F.coalesce(F.lower(F.trim("order_status")).isin(*FINAL), F.lit(False)).alias("final")
    )
    orders = rows.groupBy("order_id").agg(*(F.min(c).alias(c) for c in TIMES), F.max("final").alias("final"), F.max(TIMES[0]).alias("latest"))
    writer = orders.select("order_id", overdue(list(limits.values())).alias("alerts"), "latest").writeStream.outputMode("update")
    writer = writer.option("checkpointLocation", checkpoint).foreachBatch(lambda updates, batch_id: _tell(updates, batch_id, checkpoint, changes))
    return (writer.trigger(availableNow=True) if once else writer).start()


def current_alerts(changes: DataFrame, limits: dict[str, int] = LIMITS) -> DataFrame:
    """``(order_id, stage, deadline, ended_at)``: the last told alerts of every order."""
    last = changes.groupBy("order_id").agg(F.max_by("alerts", "change").alias("alerts"))
    stage: Column = F.array(*(F.lit(name) for name in limits))[F.col("alert.stage")]
    return last.select("order_id", F.explode("alerts").alias("alert")).select(
        "order_id", stage.alias("stage"), time_from_seconds(F.col("alert.deadline")).alias("deadline"), time_from_seconds(F.col("alert.ended")).alias("ended_at")
    )


def order_stage_timeouts_job(spark: SparkSession, root: str) -> DataFrame:
    """The alerts once all orders of ``root`` have arrived."""
    folder = run_folder(spark, "order-stage-timeouts")
    run_stage_timeouts(spark, f"{root.rstrip('/')}/shop_orders.parquet", f"{folder}/checkpoint", f"{folder}/changes").awaitTermination()
    return current_alerts(spark.read.parquet(f"{folder}/changes"))
