"""Streaming merges and aggregates over the raw feeds.

Each ``start_*`` function takes streaming DataFrames, a target folder for the
result tables and a checkpoint folder, and starts the query; ``trigger`` is
passed to ``DataStreamWriter.trigger`` (for example ``{"availableNow": True}``
to drain what has landed, or ``{"processingTime": "1 minute"}``).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ordermart.functions.money import TOTAL_AMOUNT, cents_to_units
from ordermart.operators import marts, staging
from ordermart.operators.history import latest_versions
from ordermart.operators.impact import parsed_reports
from ordermart.sources.tables import RAW_SCHEMAS
from ordermart.sources.versioned import BatchLog, bucket_of

BUCKETS = 16


def _null_safe_anti(current: DataFrame, changes: DataFrame, keys: list[str]) -> DataFrame:
    renamed = changes.select(*[F.col(k).alias(f"_k_{k}") for k in keys]).distinct()
    cond = reduce(lambda a, b: a & b, [current[k].eqNullSafe(renamed[f"_k_{k}"]) for k in keys])
    return current.join(renamed, cond, "left_anti")


def _already_applied(log: BatchLog, batch_id: int) -> bool:
    last = log.last()
    return last is not None and last[1] == str(batch_id)


def _touched_buckets(log: BatchLog, table: str, changes: DataFrame, keys: list[str], schema):
    """Current rows of the buckets that ``changes`` falls in, with the bucket list."""
    buckets = changes.select(bucket_of([F.col(k) for k in keys], BUCKETS).alias("_b")).distinct()
    current = log.read_bucketed(table, schema).withColumn("_b", bucket_of([F.col(k) for k in keys], BUCKETS))
    return current.join(buckets, on="_b", how="left_semi").drop("_b")


def merge_by_key(log: BatchLog, table: str, changes: DataFrame, keys: list[str], batch_id: int) -> None:
    """Replace the rows of ``table`` whose keys occur in ``changes`` and commit the batch once.

    The table is bucketed by key, so a batch rewrites only the buckets its keys fall in.
    """
    if _already_applied(log, batch_id):
        return
    n = log.next_batch()
    current = _touched_buckets(log, table, changes, keys, changes.schema)
    merged = _null_safe_anti(current, changes, keys).unionByName(changes)
    log.write(table, n, merged, bucket_by=keys, buckets=BUCKETS)
    log.commit(n, str(batch_id))


def _start(df: DataFrame, handler, checkpoint: str, trigger: dict, mode: str = "append") -> StreamingQuery:
    return (
        df.writeStream.outputMode(mode).foreachBatch(handler).option("checkpointLocation", checkpoint)
        .trigger(**trigger).start()
    )


# ---------------------------------------------------------------- current orders

ORDERS_CURRENT = "orders_current"


def start_orders_upsert(orders_feed: DataFrame, target: str, checkpoint: str, trigger: dict) -> StreamingQuery:
    """Keep one row per order id holding its newest version, whatever order versions arrive in."""
    log = BatchLog(orders_feed.sparkSession, target)

    def handle(batch: DataFrame, batch_id: int) -> None:
        if _already_applied(log, batch_id):
            return
        n = log.next_batch()
        current = _touched_buckets(log, ORDERS_CURRENT, batch, ["id"], batch.schema)
        merged = latest_versions(current.unionByName(batch), "id", "loaded_at")
        log.write(ORDERS_CURRENT, n, merged.select(*batch.columns), bucket_by=["id"], buckets=BUCKETS)
        log.commit(n, str(batch_id))

    return _start(orders_feed, handle, checkpoint, trigger)


def read_orders_current(spark, target: str) -> DataFrame:
    return BatchLog(spark, target).read_bucketed(ORDERS_CURRENT, RAW_SCHEMAS["raw_orders"])


# ---------------------------------------------------------------- payments by method

PAYMENTS_BY_ORDER = "payments_by_method"


def start_payments_by_method(payments_feed: DataFrame, target: str, checkpoint: str, trigger: dict) -> StreamingQuery:
    """Per-order payment totals by method, kept in Spark's state store and merged per micro-batch.

    The aggregation runs in update mode: each micro-batch emits the new totals
    of the orders it touched, which replace those orders' rows.
    """
    totals = marts.payments_by_method(staging.stage_payments(payments_feed))
    log = BatchLog(payments_feed.sparkSession, target)

    def handle(batch: DataFrame, batch_id: int) -> None:
        merge_by_key(log, PAYMENTS_BY_ORDER, batch, ["order_id"], batch_id)

    return _start(totals, handle, checkpoint, trigger, mode="update")


def read_payments_by_method(spark, target: str, schema: T.StructType) -> DataFrame:
    return BatchLog(spark, target).read_bucketed(PAYMENTS_BY_ORDER, schema)


# ---------------------------------------------------------------- change set outcomes

CHANGE_SET_OUTCOMES = "change_set_outcomes"


def start_change_set_stats(reports_feed: DataFrame, target: str, checkpoint: str, trigger: dict) -> StreamingQuery:
    """Per change set report outcomes; repeated reports are dropped across micro-batches.

    Deduplication and counting run in Spark's state store; each micro-batch's
    updated change sets replace their rows.
    """
    status = parsed_reports(reports_feed).select("change_id", "request_key", "status")
    counts = status.groupBy("change_id").agg(
        F.count(F.lit(1)).alias("reports"),
        F.count_if(F.col("status") == "ok").alias("succeeded"),
        F.count_if(F.col("status") == "failed").alias("failed"),
        F.count_if(F.col("status") == "unparsable").alias("unparsable"),
    )
    log = BatchLog(reports_feed.sparkSession, target)

    def handle(batch: DataFrame, batch_id: int) -> None:
        merge_by_key(log, CHANGE_SET_OUTCOMES, batch, ["change_id"], batch_id)

    return _start(counts, handle, checkpoint, trigger, mode="update")


# ---------------------------------------------------------------- hourly payments

HOURLY = "payments_hourly"
HOURLY_ORDERS = "payments_hourly_orders"
HOURLY_KEYS = ["window_start", "payment_method"]
HOURLY_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampType()), T.StructField("payment_method", T.StringType()),
    T.StructField("payments", T.LongType()), T.StructField("amount", T.DecimalType(28, 2)),
    T.StructField("orders", T.LongType()),
])


def start_payments_hourly(payments_feed: DataFrame, target: str, checkpoint: str, trigger: dict) -> StreamingQuery:
    """UTC-hour windows of landed payments per method: count, amount and distinct orders.

    No watermark drops late rows: a row landing late updates its window.  The
    distinct (window, method, order) pairs are kept as an append-only table, so
    distinct orders stay exact across micro-batches.
    """
    log = BatchLog(payments_feed.sparkSession, target)
    rows = payments_feed.select(
        F.window("loaded_at", "1 hour").start.alias("window_start"),
        F.col("paymentmethod").alias("payment_method"),
        F.col("orderid"),
        cents_to_units(F.col("amount")).alias("amount"),
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        if _already_applied(log, batch_id):
            return
        n = log.next_batch()
        pair_schema = T.StructType([
            T.StructField("window_start", T.TimestampType()), T.StructField("payment_method", T.StringType()),
            T.StructField("orderid", T.LongType()),
        ])
        seen = log.read_append(HOURLY_ORDERS, pair_schema)
        new_pairs = _null_safe_anti(
            batch.where(F.col("orderid").isNotNull()).select(*HOURLY_KEYS, "orderid").distinct(),
            seen, HOURLY_KEYS + ["orderid"],
        )
        log.write(HOURLY_ORDERS, n, new_pairs)
        delta = batch.groupBy(*HOURLY_KEYS).agg(
            F.count(F.lit(1)).alias("payments"),
            F.sum("amount").cast(TOTAL_AMOUNT).alias("amount"),
            F.lit(0).cast("long").alias("orders"),
        ).unionByName(
            new_pairs.groupBy(*HOURLY_KEYS).agg(
                F.lit(0).cast("long").alias("payments"),
                F.lit(None).cast(TOTAL_AMOUNT).alias("amount"),
                F.count(F.lit(1)).alias("orders"),
            )
        )
        current = _touched_buckets(log, HOURLY, delta, HOURLY_KEYS, HOURLY_SCHEMA)
        touched = _null_safe_semi(current, delta, HOURLY_KEYS)
        combined = touched.unionByName(delta).groupBy(*HOURLY_KEYS).agg(
            F.sum("payments").cast("long").alias("payments"),
            F.sum("amount").cast(TOTAL_AMOUNT).alias("amount"),
            F.sum("orders").cast("long").alias("orders"),
        )
        merged = _null_safe_anti(current, delta, HOURLY_KEYS).unionByName(combined)
        log.write(HOURLY, n, merged, bucket_by=HOURLY_KEYS, buckets=BUCKETS)
        log.commit(n, str(batch_id))

    return _start(rows, handle, checkpoint, trigger)


def _null_safe_semi(current: DataFrame, changes: DataFrame, keys: list[str]) -> DataFrame:
    renamed = changes.select(*[F.col(k).alias(f"_k_{k}") for k in keys]).distinct()
    cond = reduce(lambda a, b: a & b, [current[k].eqNullSafe(renamed[f"_k_{k}"]) for k in keys])
    return current.join(renamed, cond, "left_semi")



def read_payments_hourly(spark, target: str) -> DataFrame:
    return BatchLog(spark, target).read_bucketed(HOURLY, HOURLY_SCHEMA)


def read_merged_table(spark, target: str, table: str, schema: T.StructType) -> DataFrame:
    """A table kept by :func:`merge_by_key`."""
    return BatchLog(spark, target).read_bucketed(table, schema)
