"""Incremental maintenance of the orders mart and daily revenue as raw rows land.

State lives in a :class:`BatchLog`: the staged order and payment rows seen so
far (append-only), the orders mart (bucketed by order id, so a batch rewrites
only the buckets whose orders it touched) and the daily revenue table.  A batch
recomputes only the orders it touches — new order rows and orders that got new
payments, however late — and only the dates those orders fall on.  The batch's
mark (a high-water mark of ``loaded_at`` or a micro-batch id) is committed with
its output, so a restart resumes after the last committed batch.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordermart.operators import marts, staging
from ordermart.sources.versioned import BatchLog, bucket_of

ORDER_ROWS, PAYMENT_ROWS, MART, DAILY = "order_rows", "payment_rows", "orders_mart", "daily_revenue"
MART_BUCKETS = 32

STG_ORDER_SCHEMA = T.StructType([
    T.StructField("order_id", T.LongType()), T.StructField("customer_id", T.LongType()),
    T.StructField("order_date", T.DateType()), T.StructField("status", T.StringType()),
])
STG_PAYMENT_SCHEMA = T.StructType([
    T.StructField("payment_id", T.LongType()), T.StructField("order_id", T.LongType()),
    T.StructField("payment_method", T.StringType()), T.StructField("amount", T.DecimalType(18, 2)),
])
_MONEY = T.DecimalType(28, 2)
MART_SCHEMA = T.StructType(STG_ORDER_SCHEMA.fields + [
    T.StructField(name, _MONEY)
    for name in ("amount", "bank_transfer_amount", "credit_card_amount", "coupon_amount", "gift_card_amount")
])
DAILY_SCHEMA = T.StructType([
    T.StructField("order_date", T.DateType()), T.StructField("orders_count", T.LongType()),
    T.StructField("customers_count", T.LongType()), T.StructField("gross_revenue", _MONEY),
    T.StructField("avg_order_value", T.DoubleType()),
])


def _match(keys: list[str], left: DataFrame, right: DataFrame, how: str) -> DataFrame:
    renamed = right.select(*[F.col(k).alias(f"_k_{k}") for k in keys]).distinct()
    cond = reduce(lambda a, b: a & b, [left[k].eqNullSafe(renamed[f"_k_{k}"]) for k in keys])
    return left.join(renamed, cond, how)


def paid_order_facts(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """The orders mart rows of ``orders``, where ``payments`` may hold those of many other orders too.

    Payments are summed before they meet the orders, so an order with very many of them is one row in
    the join.  When the orders are few, Spark broadcasts their ids and drops other payments before the sum.
    """
    ids = orders.select("order_id").where(F.col("order_id").isNotNull()).distinct()
    return marts.order_facts(orders, marts.payments_by_method(payments).join(ids, on="order_id", how="left_semi"))


def apply_batch(log: BatchLog, new_orders: DataFrame, new_payments: DataFrame, mark: str,
                mart: bool = True, daily: bool = False) -> int:
    """Fold one batch of staged order and payment rows into the state and commit it; returns its number."""
    n = log.next_batch()
    touched = new_orders.select("order_id").unionByName(new_payments.select("order_id")).distinct()
    touched_buckets = [int(r[0]) for r in touched.select(
        bucket_of(F.col("order_id"), MART_BUCKETS).alias("b")).distinct().collect()]

    def history(table: str, schema, new_rows: DataFrame, only_touched: bool) -> DataFrame:
        # The logs are bucketed by order id; a batch reads only the buckets of the orders it touches.
        stored = log.read_append(table, schema, bucketed=True)
        if only_touched:
            stored = stored.where(F.col("bucket").isin(touched_buckets))
        return stored.drop("bucket").unionByName(new_rows)

    touched_orders = _match(
        ["order_id"], history(ORDER_ROWS, STG_ORDER_SCHEMA, new_orders, True), touched, "left_semi"
    )

    if mart:
        current = log.read_bucketed(MART, MART_SCHEMA).withColumn("_b", bucket_of(F.col("order_id"), MART_BUCKETS))
        buckets = touched.select(bucket_of(F.col("order_id"), MART_BUCKETS).alias("_b")).distinct()
        kept = _match(["order_id"], current.join(buckets, on="_b", how="left_semi"), touched, "left_anti")
        touched_payments = history(PAYMENT_ROWS, STG_PAYMENT_SCHEMA, new_payments, True)
        rewritten = kept.drop("_b").unionByName(paid_order_facts(touched_orders, touched_payments))
        log.write(MART, n, rewritten, bucket_by="order_id", buckets=MART_BUCKETS)
    if daily:
        dates = touched_orders.select("order_date").distinct()
        day_orders = _match(
            ["order_date"], history(ORDER_ROWS, STG_ORDER_SCHEMA, new_orders, False), dates, "left_semi"
        )
        day_payments = history(PAYMENT_ROWS, STG_PAYMENT_SCHEMA, new_payments, False)
        recomputed = marts.daily_revenue(paid_order_facts(day_orders, day_payments))
        current_daily = log.read_latest(DAILY, DAILY_SCHEMA)
        log.write(DAILY, n, _match(["order_date"], current_daily, dates, "left_anti").unionByName(recomputed))
    log.write(ORDER_ROWS, n, new_orders, bucket_by="order_id", buckets=MART_BUCKETS)
    log.write(PAYMENT_ROWS, n, new_payments, bucket_by="order_id", buckets=MART_BUCKETS)
    log.commit(n, mark)
    return n


def read_mart(spark: SparkSession, target: str) -> DataFrame:
    return BatchLog(spark, target).read_bucketed(MART, MART_SCHEMA)


def read_daily(spark: SparkSession, target: str) -> DataFrame:
    return BatchLog(spark, target).read_latest(DAILY, DAILY_SCHEMA)


def landing_cutoffs(raw_orders: DataFrame, raw_payments: DataFrame, batches: int) -> list[int]:
    """``batches`` increasing cut-offs of ``loaded_at`` (epoch microseconds), the last covering every row."""
    micros = F.unix_micros(F.col("loaded_at"))
    times = raw_orders.select(micros.alias("t")).unionByName(raw_payments.select(micros.alias("t")))
    probs = [i / batches for i in range(1, batches)]
    aggs = [F.max("t").alias("last")]
    if probs:
        aggs.append(F.percentile_approx("t", probs, 1000).alias("q"))
    row = times.agg(*aggs).first()
    return sorted(set((row["q"] if probs else []) + [row["last"]]))


def run_incremental_marts(raw_orders: DataFrame, raw_payments: DataFrame, target: str, cutoffs: list[int]) -> DataFrame:
    """Process raw rows in batches up to each cut-off not yet processed; returns the mart.

    Cut-offs are epoch microseconds of ``loaded_at``.  The high-water mark is the
    committed mark of the last batch, so running again after a stop continues
    where the last committed batch ended.
    """
    spark = raw_orders.sparkSession
    log = BatchLog(spark, target)
    for cut in sorted(cutoffs):
        last = log.last()
        hwm = None if last is None else int(last[1])
        if hwm is not None and cut <= hwm:
            continue

        def landed(df: DataFrame) -> DataFrame:
            t = F.unix_micros(F.col("loaded_at"))
            upper = t <= F.lit(cut)
            return df.where(upper if hwm is None else (t > F.lit(hwm)) & upper)

        apply_batch(
            log,
            staging.stage_orders(landed(raw_orders)),
            staging.stage_payments(landed(raw_payments)),
            mark=str(cut),
        )
    return read_mart(spark, target)
