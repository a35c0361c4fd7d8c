"""Daily revenue kept current from the order and payment feeds read as one stream.

Both feeds are staged into one row shape and unioned, so one query sees order
and payment rows in whatever order they land.  Each micro-batch is folded into
the incremental state (see ``plans.incremental``), recomputing only the dates of
the orders it touched; no row is dropped for arriving late.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ordermart.operators import staging
from ordermart.plans.incremental import STG_ORDER_SCHEMA, STG_PAYMENT_SCHEMA, apply_batch
from ordermart.sources.versioned import BatchLog

_EVENT_COLUMNS = (
    ("order_id", "bigint"), ("customer_id", "bigint"), ("order_date", "date"), ("status", "string"),
    ("payment_id", "bigint"), ("payment_method", "string"), ("amount", "decimal(18,2)"),
)


def _as_events(df: DataFrame, kind: str) -> DataFrame:
    cols = [F.lit(kind).alias("kind")]
    for name, dtype in _EVENT_COLUMNS:
        cols.append((F.col(name) if name in df.columns else F.lit(None)).cast(dtype).alias(name))
    return df.select(*cols)


def start_daily_revenue(orders_feed: DataFrame, payments_feed: DataFrame, target: str, checkpoint: str,
                        trigger: dict) -> StreamingQuery:
    events = _as_events(staging.stage_orders(orders_feed), "order").unionByName(
        _as_events(staging.stage_payments(payments_feed), "payment")
    )
    log = BatchLog(orders_feed.sparkSession, target)

    def handle(batch: DataFrame, batch_id: int) -> None:
        last = log.last()
        if last is not None and last[1] == str(batch_id):
            return
        orders = batch.where(F.col("kind") == "order").select(*STG_ORDER_SCHEMA.fieldNames())
        payments = batch.where(F.col("kind") == "payment").select(*STG_PAYMENT_SCHEMA.fieldNames())
        apply_batch(log, orders, payments, mark=str(batch_id), mart=False, daily=True)

    return (
        events.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint).trigger(**trigger).start()
    )
