"""Approximate aggregates for dashboards at scale: sketches instead of exact distinct sets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# log2 of the HLL sketch's register count.  At 2^12 registers the relative
# error is about 1.6%, and small sets are held as exact hash lists, so small
# groups are counted exactly instead of suffering register collisions.
SKETCH_LG_K = 12
# Quantile sketch accuracy: rank error about 1 / accuracy of the group's rows.
QUANTILE_ACCURACY = 10_000


def approx_daily_customers(stg_orders: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Per order date: exact order count and approximate distinct customers from an HLL sketch.

    The sketches are mergeable, so partial sketches per partition combine in the
    shuffle and no date ever gathers its customer ids in one place.
    """
    grouped = stg_orders.groupBy("order_date").agg(
        F.count("order_id").alias("orders_count"),
        F.hll_sketch_agg("customer_id", lg_k).alias("_sketch"),
    )
    return grouped.select(
        "order_date", "orders_count", F.hll_sketch_estimate("_sketch").cast("long").alias("approx_customers")
    )


def approx_order_value_quantiles(orders: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per exact status: row count and approximate 50th, 90th and 99th percentile of order amount."""
    amount = F.col("amount").cast("double")
    q = F.percentile_approx(amount, [0.5, 0.9, 0.99], accuracy)
    return orders.groupBy("status").agg(F.count(F.lit(1)).alias("orders_count"), q.alias("q")).select(
        "status",
        "orders_count",
        F.col("q")[0].alias("p50_amount"),
        F.col("q")[1].alias("p90_amount"),
        F.col("q")[2].alias("p99_amount"),
    )
