"""Data checks: uniqueness and not-null assertions returned as DataFrames of failures."""

from __future__ import annotations

from collections import OrderedDict
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The shop's declared checks: (model, column, check).
SHOP_CHECKS = (
    ("stg_customers", "customer_id", "unique"),
    ("stg_customers", "customer_id", "not_null"),
    ("stg_orders", "order_id", "unique"),
    ("stg_orders", "order_id", "not_null"),
    ("stg_orders", "customer_id", "not_null"),
    ("stg_payments", "payment_id", "unique"),
    ("stg_payments", "payment_id", "not_null"),
    ("stg_payments", "order_id", "not_null"),
    ("orders", "order_id", "unique"),
    ("orders", "order_id", "not_null"),
    ("orders", "customer_id", "not_null"),
    ("customers", "customer_id", "unique"),
    ("customers", "customer_id", "not_null"),
    ("daily_revenue", "order_date", "unique"),
    ("daily_revenue", "order_date", "not_null"),
    ("order_status_summary", "status", "unique"),
    ("order_status_summary", "status", "not_null"),
    ("public_customers", "customer_id", "unique"),
    ("public_customers", "customer_id", "not_null"),
    ("public_orders", "order_id", "unique"),
    ("public_orders", "order_id", "not_null"),
    ("public_daily_revenue", "order_date", "unique"),
    ("public_daily_revenue", "order_date", "not_null"),
    ("public_order_status_summary", "status", "unique"),
    ("public_order_status_summary", "status", "not_null"),
)


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Each non-NULL value of ``column`` that occurs in two or more rows, with its row count."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """The rows of ``df`` whose ``column`` is NULL, repeated rows each time."""
    return df.where(F.col(column).isNull())


def _model_failures(model: str, df: DataFrame, checks: list[tuple[str, str]]) -> DataFrame:
    """All checks of one model from a single pass over it.

    When the model has a uniqueness check, the model is grouped once on that
    column; the group counts give the duplicate values, and the NULL counts of
    every checked column are summed in the same pass.  The result is one row per
    check.
    """
    unique_cols = [c for c, kind in checks if kind == "unique"]
    null_cols = list(OrderedDict.fromkeys(c for c, kind in checks if kind == "not_null"))
    counts: dict = {}
    if unique_cols:
        key = unique_cols[0]
        grouped = df.groupBy(key).agg(
            F.count(F.lit(1)).alias("_rows"),
            *[F.count_if(F.col(c).isNull()).alias(f"_nulls_{i}") for i, c in enumerate(null_cols)],
        )
        aggs = [F.count_if(F.col(key).isNotNull() & (F.col("_rows") > 1)).alias("_dups_0")]
        aggs += [F.sum(f"_nulls_{i}").alias(f"_null_{i}") for i in range(len(null_cols))]
        row = grouped.agg(*aggs)
        counts[(key, "unique")] = F.col("_dups_0")
        for extra in unique_cols[1:]:
            raise ValueError(f"model {model} declares more than one unique column: {extra}")
    else:
        row = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"_null_{i}") for i, c in enumerate(null_cols)])
    for i, c in enumerate(null_cols):
        counts[(c, "not_null")] = F.coalesce(F.col(f"_null_{i}"), F.lit(0))
    entries = [
        F.struct(
            F.lit(c).alias("column_name"), F.lit(kind).alias("check_name"),
            counts[(c, kind)].cast("long").alias("failures"),
        )
        for c, kind in checks
    ]
    return row.select(F.lit(model).alias("model"), F.inline(F.array(*entries)))


def run_checks(models: dict[str, DataFrame], checks=SHOP_CHECKS) -> DataFrame:
    """Evaluate a suite of checks into (model, column_name, check_name, failures, passed).

    ``failures`` counts the distinct duplicated non-NULL values for ``unique`` and
    the NULL rows for ``not_null``.  All models are checked in one Spark job.
    """
    by_model: dict[str, list[tuple[str, str]]] = OrderedDict()
    for model, column, kind in checks:
        if kind not in ("unique", "not_null"):
            raise ValueError(f"unknown check {kind!r}")
        by_model.setdefault(model, []).append((column, kind))
    parts = [_model_failures(model, models[model], cols) for model, cols in by_model.items()]
    result = reduce(DataFrame.unionByName, parts)
    return result.withColumn("passed", F.col("failures") == 0)
