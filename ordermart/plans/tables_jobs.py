"""Jobs that keep tables current: upserts by key, append-only history, payment quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.operators.history import latest_versions, upsert_latest, version_history
from ordermart.sources.versioned import CommittedParts


def upsert_table(spark: SparkSession, incoming: DataFrame, target: str, key: str = "id", order: str = "loaded_at") -> DataFrame:
    """Upsert ``incoming`` into the current-state table at ``target`` by ``key``; returns the table.

    Only rows newer than the stored version of their key change the table; when
    there are none (a rerun on the same input) nothing is written.
    """
    table = CommittedParts(spark, target, incoming.schema, mode="replace", part="version")
    current = table.read() if table.last() is not None else None
    latest = latest_versions(incoming, key, order)
    if current is not None:
        stored = current.select(key, F.col(order).alias("_stored"))
        newer = latest.join(stored, on=key, how="left").where(
            F.col("_stored").isNull() | (F.col(order) > F.col("_stored"))
        )
        if newer.isEmpty():
            return current
    table.commit(upsert_latest(current, incoming, key, order))
    return table.read()


def history_extend(spark: SparkSession, raw: DataFrame, target: str, key: str = "id", order: str = "loaded_at") -> DataFrame:
    """Append the versions not yet in the history log at ``target``; returns the history with intervals.

    The log is only ever extended; validity intervals are derived when read.
    """
    versions = raw.dropDuplicates([key, order])
    log = CommittedParts(spark, target, versions.schema, mode="append", part="batch")
    if log.last() is not None:
        versions = versions.join(log.read().select(key, order), on=[key, order], how="left_anti")
    if not versions.isEmpty():
        log.commit(versions)
    return version_history(log.read(), key, order)


def payment_check_failures(stg_payments: DataFrame) -> DataFrame:
    """Staged payments with the first check each breaks, NULL for valid rows."""
    repeated = (
        stg_payments.where(F.col("payment_id").isNotNull())
        .groupBy("payment_id")
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > 1)
        .select("payment_id", F.lit(True).alias("_repeated"))
    )
    reason = (
        F.when(F.col("payment_id").isNull(), F.lit("null_payment_id"))
        .when(F.col("_repeated"), F.lit("duplicate_payment_id"))
        .when(F.col("order_id").isNull(), F.lit("null_order_id"))
    )
    return stg_payments.join(repeated, on="payment_id", how="left").select(
        "payment_id", "order_id", "payment_method", "amount", reason.alias("reason")
    )


def quarantine_payments(stg_payments: DataFrame, valid_target: str, quarantine_target: str) -> DataFrame:
    """Write valid staged payments and quarantined ones (with reason) as two tables; returns the quarantine."""
    checked = payment_check_failures(stg_payments)
    checked.where(F.col("reason").isNull()).drop("reason").write.mode("overwrite").parquet(valid_target)
    checked.where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(quarantine_target)
    return stg_payments.sparkSession.read.schema(checked.schema).parquet(quarantine_target)
