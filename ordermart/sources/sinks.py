"""Sinks: marts stored as tables replaced in full, and models published as views."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ordermart.session import write_parquet


def materialize_table(df: DataFrame, target: str, partition_by: list[str] | None = None) -> DataFrame:
    """Replace the Parquet table at ``target`` in full with ``df`` and return a scan of it.

    Overwrite commits through Spark's output committer, so a rerun after a failed
    run replaces any partial output.  Reading the stored table back cuts the
    lineage: later models read files, not the plan that produced them.
    """
    write_parquet(df, target, "overwrite", partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(target)


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Expose ``df`` under ``name`` without storing rows; returns a scan of the view."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)
