"""Restartable change reports that add only the change sets not yet reported.

Change sets are reported in batches; each batch is committed whole, so after a
stop a rerun neither loses nor repeats a change set.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordermart.plans.change_report import REPORT_SCHEMA, change_analysis, stage_reports
from ordermart.sources.versioned import BatchLog

PROCESSED, REPORT = "processed_change_sets", "change_report"
_IDS = T.StructType([T.StructField("change_id", T.LongType())])
CHANGE_KEYED = ("changed_files", "column_snapshots", "select_spans", "file_diffs", "impact_reports")


def run_incremental_report(spark: SparkSession, tables: dict[str, DataFrame], target: str, batch_size: int) -> DataFrame:
    """Report every change set not yet in the report table at ``target``, about ``batch_size`` at a time.

    A batch is a range of change ids.  Its reports are parsed once and stored beside the log.
    """
    log = BatchLog(spark, target)
    all_sets = tables["changed_files"].select("change_id").distinct()
    while True:
        n = log.next_batch()
        pending = all_sets.join(log.read_append(PROCESSED, _IDS), on="change_id", how="left_anti")
        share = min(1.0, batch_size / max(1, pending.count()))
        last = pending.agg(F.percentile_approx("change_id", share)).first()[0]
        if last is None:
            return log.read_append(REPORT, REPORT_SCHEMA)
        log.write(PROCESSED, n, pending.where(F.col("change_id") <= last))
        batch = spark.read.schema(_IDS).parquet(f"{target}/{PROCESSED}/n={n}")
        subset = {
            name: (df.join(batch, on="change_id", how="left_semi") if name in CHANGE_KEYED else df)
            for name, df in tables.items()
        }
        analysis = change_analysis(subset)
        names = stage_reports(analysis, f"{target}/_reports/n={n}")
        log.write(REPORT, n, analysis.report(names))
        log.commit(n, None)
