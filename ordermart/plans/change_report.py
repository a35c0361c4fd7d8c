"""The change report job: classify changed model files and summarise their downstream impact.

``change_analysis`` wires the change operators as one lazy graph.  The job
``run_change_report`` stores the parsed reports once (JSON is parsed a single
time however many outputs read it) and writes the per-file report, the
per-change-set summary and the detail rows as tables.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordermart.operators import changes, impact
from ordermart.sources.sinks import materialize_table
from ordermart.sources.tables import CHANGE_TABLES, read_tables

_TEXT, _TEXTS, _COUNT = T.StringType(), T.ArrayType(T.StringType()), T.LongType()
REPORT_SCHEMA = T.StructType([T.StructField(name, kind) for name, kind in (
    ("change_id", _COUNT), ("file_path", _TEXT), ("unique_id", _TEXT), ("model_name", _TEXT), ("change_type", _TEXT),
    ("added_columns", _TEXTS), ("removed_columns", _TEXTS), ("modified_columns", _TEXTS),
    ("requests", _COUNT), ("impacted_models", _COUNT), ("impacted_projects", _COUNT), ("impacted_columns", _COUNT),
)])


@dataclass
class ChangeAnalysis:
    files: DataFrame
    models: DataFrame
    diff: DataFrame
    overlap: DataFrame
    classified: DataFrame
    requests: DataFrame
    reports: DataFrame
    parsed: DataFrame

    @property
    def affected(self) -> DataFrame:
        return impact.merge_affected(self.parsed)

    @property
    def names(self) -> DataFrame:
        return impact.impacted_names(self.parsed, self.affected)

    def summary(self, names: DataFrame | None = None) -> DataFrame:
        return impact.impact_summary(self.classified, self.parsed, self.names if names is None else names)

    def details(self, names: DataFrame | None = None) -> DataFrame:
        return impact.impact_details(self.parsed, self.affected, self.names if names is None else names)

    def stats(self) -> DataFrame:
        return impact.change_set_stats(self.files, self.models, self.requests, self.reports)

    def report(self, names: DataFrame | None = None) -> DataFrame:
        """One row per changed model file: its classification, request count and impact counts."""
        request_counts = self.requests.groupBy("change_id", "unique_id").agg(F.count(F.lit(1)).alias("requests"))
        summary = self.summary(names).select(
            "change_id", "file_path", "impacted_models", "impacted_projects", "impacted_columns"
        )
        joined = (
            self.classified.join(request_counts, on=["change_id", "unique_id"], how="left")
            .join(summary, on=changes.FILE_KEY, how="left")
            .withColumn("requests", F.coalesce("requests", F.lit(0).cast("long")))
        )
        return joined.select(*REPORT_SCHEMA.names)


def change_analysis(tables: dict[str, DataFrame]) -> ChangeAnalysis:
    files = tables["changed_files"]
    models = changes.changed_models(files, tables["catalog_nodes"])
    diff = changes.column_diff(models, tables["column_snapshots"])
    overlap = changes.line_overlap(tables["file_diffs"], tables["select_spans"])
    classified = changes.classify_changes(models, diff, overlap)
    requests = changes.impact_requests(classified)
    parsed = impact.parsed_reports(tables["impact_reports"])
    return ChangeAnalysis(files, models, diff, overlap, classified, requests, tables["impact_reports"], parsed)


def read_change_tables(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    # Reports may repeat a key, which JSON allows; the last one counts.
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return read_tables(spark, tables_dir, CHANGE_TABLES)


def stage_reports(analysis: ChangeAnalysis, target: str) -> DataFrame:
    """Store the parsed reports and their impacted names once; later outputs read the stored tables.

    Returns the stored names; ``analysis.parsed`` is switched to its stored copy.
    """
    analysis.parsed = materialize_table(analysis.parsed, f"{target}/_parsed_reports")
    return materialize_table(analysis.names, f"{target}/_impacted_names")


def run_change_report(spark: SparkSession, tables: dict[str, DataFrame], target: str) -> DataFrame:
    """Write the per-file report, per-change-set stats and detail rows under ``target``.

    Parsed reports and their names are stored first, so each report's JSON is
    parsed once.  Malformed reports become ``unparsable`` and fail no step.
    Returns a scan of the stored per-file report.
    """
    return run_change_outputs(spark, tables, target)["report"]


def run_change_outputs(spark: SparkSession, tables: dict[str, DataFrame], target: str) -> dict[str, DataFrame]:
    """All stored outputs of the change report job, keyed by name."""
    analysis = change_analysis(tables)
    names = stage_reports(analysis, target)
    out = {
        "report": materialize_table(analysis.report(names), f"{target}/change_report"),
        "stats": materialize_table(analysis.stats(), f"{target}/change_set_stats"),
        "details": materialize_table(analysis.details(names), f"{target}/impact_details"),
        "requests": materialize_table(analysis.requests, f"{target}/impact_requests"),
    }
    out["parsed"] = analysis.parsed
    out["names"] = names
    return out
