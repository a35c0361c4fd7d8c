"""Downstream impact reports: parse loose reports, merge affected items, count impacted names.

Reports come from an external lineage command, one per impact request.  Their
output may be JSON, JSON wrapped in log lines, a bare array, another shape of
object, plain text or nothing.  Malformed reports never fail a job: they get the
status ``unparsable``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermart.functions.payload import (
    ITEM_COLUMN_KEYS, ITEM_MODEL_KEYS, TOP_COLUMN_KEYS, TOP_COLUMN_LISTS, TOP_MODEL_KEYS, TOP_MODEL_LISTS,
    first_name, is_integer, is_list, is_object, is_string, own_name, parse_payload, variant_string,
)
from ordermart.functions.text import id_part, project_of, strip_space
from ordermart.session import new_run_folder
from ordermart.sources.sinks import materialize_table

REPORT_KEY = ["change_id", "request_key"]
DETAIL_NAME_LIMIT = 20


def parsed_reports(reports: DataFrame) -> DataFrame:
    """Distinct reports with status, the chosen JSON text, the payload variant and a failed command's error text."""
    parsed = reports.dropDuplicates(REPORT_KEY).select(
        *REPORT_KEY, "unique_id", "success", strip_space(F.col("output")).alias("said"), parse_payload(F.col("output")).alias("p")
    )
    status = (
        F.when(~F.col("success"), F.lit("failed"))
        .when(F.col("p.payload").isNotNull(), F.lit("ok"))
        .otherwise(F.lit("unparsable"))
    )
    ok = status == "ok"
    items = F.try_variant_get(F.col("p.payload"), "$.affected_items", "array<variant>")
    return parsed.select(
        *REPORT_KEY,
        "unique_id",
        "success",
        status.alias("status"),
        (ok & F.col("p.text").startswith("{") & items.isNotNull()).alias("has_items"),
        F.when(ok, F.col("p.text")).alias("payload_text"),
        F.when(ok, F.col("p.payload")).alias("payload"),
        F.when(~F.col("success") & (F.col("said") != ""), F.col("said")).alias("error_text"),
    )


def read_impact_reports(reports: DataFrame) -> DataFrame:
    """One row per distinct report: status ``ok``, ``failed`` or ``unparsable`` and whether it lists items."""
    return parsed_reports(reports).select(*REPORT_KEY, "unique_id", "success", "status", "has_items")


def merge_affected(parsed: DataFrame) -> DataFrame:
    """Per report and affected model: distinct sorted columns, least integer depth and rank.

    ``parsed`` is :func:`parsed_reports` output.  Items are the objects of the
    top-level ``affected_items`` list whose ``model`` is a non-blank string.
    Depth counts only when it is a JSON integer.  Rank orders a report's models
    by depth (NULL last), then model.
    """
    items = parsed.where(F.col("has_items")).select(
        *REPORT_KEY, F.explode(F.try_variant_get("payload", "$.affected_items", "array<variant>")).alias("item")
    )
    model_value = F.try_variant_get("item", "$.model", "variant")
    depth_value = F.try_variant_get("item", "$.depth", "variant")
    raw_columns = F.coalesce(
        F.try_variant_get("item", "$.columns", "array<variant>"), F.array().cast("array<variant>")
    )
    cleaned_columns = F.filter(
        F.transform(F.filter(raw_columns, is_string), lambda c: strip_space(variant_string(c))),
        lambda c: c != "",
    )
    typed = items.select(
        *REPORT_KEY,
        F.when(is_string(model_value), strip_space(variant_string(model_value))).alias("model"),
        cleaned_columns.alias("columns"),
        F.when(is_integer(depth_value), F.try_variant_get(depth_value, "$", "int")).alias("depth"),
    ).where(F.col("model").isNotNull() & (F.col("model") != ""))
    merged = typed.groupBy(*REPORT_KEY, "model").agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("columns")))).alias("columns"),
        F.min("depth").alias("depth"),
    )
    order = Window.partitionBy(*REPORT_KEY).orderBy(F.col("depth").asc_nulls_last(), F.col("model").asc())
    return merged.withColumn("rank", F.row_number().over(order).cast("int"))


def _names(rows: DataFrame, kind: str, name: Column) -> DataFrame:
    return rows.select(*REPORT_KEY, F.lit(kind).alias("kind"), name.alias("name")).where("name is not null")


def impacted_names(parsed: DataFrame, affected: DataFrame) -> DataFrame:
    """Distinct (change_id, request_key, kind, name) over every ok report.

    Names come from the merged affected items, from lists of objects at any
    depth, and from the top-level model and column lists.  A bare array report
    has no top-level lists.  Payloads are opened one nesting level at a time, each
    level a stored table, until no list or object is left.
    """
    payloads = parsed.where(F.col("status") == "ok").select(*REPORT_KEY, F.col("payload").alias("node"))
    found = [
        _names(
            payloads.select(*REPORT_KEY, F.explode(F.try_variant_get("node", f"$.{name}", "array<variant>")).alias("x")),
            kind, F.coalesce(own_name(F.col("x")), F.when(is_object(F.col("x")), first_name(F.col("x"), keys))),
        )
        for kind, names, keys in (("model", TOP_MODEL_LISTS, TOP_MODEL_KEYS), ("column", TOP_COLUMN_LISTS, TOP_COLUMN_KEYS))
        for name in names
    ]
    spark = parsed.sparkSession
    folder, depth = new_run_folder(spark, "impacted_names"), 0
    level = materialize_table(payloads, f"{folder}/level=0")
    while not level.isEmpty():
        items = F.try_variant_get("node", "$", "array<variant>")
        objects = level.where(F.size(items) > 0).where(F.forall(items, is_object)).select(*REPORT_KEY, F.explode(items).alias("x"))
        found += [
            _names(objects, kind, first_name(F.col("x"), keys))
            for kind, keys in (("model", ITEM_MODEL_KEYS), ("column", ITEM_COLUMN_KEYS))
        ]
        depth += 1
        inner = level.lateralJoin(spark.tvf.variant_explode(F.col("node").outer())).select(*REPORT_KEY, F.col("value").alias("node"))
        level = materialize_table(inner.where(is_list(F.col("node")) | is_object(F.col("node"))), f"{folder}/level={depth}")
    walked = reduce(DataFrame.unionByName, found)
    from_items = affected.select(*REPORT_KEY, F.lit("model").alias("kind"), F.col("model").alias("name")).unionByName(
        affected.select(*REPORT_KEY, F.lit("column").alias("kind"), F.explode("columns").alias("name"))
    )
    return walked.unionByName(from_items).distinct()


def impact_summary(classified: DataFrame, parsed: DataFrame, names: DataFrame) -> DataFrame:
    """Per changed model file: distinct impacted models, projects and columns over its ok reports.

    Names are first reduced per (change set, model id), so each file only joins
    the counts of its own model.  Columns count by bare name.
    """
    ok = parsed.where(F.col("status") == "ok").select(*REPORT_KEY, "unique_id")
    per_model = names.join(ok, on=REPORT_KEY, how="inner")
    is_model = F.col("kind") == "model"
    counts = per_model.groupBy("change_id", "unique_id").agg(
        F.count_distinct(F.when(is_model, F.col("name"))).alias("impacted_models"),
        F.count_distinct(F.when(is_model, project_of(F.col("name")))).alias("impacted_projects"),
        F.count_distinct(F.when(~is_model, F.col("name"))).alias("impacted_columns"),
    )
    zero = F.lit(0).cast("long")
    return classified.join(counts, on=["change_id", "unique_id"], how="left").select(
        "change_id",
        "file_path",
        "unique_id",
        "change_type",
        F.coalesce("impacted_models", zero).alias("impacted_models"),
        F.coalesce("impacted_projects", zero).alias("impacted_projects"),
        F.coalesce("impacted_columns", zero).alias("impacted_columns"),
    )


def impact_details(parsed: DataFrame, affected: DataFrame, names: DataFrame, limit: int = DETAIL_NAME_LIMIT) -> DataFrame:
    """Detail rows of each ok report.

    A report with merged items gives one ``item`` row per item, in rank order.
    Otherwise it gives its first ``limit`` model names as ``model`` rows, a
    ``more`` row counting the rest, and one ``columns`` row listing all column
    names.
    """
    ok = parsed.where(F.col("status") == "ok").select(*REPORT_KEY)
    empty = F.lit("")
    null_int = F.lit(None).cast("int")
    parts = F.split(F.col("model"), "\\.", -1)
    long_id = F.size(parts) >= 3
    item_rows = affected.select(
        *REPORT_KEY,
        F.col("rank").alias("line_no"),
        F.lit("item").alias("kind"),
        F.when(long_id, id_part(F.col("model"), 2)).otherwise(empty).alias("project"),
        F.when(long_id, id_part(F.col("model"), 3)).otherwise(F.col("model")).alias("model_name"),
        F.array_join("columns", ", ").alias("columns"),
        F.col("depth"),
        null_int.alias("remaining"),
    )
    without_items = ok.join(affected.select(*REPORT_KEY).distinct(), on=REPORT_KEY, how="left_anti")
    report_names_df = names.join(without_items, on=REPORT_KEY, how="left_semi")
    models = report_names_df.where(F.col("kind") == "model")
    by_report = Window.partitionBy(*REPORT_KEY)
    ranked = models.select(
        *REPORT_KEY,
        "name",
        F.row_number().over(by_report.orderBy("name")).alias("rn"),
        F.count(F.lit(1)).over(by_report).alias("total"),
    )
    model_rows = ranked.where(F.col("rn") <= limit).select(
        *REPORT_KEY,
        F.col("rn").cast("int").alias("line_no"),
        F.lit("model").alias("kind"),
        empty.alias("project"),
        F.col("name").alias("model_name"),
        empty.alias("columns"),
        null_int.alias("depth"),
        null_int.alias("remaining"),
    )
    more_rows = ranked.where((F.col("rn") == 1) & (F.col("total") > limit)).select(
        *REPORT_KEY,
        F.lit(limit + 1).cast("int").alias("line_no"),
        F.lit("more").alias("kind"),
        empty.alias("project"),
        empty.alias("model_name"),
        empty.alias("columns"),
        null_int.alias("depth"),
        (F.col("total") - limit).cast("int").alias("remaining"),
    )
    model_totals = models.groupBy(*REPORT_KEY).agg(F.count(F.lit(1)).alias("total"))
    column_rows = (
        report_names_df.where(F.col("kind") == "column")
        .groupBy(*REPORT_KEY)
        .agg(F.array_join(F.array_sort(F.collect_list("name")), ", ").alias("columns"))
        .join(model_totals, on=REPORT_KEY, how="left")
        .select(
            *REPORT_KEY,
            (
                F.least(F.coalesce("total", F.lit(0)), F.lit(limit))
                + F.when(F.coalesce("total", F.lit(0)) > limit, 1).otherwise(0)
                + 1
            ).cast("int").alias("line_no"),
            F.lit("columns").alias("kind"),
            empty.alias("project"),
            empty.alias("model_name"),
            F.col("columns"),
            null_int.alias("depth"),
            null_int.alias("remaining"),
        )
    )
    return item_rows.unionByName(model_rows).unionByName(more_rows).unionByName(column_rows)


def change_set_stats(files: DataFrame, models: DataFrame, requests: DataFrame, reports: DataFrame) -> DataFrame:
    """Per change set: changed files, model files, analysed models, requests and their outcomes.

    A request's outcome comes from the report with the same key (copies are one
    report): succeeded, failed, or missing when there is none.
    """
    outcome = reports.select(*REPORT_KEY, "success").dropDuplicates(REPORT_KEY)
    per_request = requests.select(*REPORT_KEY).join(outcome, on=REPORT_KEY, how="left")
    request_counts = per_request.groupBy("change_id").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("success") == F.lit(True)).alias("succeeded"),
        F.count_if(F.col("success") == F.lit(False)).alias("failed"),
        F.count_if(F.col("success").isNull()).alias("missing"),
    )
    file_counts = files.groupBy("change_id").agg(F.count(F.lit(1)).alias("changed_files"))
    model_counts = models.groupBy("change_id").agg(F.count(F.lit(1)).alias("changed_model_files"))
    zero = F.lit(0).cast("long")
    return (
        file_counts.join(model_counts, on="change_id", how="left")
        .join(request_counts, on="change_id", how="left")
        .select(
            "change_id",
            "changed_files",
            F.coalesce("changed_model_files", zero).alias("changed_model_files"),
            F.coalesce("changed_model_files", zero).alias("analyzed_models"),
            *[F.coalesce(c, zero).alias(c) for c in ("requests", "succeeded", "failed", "missing")],
        )
    )


def report_coverage(requests: DataFrame, reports: DataFrame) -> DataFrame:
    """Requests without a report, and reports that answer no derived request."""
    wanted = requests.select(*REPORT_KEY).distinct().withColumn("_requested", F.lit(True))
    answered = reports.select(*REPORT_KEY).distinct().withColumn("_reported", F.lit(True))
    both = wanted.join(answered, on=REPORT_KEY, how="full_outer")
    gap = F.when(F.col("_reported").isNull(), F.lit("request_without_report")).when(
        F.col("_requested").isNull(), F.lit("report_without_request")
    )
    return both.select(*REPORT_KEY, gap.alias("gap")).where(F.col("gap").isNotNull())


def impact_by_project(parsed: DataFrame, names: DataFrame) -> DataFrame:
    """Per change set and impacted project: distinct impacted model names in that project."""
    ok = parsed.where(F.col("status") == "ok").select(*REPORT_KEY)
    models = names.where(F.col("kind") == "model").join(ok, on=REPORT_KEY, how="left_semi")
    return (
        models.select("change_id", "name", project_of(F.col("name")).alias("project"))
        .where(F.col("project").isNotNull())
        .groupBy("change_id", "project")
        .agg(F.count_distinct("name").alias("models"))
    )
