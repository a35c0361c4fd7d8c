"""Change classification: which model files a change set touches, and how.

Every change-side table carries a ``change_id``, which is part of every key, so
one run analyses any number of change sets.  Column snapshots, select-list spans
and diffs arrive as tables; nothing here parses SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.functions.diffs import hunks
from ordermart.functions.text import file_stem, normalize_expression

FILE_KEY = ["change_id", "file_path"]

# Change types, as reported.
BOTH = "both (columns + other SQL)"
COLUMNS_ONLY = "columns_only"
OTHER_SQL_ONLY = "other_sql_only"
UNDETERMINED = "undetermined"


def is_model_file(path) -> F.Column:
    """SQL files under ``models/``; the suffix test is case-sensitive."""
    return path.startswith("models/") & path.endswith(".sql")


def changed_models(files: DataFrame, nodes: DataFrame) -> DataFrame:
    """Changed model files with the catalog model each one maps to.

    When several catalog models share the path, the smallest id wins.  A file
    without a catalog model gets ``model.unknown.<stem>`` and its stem as name.
    """
    model_files = files.where(is_model_file(F.col("file_path"))).select(*FILE_KEY)
    by_path = (
        nodes.where(F.col("resource_type") == "model")
        .groupBy(F.col("original_file_path").alias("file_path"))
        .agg(F.min(F.struct("unique_id", "name")).alias("node"))
    )
    stem = file_stem(F.col("file_path"))
    return model_files.join(by_path, on="file_path", how="left").select(
        "change_id",
        "file_path",
        F.coalesce(F.col("node.unique_id"), F.concat(F.lit("model.unknown."), stem)).alias("unique_id"),
        F.coalesce(F.col("node.name"), stem).alias("model_name"),
        F.col("node").isNotNull().alias("in_catalog"),
    )


def column_diff(models: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Added, removed and modified select-list columns of each changed model file.

    ``models`` holds the changed model files (``changed_models``).  A side
    without snapshot rows is empty, so a new file has all its columns added.
    Expressions are compared after :func:`normalize_expression`; names compare
    exactly.  Each list is distinct and sorted in code-point order.
    """
    keys = models.select(*FILE_KEY).distinct()
    snaps = (
        snapshots.dropDuplicates(FILE_KEY + ["side", "column_name"])
        .join(keys, on=FILE_KEY, how="left_semi")
        .select(*FILE_KEY, "side", "column_name", normalize_expression(F.col("expression")).alias("expr"))
    )
    base = snaps.where(F.col("side") == "base").select(*FILE_KEY, "column_name", F.col("expr").alias("base_expr"))
    head = snaps.where(F.col("side") == "head").select(*FILE_KEY, "column_name", F.col("expr").alias("head_expr"))
    both = base.join(head, on=FILE_KEY + ["column_name"], how="full_outer")
    name = F.col("column_name")
    in_base, in_head = F.col("base_expr").isNotNull(), F.col("head_expr").isNotNull()
    lists = both.groupBy(*FILE_KEY).agg(
        F.array_sort(F.collect_set(F.when(in_head & ~in_base, name))).alias("added"),
        F.array_sort(F.collect_set(F.when(in_base & ~in_head, name))).alias("removed"),
        F.array_sort(
            F.collect_set(F.when(in_base & in_head & (F.col("base_expr") != F.col("head_expr")), name))
        ).alias("modified"),
    )
    empty = F.array().cast("array<string>")
    return keys.join(lists, on=FILE_KEY, how="left").select(
        *FILE_KEY,
        F.coalesce("added", empty).alias("added"),
        F.coalesce("removed", empty).alias("removed"),
        F.coalesce("modified", empty).alias("modified"),
    )


def diff_hunks(diffs: DataFrame) -> DataFrame:
    """One row per well-formed hunk header of each diff, numbered from 1 in text order."""
    return diffs.select(*FILE_KEY, F.posexplode(hunks(F.col("diff_text"))).alias("pos", "h")).select(
        *FILE_KEY,
        (F.col("pos") + 1).cast("int").alias("hunk_no"),
        F.col("h.base_start").alias("base_start"),
        F.col("h.base_len").alias("base_len"),
        F.col("h.head_start").alias("head_start"),
        F.col("h.head_len").alias("head_len"),
    )


def _side_flags(hunk_list, side: str, start, end):
    """(inside, outside) for one side: changed line ranges against the inclusive span."""

    def first(h):
        return h[f"{side}_start"].cast("long")

    def last(h):
        return first(h) + h[f"{side}_len"].cast("long") - 1

    def changed(h):
        return h[f"{side}_len"] > 0

    # greatest and least skip NULLs, so a missing span is tested explicitly.
    inside = F.exists(
        hunk_list,
        lambda h: changed(h) & start.isNotNull() & (F.greatest(first(h), start) <= F.least(last(h), end)),
    )
    outside = F.exists(
        hunk_list, lambda h: changed(h) & (start.isNull() | (first(h) < start) | (last(h) > end))
    )
    return F.coalesce(inside, F.lit(False)), F.coalesce(outside, F.lit(False))


def line_overlap(diffs: DataFrame, spans: DataFrame) -> DataFrame:
    """Per file diff: whether changed base and head lines fall inside or outside the select list.

    Ranges are compared by their ends; lines are never expanded one by one.
    Without a span on a side, every changed line of that side is outside.
    """
    side_spans = (
        spans.dropDuplicates(FILE_KEY + ["side"])
        .groupBy(*FILE_KEY)
        .agg(
            F.max(F.when(F.col("side") == "base", F.struct("start_line", "end_line"))).alias("base_span"),
            F.max(F.when(F.col("side") == "head", F.struct("start_line", "end_line"))).alias("head_span"),
        )
    )
    with_spans = diffs.select(*FILE_KEY, hunks(F.col("diff_text")).alias("hunks")).join(
        side_spans, on=FILE_KEY, how="left"
    )
    base_in, base_out = _side_flags(
        F.col("hunks"), "base", F.col("base_span.start_line").cast("long"), F.col("base_span.end_line").cast("long")
    )
    head_in, head_out = _side_flags(
        F.col("hunks"), "head", F.col("head_span.start_line").cast("long"), F.col("head_span.end_line").cast("long")
    )
    return with_spans.select(
        *FILE_KEY,
        base_in.alias("base_inside"),
        base_out.alias("base_outside"),
        head_in.alias("head_inside"),
        head_out.alias("head_outside"),
    )


def classify_changes(models: DataFrame, diff: DataFrame, overlap: DataFrame) -> DataFrame:
    """Labels each changed model file a column change, another SQL change, both, or undetermined.

    A changed line inside a select list makes a column change even when no
    column list differs.  A file without a diff has no changed lines.
    """
    joined = models.join(diff, on=FILE_KEY, how="left").join(overlap, on=FILE_KEY, how="left")

    def flag(name: str):
        return F.coalesce(F.col(name), F.lit(False))

    column_change = (
        (F.size("added") > 0) | (F.size("removed") > 0) | (F.size("modified") > 0)
        | flag("base_inside") | flag("head_inside")
    )
    other_change = flag("base_outside") | flag("head_outside")
    change_type = (
        F.when(column_change & other_change, F.lit(BOTH))
        .when(column_change, F.lit(COLUMNS_ONLY))
        .when(other_change, F.lit(OTHER_SQL_ONLY))
        .otherwise(F.lit(UNDETERMINED))
    )
    return joined.select(
        *FILE_KEY,
        "unique_id",
        "model_name",
        change_type.alias("change_type"),
        F.col("added").alias("added_columns"),
        F.col("removed").alias("removed_columns"),
        F.col("modified").alias("modified_columns"),
    )


def impact_requests(classified: DataFrame) -> DataFrame:
    """Unique model-level and column-level impact requests per change set.

    A column request is made for ``columns_only`` and ``both`` when some column
    changed; a model request in every other case, and also for ``both``.  When
    several files of a change set give one request key, the smallest path wins.
    """
    changed = F.array_sort(
        F.array_distinct(F.concat("added_columns", "removed_columns", "modified_columns"))
    )
    has_cols = F.size(changed) > 0
    ctype = F.col("change_type")
    wants_columns = ctype.isin(COLUMNS_ONLY, BOTH) & has_cols
    wants_model = ~((ctype == COLUMNS_ONLY) & has_cols)
    empty = F.array().cast("array<string>")
    options = F.array(
        F.when(wants_model, F.struct(F.lit("model").alias("mode"), empty.alias("columns"))),
        F.when(wants_columns, F.struct(F.lit("columns").alias("mode"), changed.alias("columns"))),
    )
    exploded = classified.select(
        "change_id", "file_path", "unique_id", F.explode(F.filter(options, lambda o: o.isNotNull())).alias("r")
    ).select(
        "change_id",
        F.concat_ws("|", F.col("unique_id"), F.col("r.mode"), F.array_join(F.col("r.columns"), ",")).alias(
            "request_key"
        ),
        "unique_id",
        "file_path",
        F.col("r.mode").alias("mode"),
        F.col("r.columns").alias("columns"),
    )
    return exploded.groupBy("change_id", "request_key").agg(
        F.min(F.struct("file_path", "unique_id", "mode", "columns")).alias("r")
    ).select(
        "change_id", "request_key", "r.unique_id", "r.file_path", "r.mode", "r.columns"
    )
