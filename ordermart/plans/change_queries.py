"""Change-impact queries over a folder of tables, each a function of (spark, tables_dir).

The ``*_SQL`` constants state the relational ones in plain SQL (DuckDB dialect);
the tests compare the two.  Reports with loose JSON are tested against a
direct Python reading of the same rules instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordermart.operators import changes, impact
from ordermart.plans.change_report import (
    change_analysis, read_change_tables, run_change_outputs, run_change_report, stage_reports,
)
from ordermart.session import new_run_folder
from ordermart.sources.sinks import materialize_table
from ordermart.sources.tables import read_table


def _analysis(spark, tables_dir):
    return change_analysis(read_change_tables(spark, tables_dir))


def changed_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _analysis(spark, tables_dir).models


def column_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _analysis(spark, tables_dir).diff


def diff_hunks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return changes.diff_hunks(read_table(spark, tables_dir, "file_diffs"))


def line_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    return changes.line_overlap(read_table(spark, tables_dir, "file_diffs"), read_table(spark, tables_dir, "select_spans"))


def classify_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _analysis(spark, tables_dir).classified


def impact_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _analysis(spark, tables_dir).requests


def _parsed(spark, tables_dir, job):
    """Parsed reports stored once for the run, so the JSON is parsed a single time."""
    parsed = impact.parsed_reports(read_table(spark, tables_dir, "impact_reports"))
    return materialize_table(parsed, f"{new_run_folder(spark, job)}/parsed_reports")


def read_impact_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return impact.read_impact_reports(read_table(spark, tables_dir, "impact_reports"))


def merge_affected(spark: SparkSession, tables_dir: str) -> DataFrame:
    return impact.merge_affected(_parsed(spark, tables_dir, "merge_affected"))


def _names(spark, tables_dir, job):
    parsed = _parsed(spark, tables_dir, job)
    affected = materialize_table(impact.merge_affected(parsed), f"{new_run_folder(spark, job)}/affected")
    return parsed, affected, impact.impacted_names(parsed, affected)


def impacted_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _names(spark, tables_dir, "impacted_names")[2]


def impact_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    analysis = _analysis(spark, tables_dir)
    names = stage_reports(analysis, new_run_folder(spark, "impact_summary"))
    return analysis.summary(names)


def impact_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    parsed, affected, names = _names(spark, tables_dir, "impact_details")
    return impact.impact_details(parsed, affected, names)


def impact_by_project(spark: SparkSession, tables_dir: str) -> DataFrame:
    parsed, _, names = _names(spark, tables_dir, "impact_by_project")
    return impact.impact_by_project(parsed, names)


def change_set_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _analysis(spark, tables_dir).stats()


def report_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    analysis = _analysis(spark, tables_dir)
    return impact.report_coverage(analysis.requests, analysis.reports)


def pr_change_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole change report job; returns the stored per-file report."""
    return run_change_report(spark, read_change_tables(spark, tables_dir), new_run_folder(spark, "pr_change_report"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

# White space as in the library: Unicode White_Space plus U+001C..U+001F.
_WS = "[\\t\\n\\x{0B}\\f\\r\\x{1C}-\\x{1F} \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]"

_MODELS_CTE = """
model_files AS (
  SELECT change_id, file_path FROM changed_files
  WHERE starts_with(file_path, 'models/') AND ends_with(file_path, '.sql')),
by_path AS (
  SELECT original_file_path, min(unique_id) AS unique_id FROM catalog_nodes
  WHERE resource_type = 'model' GROUP BY original_file_path),
models AS (
  SELECT f.change_id, f.file_path,
    coalesce(b.unique_id, 'model.unknown.' || regexp_replace(regexp_extract(f.file_path, '[^/]*$'), '\\.sql$', '')) AS unique_id,
    coalesce(n.name, regexp_replace(regexp_extract(f.file_path, '[^/]*$'), '\\.sql$', '')) AS model_name,
    b.unique_id IS NOT NULL AS in_catalog
  FROM model_files f
  LEFT JOIN by_path b ON b.original_file_path = f.file_path
  LEFT JOIN catalog_nodes n ON n.unique_id = b.unique_id)"""

_DIFF_CTE = _MODELS_CTE + f""",
snaps AS (
  SELECT DISTINCT s.change_id, s.file_path, s.side, s.column_name,
    lower(regexp_replace(regexp_replace(s.expression, '^{_WS}+|{_WS}+$', '', 'g'), '{_WS}+', ' ', 'g')) AS expr
  FROM column_snapshots s SEMI JOIN models m ON s.change_id = m.change_id AND s.file_path = m.file_path),
base AS (SELECT * FROM snaps WHERE side = 'base'),
head AS (SELECT * FROM snaps WHERE side = 'head'),
pairs AS (
  SELECT coalesce(b.change_id, h.change_id) AS change_id, coalesce(b.file_path, h.file_path) AS file_path,
         coalesce(b.column_name, h.column_name) AS column_name, b.expr AS base_expr, h.expr AS head_expr
  FROM base b FULL OUTER JOIN head h
    ON b.change_id = h.change_id AND b.file_path = h.file_path AND b.column_name = h.column_name),
lists AS (
  SELECT change_id, file_path,
    list_sort(list(DISTINCT column_name) FILTER (WHERE base_expr IS NULL)) AS added,
    list_sort(list(DISTINCT column_name) FILTER (WHERE head_expr IS NULL)) AS removed,
    list_sort(list(DISTINCT column_name) FILTER (WHERE base_expr IS NOT NULL AND head_expr IS NOT NULL
                                            AND base_expr <> head_expr)) AS modified
  FROM pairs GROUP BY change_id, file_path),
diff AS (
  SELECT m.change_id, m.file_path,
    coalesce(l.added, []::VARCHAR[]) AS added, coalesce(l.removed, []::VARCHAR[]) AS removed,
    coalesce(l.modified, []::VARCHAR[]) AS modified
  FROM (SELECT DISTINCT change_id, file_path FROM models) m
  LEFT JOIN lists l ON l.change_id = m.change_id AND l.file_path = m.file_path)"""

_HUNK = f"^@@{_WS}+-([0-9]+)(?:,([0-9]+))?{_WS}+\\+([0-9]+)(?:,([0-9]+))?{_WS}+@@"
_LINE_BREAK = "\\r\\n|[\\n\\r\\x{0B}\\f\\x{1C}\\x{1D}\\x{1E}\\x{85}\\x{2028}\\x{2029}]"

_HUNKS_CTE = f"""
lines AS (
  SELECT change_id, file_path, unnest(regexp_split_to_array(diff_text, '{_LINE_BREAK}')) AS line,
         generate_subscripts(regexp_split_to_array(diff_text, '{_LINE_BREAK}'), 1) AS line_no
  FROM file_diffs),
headers AS (
  SELECT change_id, file_path, line_no, regexp_extract(line, '{_HUNK}', ['a', 'b', 'c', 'd']) AS g
  FROM lines WHERE regexp_matches(line, '{_HUNK}')),
hunks AS (
  SELECT change_id, file_path,
    row_number() OVER (PARTITION BY change_id, file_path ORDER BY line_no)::INTEGER AS hunk_no,
    TRY_CAST(g.a AS INTEGER) AS base_start,
    CASE WHEN g.b = '' THEN 1 ELSE TRY_CAST(g.b AS INTEGER) END AS base_len,
    TRY_CAST(g.c AS INTEGER) AS head_start,
    CASE WHEN g.d = '' THEN 1 ELSE TRY_CAST(g.d AS INTEGER) END AS head_len
  FROM headers)"""

_OVERLAP_CTE = _HUNKS_CTE + """,
spans AS (SELECT DISTINCT change_id, file_path, side, start_line, end_line FROM select_spans),
flags AS (
  SELECT d.change_id, d.file_path,
    coalesce(bool_or(h.base_len > 0 AND bs.start_line IS NOT NULL AND greatest(h.base_start, bs.start_line) <= least(h.base_start + h.base_len - 1, bs.end_line)), false) AS base_inside,
    coalesce(bool_or(h.base_len > 0 AND (bs.start_line IS NULL OR h.base_start < bs.start_line OR h.base_start + h.base_len - 1 > bs.end_line)), false) AS base_outside,
    coalesce(bool_or(h.head_len > 0 AND hs.start_line IS NOT NULL AND greatest(h.head_start, hs.start_line) <= least(h.head_start + h.head_len - 1, hs.end_line)), false) AS head_inside,
    coalesce(bool_or(h.head_len > 0 AND (hs.start_line IS NULL OR h.head_start < hs.start_line OR h.head_start + h.head_len - 1 > hs.end_line)), false) AS head_outside
  FROM file_diffs d
  LEFT JOIN hunks h ON h.change_id = d.change_id AND h.file_path = d.file_path
  LEFT JOIN spans bs ON bs.change_id = d.change_id AND bs.file_path = d.file_path AND bs.side = 'base'
  LEFT JOIN spans hs ON hs.change_id = d.change_id AND hs.file_path = d.file_path AND hs.side = 'head'
  GROUP BY d.change_id, d.file_path)"""

_CLASSIFY_CTE = _DIFF_CTE + "," + _OVERLAP_CTE + """,
classified AS (
  SELECT m.change_id, m.file_path, m.unique_id, m.model_name,
    CASE
      WHEN (len(d.added) > 0 OR len(d.removed) > 0 OR len(d.modified) > 0 OR coalesce(f.base_inside, false) OR coalesce(f.head_inside, false))
       AND (coalesce(f.base_outside, false) OR coalesce(f.head_outside, false)) THEN 'both (columns + other SQL)'
      WHEN (len(d.added) > 0 OR len(d.removed) > 0 OR len(d.modified) > 0 OR coalesce(f.base_inside, false) OR coalesce(f.head_inside, false)) THEN 'columns_only'
      WHEN (coalesce(f.base_outside, false) OR coalesce(f.head_outside, false)) THEN 'other_sql_only'
      ELSE 'undetermined' END AS change_type,
    d.added AS added_columns, d.removed AS removed_columns, d.modified AS modified_columns
  FROM models m
  LEFT JOIN diff d ON d.change_id = m.change_id AND d.file_path = m.file_path
  LEFT JOIN flags f ON f.change_id = m.change_id AND f.file_path = m.file_path),
req_all AS (
  SELECT change_id, file_path, unique_id, change_type,
         list_sort(list_distinct(list_concat(added_columns, removed_columns, modified_columns))) AS changed
  FROM classified),
req_rows AS (
  SELECT change_id, file_path, unique_id, 'model' AS mode, []::VARCHAR[] AS columns FROM req_all
  WHERE NOT (change_type = 'columns_only' AND len(changed) > 0)
  UNION ALL
  SELECT change_id, file_path, unique_id, 'columns', changed FROM req_all
  WHERE change_type IN ('columns_only', 'both (columns + other SQL)') AND len(changed) > 0),
requests AS (
  SELECT change_id, unique_id || '|' || mode || '|' || array_to_string(columns, ',') AS request_key,
         min(unique_id) AS unique_id, min(file_path) AS file_path, min(mode) AS mode, min(columns) AS columns
  FROM req_rows GROUP BY ALL)"""

CHANGED_MODELS_SQL = f"WITH {_MODELS_CTE} SELECT * FROM models"
COLUMN_DIFF_SQL = f"WITH {_DIFF_CTE} SELECT * FROM diff"
DIFF_HUNKS_SQL = f"WITH {_HUNKS_CTE} SELECT * FROM hunks"
LINE_OVERLAP_SQL = f"WITH {_OVERLAP_CTE} SELECT * FROM flags"
CLASSIFY_CHANGES_SQL = f"WITH {_CLASSIFY_CTE} SELECT * FROM classified"
IMPACT_REQUESTS_SQL = f"WITH {_CLASSIFY_CTE} SELECT * FROM requests"
CHANGE_SET_STATS_SQL = f"""WITH {_CLASSIFY_CTE},
outcome AS (SELECT DISTINCT change_id, request_key, success FROM impact_reports),
req AS (
  SELECT r.change_id, count(*) AS requests,
    count(*) FILTER (WHERE o.success) AS succeeded,
    count(*) FILTER (WHERE NOT o.success) AS failed,
    count(*) FILTER (WHERE o.success IS NULL) AS missing
  FROM requests r LEFT JOIN outcome o ON o.change_id = r.change_id AND o.request_key = r.request_key
  GROUP BY r.change_id),
fc AS (SELECT change_id, count(*) AS changed_files FROM changed_files GROUP BY change_id),
mc AS (SELECT change_id, count(*) AS n FROM models GROUP BY change_id)
SELECT fc.change_id, fc.changed_files, coalesce(mc.n, 0) AS changed_model_files, coalesce(mc.n, 0) AS analyzed_models,
  coalesce(req.requests, 0) AS requests, coalesce(req.succeeded, 0) AS succeeded,
  coalesce(req.failed, 0) AS failed, coalesce(req.missing, 0) AS missing
FROM fc LEFT JOIN mc ON mc.change_id = fc.change_id LEFT JOIN req ON req.change_id = fc.change_id"""
REPORT_COVERAGE_SQL = f"""WITH {_CLASSIFY_CTE},
w AS (SELECT DISTINCT change_id, request_key FROM requests),
r AS (SELECT DISTINCT change_id, request_key FROM impact_reports)
SELECT change_id, request_key, 'request_without_report' AS gap FROM (SELECT * FROM w EXCEPT SELECT * FROM r)
UNION ALL
SELECT change_id, request_key, 'report_without_request' FROM (SELECT * FROM r EXCEPT SELECT * FROM w)"""


def change_comment_markdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each change set's review comment as Markdown parts under the comment size limit."""
    from ordermart.plans.comment import comment_markdown

    outputs = run_change_outputs(spark, read_change_tables(spark, tables_dir), new_run_folder(spark, "comment"))
    return comment_markdown(outputs)
