"""Change classification: the SQL statement of each query, and the diff and normalisation rules."""

import pytest
from pyspark.sql import functions as F

from compare import assert_same
from ordermart.functions.text import normalize_expression
from ordermart.operators import changes
from ordermart.plans import change_queries as cq

QUERIES = ["changed_models", "column_diff", "diff_hunks", "line_overlap", "classify_changes", "impact_requests",
           "change_set_stats", "report_coverage"]


@pytest.mark.parametrize("name", QUERIES)
def test_matches_sql_sf001(spark, sf001, name):
    assert_same(getattr(cq, name)(spark, sf001), getattr(cq, f"{name.upper()}_SQL"), sf001)


@pytest.mark.parametrize("name", QUERIES)
def test_matches_sql_odd(spark, odd, name):
    assert_same(getattr(cq, name)(spark, odd), getattr(cq, f"{name.upper()}_SQL"), odd)


def test_normalisation(spark):
    df = spark.createDataFrame([("  Sum( A )\t\n+  'X' ",), ("sum( a ) + 'x'",), ("sum( a　) + 'x'",)], ["e"])
    out = [r[0] for r in df.select(normalize_expression(F.col("e"))).collect()]
    assert out == ["sum( a ) + 'x'"] * 3


def test_hunk_headers(spark):
    text = "@@ -3 +3 @@\r\n@@ -9,2 +9,2 @@ select\r@@ -4,0 +5 @@ @@ -x +1 @@\n@@-1 +1 @@\n@@ -8,0 +9 @@"
    df = spark.createDataFrame([(1, "models/a.sql", text)], "change_id BIGINT, file_path STRING, diff_text STRING")
    rows = [tuple(r)[2:] for r in changes.diff_hunks(df).orderBy("hunk_no").collect()]
    assert rows == [(1, 3, 1, 3, 1), (2, 9, 2, 9, 2), (3, 4, 0, 5, 1), (4, 8, 0, 9, 1)]


def _classify(spark, diff_text, spans=True, head_cols=("c0", "c1"), base_cols=("c0", "c1")):
    files = spark.createDataFrame([(1, "models/m.sql")], "change_id BIGINT, file_path STRING")
    nodes = spark.createDataFrame([("model.p.m", "model", "m", "models/m.sql")],
                                  "unique_id STRING, resource_type STRING, name STRING, original_file_path STRING")
    snaps = spark.createDataFrame(
        [(1, "models/m.sql", "base", c, "src." + c) for c in base_cols]
        + [(1, "models/m.sql", "head", c, "SRC." + c) for c in head_cols],
        "change_id BIGINT, file_path STRING, side STRING, column_name STRING, expression STRING")
    span_rows = [(1, "models/m.sql", s, 1, 4) for s in ("base", "head")] if spans else []
    span_df = spark.createDataFrame(span_rows, "change_id BIGINT, file_path STRING, side STRING, start_line INT, end_line INT")
    diffs = spark.createDataFrame([(1, "models/m.sql", diff_text)] if diff_text is not None else [],
                                  "change_id BIGINT, file_path STRING, diff_text STRING")
    models = changes.changed_models(files, nodes)
    classified = changes.classify_changes(
        models, changes.column_diff(models, snaps), changes.line_overlap(diffs, span_df))
    return classified.first(), changes.impact_requests(classified).collect()


@pytest.mark.parametrize("diff,expected", [
    ("@@ -3 +3 @@", "columns_only"), ("@@ -9,2 +9,2 @@", "other_sql_only"),
    ("@@ -4,3 +4,3 @@", "both (columns + other SQL)"), (None, "undetermined"), ("", "undetermined"),
])
def test_change_types(spark, diff, expected):
    row, requests = _classify(spark, diff)
    assert row.change_type == expected
    assert [r.mode for r in requests] == ["model"]


def test_no_span_means_outside(spark):
    row, _ = _classify(spark, "@@ -3 +3 @@", spans=False)
    assert row.change_type == "other_sql_only"


def test_column_requests(spark):
    row, requests = _classify(spark, "@@ -4,3 +4,3 @@", head_cols=("c0", "c1", "c3"))
    assert row.added_columns == ["c3"] and row.change_type.startswith("both")
    assert sorted(r.request_key for r in requests) == ["model.p.m|columns|c3", "model.p.m|model|"]
    row, requests = _classify(spark, "@@ -3 +3 @@", head_cols=("c0",))
    assert row.removed_columns == ["c1"]
    assert [r.request_key for r in requests] == ["model.p.m|columns|c1"]


def test_unknown_model_file(spark):
    files = spark.createDataFrame([(1, "models/x/new_one.sql"), (1, "models/a.SQL"), (1, "models/b.sql.bak"),
                                   (1, "README.md")], "change_id BIGINT, file_path STRING")
    nodes = spark.createDataFrame([], "unique_id STRING, resource_type STRING, name STRING, original_file_path STRING")
    rows = changes.changed_models(files, nodes).collect()
    assert [(r.unique_id, r.model_name, r.in_catalog) for r in rows] == [("model.unknown.new_one", "new_one", False)]
