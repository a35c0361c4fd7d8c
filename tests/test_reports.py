"""Impact reports of every shape, with the rows that each should give written out by hand."""

import pytest

from ordermart.operators import impact

# Made-up command outputs: (request, success, output), expected status and whether items are listed,
# merged items as (model, columns, depth, rank), and all model and column names.
SHAPES = [
    (
        ("in log lines", True, 'INFO start\n{"affected_items": [{"model": " m.p.a ", "columns": ["b", " a ", 3, ""], "depth": 3},'
         ' {"model": "m.p.a", "depth": null}, {"model": "m.p.b", "depth": 1}, {"model": 5}]}\nINFO done'),
        "ok", True, [("m.p.b", [], 1, 1), ("m.p.a", ["a", "b"], 3, 2)], {"m.p.a", "m.p.b"}, {"a", "b"},
    ),
    (
        ("bare list", True, '[{"name": "model.q.x"}, {"unique_id": "model.q.y", "column": "c1"}]'),
        "ok", False, [], {"model.q.x", "model.q.y"}, {"c1"},
    ),
    (("plain text", True, "lineage command finished without output"), "unparsable", False, [], set(), set()),
    (("empty", True, ""), "unparsable", False, [], set(), set()),
    (("null", True, None), "unparsable", False, [], set(), set()),
    (("failed", False, '{"affected_items": []}'), "failed", False, [], set(), set()),
    (
        ("nested", True, '{"result": {"nodes": [{"node": "model.r.z", "target_column": "t"}]}, "columns": [{"name": "x"}]}'),
        "ok", False, [], {"model.r.z", "x"}, {"t", "x"},
    ),
    (
        ("top-level lists", True, '{"models": ["m.p.a", " ", 4, {"name": "m.p.b"}], "impacted_columns": ["k", {"column_name": "l"}]}'),
        "ok", False, [], {"m.p.a", "m.p.b"}, {"k", "l"},
    ),
    (
        ("first value that says anything", True, '{"a": [[{"unique_id": 0, "model": "", "name": "m.p.c", "column": false, "column_name": "d"}]]}'),
        "ok", False, [], {"m.p.c"}, {"d"},
    ),
    (
        ("a list with other things", True, '{"a": [{"name": "m.p.a"}, 3], "b": [{"unique_id": 7, "name": "m.p.b"}]}'),
        "ok", False, [], set(), set(),
    ),
    (
        ("depths that are no integers", True, '{"affected_items": [{"model": "m.p.b", "depth": true}, {"model": "m.p.c", "depth": 2.5}]}'),
        "ok", True, [("m.p.b", [], None, 1), ("m.p.c", [], None, 2)], {"m.p.b", "m.p.c"}, set(),
    ),
    (("log line of JSON first", True, '{"level": "info"}\n{"affected_items": [{"model": "m.p.a"}]}'), "ok", False, [], {"m.p.a"}, set()),
    (
        ("list after a log line of JSON", True, '{"level": "info"}\n["x", {"models": []}]'),
        "ok", False, [], set(), set(),
    ),
    (("text after it", True, '{"models": ["m.p.a"]} done'), "ok", False, [], {"m.p.a"}, set()),
    (("a stray bracket", True, '{"models": ["m.p.a"]}}'), "ok", False, [], set(), set()),
    (("a key twice", True, '{"models": ["m.p.a"], "models": ["m.p.b"]}'), "ok", False, [], {"m.p.b"}, set()),
]


@pytest.fixture(scope="module")
def reports(spark):
    rows = [(1, key, "model.p.a", ok, output) for (key, ok, output), *_ in SHAPES]
    schema = "change_id BIGINT, request_key STRING, unique_id STRING, success BOOLEAN, output STRING"
    return spark.createDataFrame(rows + rows[:2], schema)


def test_status(reports):
    found = {r.request_key: (r.status, r.has_items) for r in impact.read_impact_reports(reports).collect()}
    assert found == {key: (status, items) for (key, _, _), status, items, *_ in SHAPES}


def test_merged_items(reports):
    found = {(r.request_key, r.model, tuple(r.columns), r.depth, r.rank) for r in impact.merge_affected(impact.parsed_reports(reports)).collect()}
    assert found == {(s[0][0], m, tuple(c), d, k) for s in SHAPES for m, c, d, k in s[3]}


def test_names(reports):
    parsed = impact.parsed_reports(reports)
    found = {(r.request_key, r.kind, r.name) for r in impact.impacted_names(parsed, impact.merge_affected(parsed)).collect()}
    expected = {(s[0][0], "model", name) for s in SHAPES for name in s[4]}
    assert found == expected | {(s[0][0], "column", name) for s in SHAPES for name in s[5]}
