"""The review comment: parts of bounded size that can be read by themselves and lose no text."""

import re

import pytest

from ordermart.plans.change_report import read_change_tables, run_change_outputs
from ordermart.plans.comment import COMMENT_MARKER, comment_lines, comment_markdown


@pytest.fixture(scope="module")
def outputs(spark, sf001, tmp_path_factory):
    return run_change_outputs(spark, read_change_tables(spark, sf001), str(tmp_path_factory.mktemp("report")))


@pytest.mark.parametrize("limit", [1_000, 5_000, 60_000])
def test_parts(outputs, limit):
    parts = comment_markdown(outputs, limit).collect()
    by_set = {}
    for r in sorted(parts, key=lambda r: (r.change_id, r.part)):
        assert len(r.body) <= limit
        assert r.body.count("<details>") == r.body.count("</details>") == r.body.count("<summary>")
        assert r.body.startswith(COMMENT_MARKER)
        by_set.setdefault(r.change_id, []).append(r)
    for found in by_set.values():
        assert [(r.part, r.parts) for r in found] == [(k, len(found)) for k in range(1, len(found) + 1)]
        # No two neighbouring parts could have been one: the next begins with a piece that did not fit.
        assert all(len(a.body) + len(b.body) > limit // 2 for a, b in zip(found, found[1:]))
    texts = {k: re.sub(r"\s+", "", "".join(r.body for r in found)) for k, found in by_set.items()}
    short = [r for r in comment_lines(outputs).collect() if len(r.text) <= limit // 10]
    assert {r.change_id for r in short} == set(texts)
    assert all(re.sub(r"\s+", "", r.text) in texts[r.change_id] for r in short)


def test_text_of_a_comment(spark):
    """A made-up change set with a table of models, a failed request with markup in its error, and one unanswered."""
    texts = "array('a', 'b')"
    none = "cast(array() as array<string>)"
    outputs = {
        "stats": spark.sql("SELECT 1L change_id, 3L changed_files, 1L changed_model_files, 3L requests UNION ALL SELECT 2L, 1L, 0L, 0L"),
        "report": spark.sql(f"""SELECT 1L change_id, 'models/m.sql' file_path, 'model.p.m' unique_id, 'm' model_name, 'columns_only' change_type,
            {texts} added_columns, {none} removed_columns, {none} modified_columns, 2L impacted_models, 1L impacted_projects, 1L impacted_columns"""),
        "requests": spark.sql("SELECT 1L change_id, explode(array('r1', 'r2', 'r3')) request_key, 'model.p.m' unique_id"),
        "parsed": spark.sql("""SELECT * FROM VALUES (1L, 'r1', 'ok', NULL), (1L, 'r2', 'failed', 'no <details>
exit 1') t(change_id, request_key, status, error_text)"""),
        "details": spark.sql("""SELECT * FROM VALUES (1L, 'r1', 1, 'item', 'q', 'x|y', 'c', 1, NULL), (1L, 'r1', 2, 'item', '', 'z', '', NULL, NULL)
            t(change_id, request_key, line_no, kind, project, model_name, columns, depth, remaining)"""),
    }
    found = {r.change_id: r.body for r in comment_markdown(outputs).collect()}
    assert found[2].endswith("Impact requests: 0\n\nNo model SQL files changed.")
    assert found[1] == """<!-- model-change-impact-report -->
## Model change impact

Changed files: 3
Changed model files: 1
Impact requests: 3

| File | Models impacted | Projects impacted | Columns impacted |
| :- | -: | -: | -: |
| models/m.sql | **2** | **1** | **1** |

<details>
<summary>models/m.sql | 2 models | 1 projects | 1 columns</summary>

### models/m.sql
- Model: `m`
- Model id: `model.p.m`
- Type of change: **columns_only**
- Column changes:
  - Added: a, b
- Impact of `r1`: ok

  | Project | Model | Columns | Depth |
  | :- | :- | :- | -: |
  | q | x\\|y | c | 1 |
  |  | z |  | unknown |
- Impact of `r2`: failed
  - Error: no &lt;details>
    exit 1
- Impact of `r3`: not reported

</details>"""
