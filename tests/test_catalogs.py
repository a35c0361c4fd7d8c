"""Catalogs of several projects: merging what they publish, and the columns of a build."""

from ordermart.plans import shop, shop_queries
from ordermart.plans.catalogs import merge_catalogs, publish_artifacts
from ordermart.sources.versioned import BatchLog

NODES = "project string, unique_id string, depends_on array<string>, resource_type string, name string, original_file_path string"


def catalog(log, target):
    return {r.unique_id: (r.project, r.parents, r.children) for r in merge_catalogs(log, target).collect()}


def test_newer_artifact_replaces_older(spark, scratch):
    """Made-up projects p, q and the empty one; p then publishes again, and q at last publishes nothing."""

    def publish(projects, rows):
        nodes = spark.createDataFrame([(*r, "model", r[1], f"models/{r[1]}.sql") for r in rows], NODES)
        return publish_artifacts(log, spark.createDataFrame([(p,) for p in projects], "project string"), nodes)

    log = BatchLog(spark, f"{scratch}/artifacts")
    p, q = [("p", "m.p.a", []), ("p", "m.p.b", ["m.p.a", "m.p.a", "m.p.b", "gone"])], [("q", "m.q.c", ["m.p.b", "m.p.a"]), ("", "plain", None)]
    publish(["p", "q", ""], p + q)
    first = catalog(log, f"{scratch}/first")
    assert first == {
        "m.p.a": ("p", [], ["m.p.b", "m.q.c"]), "m.p.b": ("p", ["gone", "m.p.a", "m.p.b"], ["m.p.b", "m.q.c"]),
        "m.q.c": ("q", ["m.p.a", "m.p.b"], []), "plain": ("", [], []),
    }
    # Rows of a project that publishes nothing now are left out.
    publish(["p"], [("p", "m.p.a", ["m.q.c"]), ("q", "m.q.new", [])])
    second = catalog(log, f"{scratch}/second")
    assert second == {
        "m.p.a": ("p", ["m.q.c"], ["m.q.c"]), "m.q.c": ("q", ["m.p.a", "m.p.b"], ["m.p.a"]), "plain": ("", [], []),
    }
    publish(["q"], [])
    assert catalog(log, f"{scratch}/third") == {"m.p.a": ("p", ["m.q.c"], []), "plain": ("", [], [])}


def test_stopped_publication_does_not_count(spark, scratch):
    log = BatchLog(spark, f"{scratch}/artifacts")
    projects = spark.createDataFrame([("p",)], "project string")
    rows = [spark.createDataFrame([("p", f"m.p.{x}", [], "model", x, x)], NODES) for x in "ab"]
    publish_artifacts(log, projects, rows[0])
    commit, log.commit = log.commit, lambda n, mark: None
    publish_artifacts(log, projects, rows[1])
    assert list(catalog(log, f"{scratch}/before")) == ["m.p.a"]
    log.commit = commit
    publish_artifacts(log, projects, rows[1])
    assert list(catalog(log, f"{scratch}/after")) == ["m.p.b"]


def test_columns_of_a_build(spark, odd):
    """The stored figures of every column are those of its model, read in plain Python."""
    found = {(r.model, r.column_name): tuple(r)[2:] for r in shop_queries.docs_catalog(spark, odd).collect()}
    assert len(found) == 68
    counts = {r.model: r.row_count for r in shop_queries.shop_build(spark, odd).collect()}
    for name in shop.MODELS:
        model = spark.table(f"docs_catalog__{name}") if shop.materialization(name) == "view" else None
        for at, field in enumerate(model.schema if model else (), 1):
            values = [r[0] for r in model.select(field.name).collect()]
            known = [v for v in values if v is not None]
            distinct = None if field.dataType.simpleString() == "double" else len(set(known))
            assert found[name, field.name] == (at, field.dataType.simpleString(), len(values), len(values) - len(known), distinct)
    assert all(f[2] == counts[name] for (name, _), f in found.items())


def test_columns_of_odd_models(spark):
    """Empty text is a value, case counts, and a model without rows keeps its columns."""
    rows = spark.createDataFrame([("", 1.0), ("a", 1.0), ("A", None), ("a", 2.0), (None, 2.0)], "text string, share double")
    found = {tuple(r)[:3]: tuple(r)[4:] for r in shop.column_catalog({"some": rows, "none": rows.limit(0)}).collect()}
    assert found == {
        ("some", "text", 1): (5, 1, 3), ("some", "share", 2): (5, 1, None), ("none", "text", 1): (0, 0, 0), ("none", "share", 2): (0, 0, None),
    }
