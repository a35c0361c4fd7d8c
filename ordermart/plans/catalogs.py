"""One catalog of all projects, merged from the artifacts that each project publishes.

A project publishes all of its nodes at once, each with the nodes it depends on.  A new artifact takes
the place of the project's older one; artifacts of other projects stay as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordermart.sources.sinks import materialize_table
from ordermart.sources.versioned import BatchLog

PROJECTS, NODES = "projects", "nodes"
PUBLISHED = T.StructType().add("project", T.StringType()).add("published", T.LongType())
NODE = (
    T.StructType().add("project", T.StringType()).add("unique_id", T.StringType()).add("resource_type", T.StringType())
    .add("name", T.StringType()).add("original_file_path", T.StringType()).add("depends_on", T.ArrayType(T.StringType()))
)


def publish_artifacts(log: BatchLog, projects: DataFrame, nodes: DataFrame) -> int:
    """Publish a new artifact for each of ``projects`` (project), made of its rows in ``nodes``.

    A project without rows publishes an empty artifact.  The artifacts count from the moment that all of
    them are written.  Returns the number of the publication.
    """
    n = log.next_batch()
    published = F.lit(n).cast("long").alias("published")
    log.write(PROJECTS, n, projects.select("project", published).distinct())
    log.write(NODES, n, nodes.join(projects, "project", "left_semi").select(*NODE.names, published))
    log.commit(n, None)
    return n


def newest_nodes(log: BatchLog) -> DataFrame:
    """The nodes of each project's newest artifact."""
    newest = log.read_append(PROJECTS, PUBLISHED).groupBy("project").agg(F.max("published").alias("published"))
    stored = log.read_append(NODES, T.StructType([*NODE.fields, PUBLISHED["published"]]))
    return stored.join(newest, ["project", "published"], "left_semi").select(*NODE.names)


def merge_catalogs(log: BatchLog, target: str) -> DataFrame:
    """Write the merged catalog to ``target``: every node with its parents and children of all projects.

    Parents may be missing from the catalog; children never are, as they name their parents
    themselves.  Both lists are sorted and without repeats.
    """
    nodes = newest_nodes(log)
    children = (
        nodes.select(F.explode(F.array_distinct("depends_on")).alias("parent"), "unique_id").groupBy("parent")
        .agg(F.array_sort(F.collect_set("unique_id")).alias("children"))
    )
    none = F.array().cast("array<string>")
    merged = nodes.join(children, F.col("unique_id") == F.col("parent"), "left").select(
        "unique_id", "project", "resource_type", "name", "original_file_path",
        F.array_sort(F.array_distinct(F.coalesce("depends_on", none))).alias("parents"),
        F.coalesce("children", none).alias("children"),
    )
    return materialize_table(merged, target)
