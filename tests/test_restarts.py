"""Streams over folders of part files, and jobs stopped between writing and committing a batch."""

import os

import pytest

from compare import multiset
from ordermart.plans import stream_queries
from ordermart.session import checkpoint_root
from ordermart.sources.versioned import BatchLog

STREAMS = ("streaming_orders_upsert", "streaming_payments_by_method", "streaming_change_set_stats")


@pytest.fixture(scope="module")
def as_folders(spark, data_root, tmp_path_factory):
    """The smallest tables, each as a folder of several part files."""
    target = str(tmp_path_factory.mktemp("tables"))
    for table in ("raw_orders", "raw_payments", "impact_reports"):
        source = os.path.join(data_root, "sf0.001", f"{table}.parquet")
        spark.read.parquet(source).repartition(3).write.parquet(f"{target}/{table}.parquet")
    return target


@pytest.mark.parametrize("name", STREAMS)
def test_stream_reads_all_part_files(spark, data_root, as_folders, name):
    query = getattr(stream_queries, name)
    single = query(spark, os.path.join(data_root, "sf0.001")).collect()
    assert single and multiset(query(spark, as_folders).collect()) == multiset(single)


@pytest.mark.parametrize("stop_at", [1, 2])
def test_batch_written_again_after_a_stop(spark, scratch, stop_at):
    """The rerun of a batch reads the table that its own left-over part lies in."""
    schema = spark.range(0).schema

    def advance(stop: bool) -> None:
        log = BatchLog(spark, scratch)
        n = log.next_batch()
        old = log.read_bucketed("t", schema)
        log.write("t", n, old.union(spark.range(n, n + 1)), bucket_by="id", buckets=1)
        if not stop:
            log.commit(n, None)

    for n in (1, 2, 3):
        if n == stop_at:
            advance(stop=True)
        advance(stop=False)
    assert sorted(r.id for r in BatchLog(spark, scratch).read_bucketed("t", schema).collect()) == [1, 2, 3]


def test_cluster_needs_a_shared_folder():
    class Context:
        master = "spark://host:7077"

        def getCheckpointDir(self):
            return None

        def getConf(self):
            return {}

    class Session:
        sparkContext = Context()

    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        checkpoint_root(Session())
