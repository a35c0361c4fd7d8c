"""Stored tables: what a write leaves behind, and how large its tasks are."""

import pathlib

from pyspark.sql import functions as F

from ordermart.session import STORING
from ordermart.sources.sinks import materialize_table
from ordermart.sources.versioned import BatchLog


def test_writes_leave_no_shuffle_files(spark, scratch):
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def shuffles():
        files = disk.getAllFiles()
        return {name for k in range(files.size()) if (name := files.apply(k).getName()).startswith("shuffle_")}

    before = shuffles()
    rows = spark.range(1000).groupBy((F.col("id") % 100).alias("key")).count()
    assert materialize_table(rows, f"{scratch}/table").count() == 100
    # The count above has one shuffle of its own, of a single row for each of its tasks.
    written = {name.split("_")[1] for name in shuffles() - before}
    assert len(written) <= 1
    assert all(spark.conf.get(name, None) is None for name in STORING)


def test_batches_are_written_in_small_tasks(spark, scratch):
    """30 MB of shuffled rows are more than one task takes."""
    rows = spark.range(4_000_000).select(F.xxhash64("id").alias("key")).repartition("key")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.parallelismFirst", "false")
    try:
        BatchLog(spark, scratch).write("keys", 1, rows)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.parallelismFirst")
    assert len(list(pathlib.Path(scratch).glob("keys/n=1/part-*"))) > 1
