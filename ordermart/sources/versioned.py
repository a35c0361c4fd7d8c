"""Parquet tables that change by committed versions or batches, readable at any time.

Each write goes to a folder of its own (``data/<part>=<n>``) and becomes
visible only when a row for it is appended to the table's commit log
(``_commits``).  A job that dies mid-write leaves an uncommitted folder that
readers ignore and the next attempt overwrites, so a restart neither loses nor
repeats a write.  This is the plain-Parquet form of a transactional table; on a
cluster with a table format that supports MERGE, the same jobs map onto it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordermart.session import write_parquet

_COMMIT_SCHEMA = T.StructType([
    T.StructField("n", T.LongType(), False),
    T.StructField("mark", T.StringType(), True),
])


class CommittedParts:
    """A table made of numbered parts, each committed whole or not at all.

    ``mode="replace"``: the latest committed part is the table (copy-on-write
    versions).  ``mode="append"``: all committed parts together are the table.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, mode: str = "append", part: str = "batch"):
        self.spark, self.path, self.schema, self.mode, self.part = spark, path.rstrip("/"), schema, mode, part

    def _commits(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(_COMMIT_SCHEMA).parquet(f"{self.path}/_commits")
        except Exception as err:  # the log does not exist before the first commit
            if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
                return None
            raise

    def committed(self) -> DataFrame:
        """Committed part numbers with their marks (for example a high-water mark)."""
        commits = self._commits()
        if commits is None:
            return self.spark.createDataFrame([], _COMMIT_SCHEMA)
        return commits

    def last(self) -> tuple[int, str | None] | None:
        """The newest committed part and its mark, or None before the first commit."""
        row = self.committed().orderBy(F.col("n").desc()).limit(1).collect()
        return (row[0]["n"], row[0]["mark"]) if row else None

    def read(self) -> DataFrame:
        """The table: the latest committed part, or all committed parts."""
        last = self.last()
        if last is None:
            return self.spark.createDataFrame([], self.schema)
        if self.mode == "replace":
            return self.spark.read.schema(self.schema).parquet(f"{self.path}/data/{self.part}={last[0]}")
        with_part = T.StructType(self.schema.fields + [T.StructField(self.part, T.LongType())])
        parts = self.spark.read.schema(with_part).option(
            "basePath", f"{self.path}/data"
        ).parquet(f"{self.path}/data")
        return parts.join(self.committed().select(F.col("n").alias(self.part)), on=self.part, how="left_semi").drop(self.part)

    def commit(self, df: DataFrame, mark: str | None = None) -> int:
        """Write ``df`` as the next part, then record it in the commit log; returns its number."""
        last = self.last()
        n = 1 if last is None else last[0] + 1
        df.select(*self.schema.fieldNames()).write.mode("overwrite").parquet(f"{self.path}/data/{self.part}={n}")
        self.spark.createDataFrame([(n, mark)], _COMMIT_SCHEMA).coalesce(1).write.mode("append").parquet(
            f"{self.path}/_commits"
        )
        return n


class BatchLog:
    """Several tables advanced together, one numbered batch at a time, under one commit log.

    A batch writes its part of each table to ``<path>/<table>/n=<batch>`` and is
    then committed with a mark (a stream batch id or a high-water mark).
    Append tables are the union of their committed parts; latest tables are the
    part of the newest committed batch; bucketed tables keep, per bucket, the
    part of the newest committed batch that rewrote that bucket, so a batch
    rewrites only the buckets it touches.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")
        self._log = CommittedParts(spark, f"{self.path}/_log", T.StructType([]), mode="append")

    def last(self) -> tuple[int, str | None] | None:
        return self._log.last()

    def next_batch(self) -> int:
        last = self.last()
        return 1 if last is None else last[0] + 1

    def _committed_numbers(self) -> DataFrame:
        return self._log.committed().select(F.col("n"))

    def write(self, table: str, n: int, df: DataFrame, bucket_by=None, buckets: int = 0) -> None:
        """Write batch ``n``'s part of ``table``; with ``bucket_by`` (a column name or list) it is bucketed."""
        out = f"{self.path}/{table}/n={n}"
        if bucket_by is None:
            write_parquet(df, out, "overwrite")
        else:
            keys = [bucket_by] if isinstance(bucket_by, str) else list(bucket_by)
            bucketed = df.withColumn("bucket", bucket_of([F.col(k) for k in keys], buckets))
            write_parquet(bucketed, out, "overwrite", ["bucket"])

    def commit(self, n: int, mark: str | None) -> None:
        self.spark.createDataFrame([(n, mark)], _COMMIT_SCHEMA).coalesce(1).write.mode("append").parquet(
            f"{self.path}/_log/_commits"
        )

    def _parts(self, table: str, schema: T.StructType, extra: list[T.StructField]) -> DataFrame:
        """The committed parts of a table; a part that a stopped batch left behind is never listed."""
        full = T.StructType(schema.fields + extra)
        root = f"{self.path}/{table}"
        jvm = self.spark.sparkContext._jvm
        folder = jvm.org.apache.hadoop.fs.Path(root)
        fs = folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        there = {f.getPath().getName() for f in fs.listStatus(folder)} if fs.exists(folder) else set()
        committed = {f"n={row.n}" for row in self._committed_numbers().distinct().toLocalIterator()}
        paths = [f"{root}/{name}" for name in sorted(there & committed)]
        if not paths:
            return self.spark.createDataFrame([], full)
        return self.spark.read.schema(full).option("basePath", root).parquet(*paths)

    def read_append(self, table: str, schema: T.StructType, bucketed: bool = False) -> DataFrame:
        """All committed parts of an append table; with ``bucketed`` the ``bucket`` column is kept.

        Filtering a bucketed table on ``bucket`` prunes its folders, so a reader of
        a few keys lists and scans only their buckets.
        """
        extra = [T.StructField("n", T.LongType())]
        if bucketed:
            extra.append(T.StructField("bucket", T.IntegerType()))
        parts = self._parts(table, schema, extra)
        keep = [*schema.fieldNames(), "bucket"] if bucketed else schema.fieldNames()
        return parts.join(self._committed_numbers(), on="n", how="left_semi").select(*keep)

    def read_latest(self, table: str, schema: T.StructType) -> DataFrame:
        last = self.last()
        if last is None:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(f"{self.path}/{table}/n={last[0]}")

    def read_bucketed(self, table: str, schema: T.StructType) -> DataFrame:
        parts = self._parts(
            table, schema, [T.StructField("n", T.LongType()), T.StructField("bucket", T.IntegerType())]
        )
        committed = parts.join(self._committed_numbers(), on="n", how="left_semi")
        newest = committed.groupBy("bucket").agg(F.max("n").alias("n"))
        return committed.join(F.broadcast(newest), on=["bucket", "n"], how="left_semi").select(*schema.fieldNames())


def bucket_of(key, buckets: int):
    """Stable bucket of a key column (or list of columns); NULL keys share one bucket."""
    cols = key if isinstance(key, list) else [key]
    return F.pmod(F.xxhash64(*cols), F.lit(buckets)).cast("int")
