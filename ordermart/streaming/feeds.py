"""Streaming sources and the run-to-completion helper."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ordermart.sources.tables import RAW_SCHEMAS


def feed(spark: SparkSession, source_dir: str, table: str, file_glob: str | None = None,
         max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the Parquet files of ``table`` landing in ``source_dir``, with its declared schema."""
    reader = spark.readStream.schema(RAW_SCHEMAS[table])
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source_dir)


def run_available(query: StreamingQuery) -> None:
    """Wait for a query started with ``availableNow`` to finish; re-raise its failure."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error
