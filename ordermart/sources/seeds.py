"""Seeds: headed comma-separated files loaded with declared schemas.

Reads fail fast on a malformed row instead of turning it into NULLs.  An
unquoted empty field is NULL and a quoted empty field ``""`` is empty text;
white space inside fields is kept; a blank line (such as a final one) is never
a row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordermart.sources.tables import RAW_SCHEMAS

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
DATE_FORMAT = "yyyy-MM-dd"

CSV_OPTIONS = {
    "header": "true",
    "nullValue": "",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": TIMESTAMP_FORMAT,
    "dateFormat": DATE_FORMAT,
    "encoding": "UTF-8",
}


# On reading, no text stands for NULL: a NULL is an unquoted empty field, which
# the parser returns as NULL itself, while a quoted empty field stays "".
READ_NULL_MARKER = "\u0000"

FILE_ROWS = 500_000


def load_seed(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Load a headed CSV file; with no schema the column types are inferred."""
    reader = spark.read.options(**CSV_OPTIONS).option("nullValue", READ_NULL_MARKER).option("mode", "FAILFAST")
    if schema is None:
        return reader.option("inferSchema", "true").csv(path)
    return reader.schema(schema).csv(path)


def write_seed(df: DataFrame, path: str) -> None:
    """Write ``df`` as a folder of headed CSV files in the format :func:`load_seed` reads.

    Fields may hold line breaks, so a file can't be split on reading: no file gets more than ``FILE_ROWS`` rows.
    """
    df.write.mode("overwrite").options(**CSV_OPTIONS).option("maxRecordsPerFile", FILE_ROWS).csv(path)


def same_rows(left: DataFrame, right: DataFrame) -> DataFrame:
    """One row (rows, same_rows): the row count of ``right`` and whether both are equal as multisets."""
    cols = left.columns
    tagged = left.select(*cols, F.lit(1).alias("_side")).unionByName(right.select(*cols, F.lit(-1).alias("_side")))
    per_row = tagged.groupBy(*cols).agg(
        F.sum("_side").alias("_balance"), F.count_if(F.col("_side") == -1).alias("_right")
    )
    return per_row.agg(
        F.coalesce(F.sum("_right"), F.lit(0)).cast("long").alias("rows"),
        (F.count_if(F.col("_balance") != 0) == 0).alias("same_rows"),
    )


def seed_load_report(spark: SparkSession, seeds: dict[str, str], sources: dict[str, DataFrame]) -> DataFrame:
    """Per table: rows loaded from its seed file and whether they equal the source table."""
    parts = [
        same_rows(sources[name], load_seed(spark, path, RAW_SCHEMAS[name])).select(
            F.lit(name).alias("table_name"), "rows", "same_rows"
        )
        for name, path in seeds.items()
    ]
    return reduce(DataFrame.unionByName, parts)
