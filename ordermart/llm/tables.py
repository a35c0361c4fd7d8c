"""Reading document tables and storing intermediate ones in the shared work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordermart.session import new_run_folder, write_parquet


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One Parquet table, a single file or a folder of part files."""
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written to a fresh shared folder and read back: later steps survive lost executors."""
    folder = new_run_folder(df.sparkSession, job)
    write_parquet(df, f"{folder}/table")
    return df.sparkSession.read.schema(df.schema).parquet(f"{folder}/table")
