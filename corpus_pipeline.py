"""From raw documents to token ids: filter, deduplicate, decontaminate, pseudonymise and encode a corpus."""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.llm.decontamination import find_benchmark_copies
from ordermart.llm.pieces import encode_pieces, model_path
from ordermart.llm.simhash import simhash_groups
from ordermart.llm.surrogates import replace_personal_data
from ordermart.llm.tables import read_table, stored
from ordermart.llm.toxicity import TOXIC_SCORE, fitted_toxicity_model, score_toxicity

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

#: Texts that go to a Python worker at once.
BATCH_ROWS = 1000


def in_small_batches(stage: Stage) -> Stage:
    """``stage`` with few texts in each batch for Python workers, as whole documents can be long."""

    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))
        return stage(spark, docs, tables_dir)

    return run_stage


@in_small_batches
def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with a toxicity score below ``TOXIC_SCORE``."""
    model = fitted_toxicity_model(docs, read_table(spark, tables_dir, "labels"))
    scored = score_toxicity(docs.withColumnRenamed("score", "own_score"), model).where(F.col("score") < TOXIC_SCORE)
    return scored.drop("score").withColumnRenamed("own_score", "score").select(*docs.columns)


@in_small_batches
def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each near-duplicate group: the one with the smallest id.

    Of rows that repeat an id one stays.  Documents without an id are kept.
    """
    groups = stored(simhash_groups(docs), "near-duplicates")
    # Ids grow with the corpus, so they are never broadcast.
    copies = groups.where("component_id != doc_id").select("doc_id").distinct().hint("merge")
    repeated = groups.groupBy("doc_id").agg(F.count("*").alias("n")).where("n > 1 and doc_id is not null").select("doc_id").hint("merge")
    first = docs.join(copies, "doc_id", "left_anti")
    single = first.join(repeated, "doc_id", "left_anti")
    return single.union(first.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"])).select(*docs.columns)


@in_small_batches
def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that copy no benchmark item."""
    found = find_benchmark_copies(docs, read_table(spark, tables_dir, "benchmark"))
    return docs.join(found.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


@in_small_batches
def replace_private(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with surrogates for personal data, and their new lengths."""
    new = replace_personal_data(docs)
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        new = new.withColumn("n_chars", F.when(F.col("n_replaced") > 0, F.char_length("text").cast(kind)).otherwise(F.col("n_chars")))
    return new.select(*docs.columns)


@in_small_batches
def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with their piece ids, and whether the ids decode to the text."""
    return encode_pieces(docs, model_path(), check=True)


STAGES = (
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_one_of_each_group),
    ("benchmark_copies", drop_benchmark_copies),
    ("personal_data", replace_private),
    ("sentence_pieces", encode),
)


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table; each stage's result is stored before the next one reads it."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name)
    return docs
