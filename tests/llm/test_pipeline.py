"""The whole text pipeline over odd rows: nulls, repeated rows and columns that clash with its own."""

import os

import pytest
from corpus_pipeline import STAGES, keep_one_of_each_group
from pyspark.sql import functions as F

from ordermart.llm.tables import read_table, stored


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="no tokenizer files")
def test_stages_keep_columns_and_ids(spark, odd):
    docs = read_table(spark, odd, "documents").withColumn("score", F.col("doc_id") + 0.5).withColumn("n", F.lit(7))
    for name, stage in STAGES:
        columns, before = docs.columns, {r.doc_id for r in docs.select("doc_id").collect()}
        docs = stored(stage(spark, docs, odd), name)
        after = docs.select("doc_id", "score", "n").collect()
        assert docs.columns[: len(columns)] == columns, name
        assert 0 < len(after) <= len(before) and {r.doc_id for r in after} <= before, name
        assert all(r.score == r.doc_id + 0.5 and r.n == 7 for r in after), name
    assert docs.where("not restored").count() == 0


def test_copies_are_dropped_without_a_broadcast(spark, odd, capsys):
    keep_one_of_each_group(spark, read_table(spark, odd, "documents"), odd).explain()
    plan = capsys.readouterr().out
    assert "LeftAnti" in plan and "Broadcast" not in plan
