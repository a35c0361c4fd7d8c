"""Benchmark decontamination: shared word n-grams find test items in documents, local alignment scores them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.llm.hash_filter import passing, shared_filter
from ordermart.llm.tables import read_table, stored
from ordermart.llm.word_arrays import MARKS, folding, words_of

#: Words in a seed.  Every seed of an item counts, so any SEED_WORDS words copied in a row lead to it.
SEED_WORDS = 5
MATCH, MISMATCH, GAP = 2, -1, 1
#: Share of an item's best possible alignment score from which a passage counts as a copy of it.
COPY_SCORE = 0.5
WORD_TABLE = folding(MARKS)


def item_words(items: DataFrame) -> DataFrame:
    """(item_id, words, seeds): hashed words and word n-grams of each test item, in order."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            ids = batch.column("item_id").to_pylist()
            for words in words_of(batch.column("text"), WORD_TABLE):
                first = words.first()
                grams, at = words.grams(SEED_WORDS)
                cut = np.searchsorted(at, first)
                for k, row in enumerate(words.rows):
                    own, seeds = words.hash[first[k] : first[k + 1]], grams[cut[k] : cut[k + 1]]
                    rows.append((ids[row], own.view(np.int64), seeds.view(np.int64)))
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([r[0] for r in rows], pa.int64()),
                    pa.array([r[1] for r in rows], pa.list_(pa.int64())),
                    pa.array([r[2] for r in rows], pa.list_(pa.int64())),
                ],
                names=["item_id", "words", "seeds"],
            )

    plain = items.select(F.col("item_id").cast("long").alias("item_id"), F.lower("text").alias("text"))
    return plain.mapInArrow(hashed, "item_id long, words array<long>, seeds array<long>")


def seeded_regions(docs: DataFrame, items: DataFrame) -> DataFrame:
    """(doc_id, start, words, seeds): the stretches of documents around possible seeds.

    A stretch reaches as far on both sides of a seed as the longest item has words; ones that touch are
    one.  ``start`` is its first word's place in the document.
    """
    flank = items.agg(F.max(F.size("words"))).first()[0] or 0
    shared = shared_filter(items.select(F.explode("seeds")))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_pylist()
            out: list[tuple] = []
            for words in words_of(batch.column("text"), WORD_TABLE):
                grams, at = words.grams(SEED_WORDS)
                hit = passing(shared.value, grams)
                if not hit.size:
                    continue
                first, text = words.first(), words.text[at[hit]] - words.rows.start
                low = np.maximum(first[text], at[hit] - flank)
                high = np.minimum(first[text + 1], at[hit] + SEED_WORDS + flank)
                new = np.r_[True, (low[1:] > high[:-1]) | (text[1:] != text[:-1])]
                begin = np.flatnonzero(new)
                for a, b in zip(begin, np.r_[begin[1:], len(hit)], strict=True):
                    own = words.hash[low[a] : high[b - 1]].view(np.int64)
                    seeds = np.unique(grams[hit[a:b]]).view(np.int64)
                    out.append((ids[words.rows.start + text[a]], int(low[a] - first[text[a]]), own, seeds))
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([r[0] for r in out], pa.int64()),
                    pa.array([r[1] for r in out], pa.int64()),
                    pa.array([r[2] for r in out], pa.list_(pa.int64())),
                    pa.array([r[3] for r in out], pa.list_(pa.int64())),
                ],
                names=["doc_id", "start", "words", "seeds"],
            )

    plain = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.lower("text").alias("text"))
    return plain.mapInArrow(scan, "doc_id long, start long, words array<long>, seeds array<long>")


def align(passage: np.ndarray, item: np.ndarray) -> tuple[int, int]:
    """The best local alignment score of two word sequences, and where it ends in ``passage``.

    A row of the table is filled at once: gaps along it come from a running maximum.
    """
    steps = GAP * np.arange(len(passage) + 1)
    row, best, end = np.zeros(len(passage) + 1, np.int64), 0, 0
    for word in item:
        fresh = np.maximum(row - GAP, 0)
        fresh[1:] = np.maximum(fresh[1:], row[:-1] + np.where(passage == word, MATCH, MISMATCH))
        row = np.maximum.accumulate(fresh + steps) - steps
        top = int(row.argmax())
        if row[top] > best:
            best, end = int(row[top]), top
    return best, end


def find_benchmark_copies(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, score, first_word, last_word) of each test item found in a document.

    ``score`` is the alignment score over the item's best possible one, from ``COPY_SCORE`` to 1; the words
    say where the copy stands.  Case and punctuation do not matter.  A copy is found if ``SEED_WORDS``
    words in a row are unchanged, whatever other copies there are; shorter items are too common to be found.  Null and empty texts hold no copies, and repeated rows give one
    row each pair.  Other columns are ignored.
    """
    items = stored(item_words(benchmark), "benchmark-items")
    numbered = seeded_regions(docs, items).withColumn("region", F.monotonically_increasing_id())
    regions = stored(numbered, "seeded-regions")
    seeds = items.select("item_id", F.explode("seeds").alias("seed")).distinct()
    found = regions.select("region", F.explode("seeds").alias("seed")).join(seeds, "seed").select("region", "item_id").distinct()
    pairs = found.join(regions.select("region", "doc_id", "start", "words"), "region").join(
        items.select("item_id", F.col("words").alias("item")), "item_id"
    )

    def score(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for doc_id, item_id, start, words, item in frame.itertuples(index=False):
                # Each match needs a word of the item that the passage has; most chance seeds end here.
                if np.isin(item, words).sum() < COPY_SCORE * len(item):
                    continue
                best, end = align(words, item)
                if best >= COPY_SCORE * MATCH * len(item):
                    _, back = align(words[:end][::-1], item[::-1])
                    rows.append((doc_id, item_id, best / (MATCH * len(item)), start + end - back, start + end - 1))
            yield pd.DataFrame(rows, columns=["doc_id", "item_id", "score", "first_word", "last_word"])

    scored = pairs.select("doc_id", "item_id", "start", "words", "item").mapInPandas(
        score, "doc_id long, item_id long, score double, first_word long, last_word long"
    )
    best = F.max(F.struct("score", -F.col("first_word"), "first_word", "last_word")).alias("best")
    return scored.groupBy("doc_id", "item_id").agg(best).select(
        "doc_id", "item_id", "best.score", "best.first_word", "best.last_word"
    )


def benchmark_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark item that a document copies, whole or edited."""
    return find_benchmark_copies(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
