"""Toxicity scores from a factorization machine over hashed terms."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordermart.llm.tables import read_table
from ordermart.llm.word_arrays import MARKS, folding, range_hashes, words_of

#: Terms are hashed into this many buckets; each has a weight and a vector of FACTORS numbers.
BUCKETS = 1 << 18
FACTORS = 8
#: Beside whole words, terms are the first bytes of longer words: inflected forms share their stem.
STEM_BYTES = (4, 6)
#: The model is fitted on at most this many labelled documents of each class, chosen by hash.
SAMPLE_ROWS = 5_000
#: Buckets take part when their share among toxic and other documents differs by this many standard errors.
LEAST_Z = 4.0
EPOCHS, BATCH, RATE, SHRINK = 30, 256, 0.05, 1e-4
#: Documents with this score or more are called toxic.
TOXIC_SCORE = 0.7
WORD_TABLE = folding(MARKS)


@dataclass
class FactorizationMachine:
    """A bias, a weight per term and a factor vector per term whose products weigh pairs of terms."""

    bias: float
    slot: np.ndarray  # bucket -> row of weights, -1 where the bucket takes no part
    weights: np.ndarray
    factors: np.ndarray

    def margins(self, rows: np.ndarray, slots: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Scores before the logistic function, and each document's summed factors."""
        linear = np.bincount(rows, self.weights[slots], n)
        v = self.factors[slots]
        sums = np.stack([np.bincount(rows, v[:, f], n) for f in range(v.shape[1])], axis=1)
        squares = np.bincount(rows, (v * v).sum(axis=1), n)
        return self.bias + linear + 0.5 * ((sums * sums).sum(axis=1) - squares), sums


def hashed_terms(texts: pa.Array) -> Iterator[tuple[range, np.ndarray, np.ndarray]]:
    """(rows, row, bucket): the distinct term buckets of each text, by chunk of texts."""
    for words in words_of(texts, WORD_TABLE):
        own, terms = [words.text - words.rows.start], [words.hash]
        for size in STEM_BYTES:
            long = words.end - words.start > size
            start = words.start[long]
            own.append(own[0][long])
            terms.append(range_hashes(words.sums, start, start + size) + np.uint64(size))
        pairs = np.concatenate(own) * BUCKETS + (np.concatenate(terms) % np.uint64(BUCKETS)).astype(np.int64)
        pairs = np.unique(pairs)
        yield words.rows, pairs // BUCKETS, pairs % BUCKETS


def logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_machine(row: np.ndarray, bucket: np.ndarray, labels: np.ndarray) -> FactorizationMachine:
    """A machine fitted by AdaGrad to labelled documents, with both classes weighing alike.

    ``row`` and ``bucket`` pair each document with its terms, in document order.  Without documents of
    both classes the machine gives every text the same score.
    """
    toxic, n = labels.astype(bool), len(labels)
    n1, n0 = int(toxic.sum()), int(n - toxic.sum())
    slot = np.full(BUCKETS, -1, np.int32)
    if not n1 or not n0:
        return FactorizationMachine(-2.0 if n0 else 0.0, slot, np.zeros(0), np.zeros((0, FACTORS)))
    with1 = np.bincount(bucket[toxic[row]], minlength=BUCKETS)
    with0 = np.bincount(bucket[~toxic[row]], minlength=BUCKETS)
    share = (with1 + with0) / n
    error = np.sqrt(share * (1 - share) * (1 / n1 + 1 / n0)) + 1e-9
    used = np.flatnonzero((np.abs(with1 / n1 - with0 / n0) / error > LEAST_Z) & (with1 + with0 >= 5))
    slot[used] = np.arange(len(used))
    rng = np.random.default_rng(0)
    machine = FactorizationMachine(0.0, slot, np.zeros(len(used)), rng.normal(0, 0.05, (len(used), FACTORS)))
    inside = slot[bucket] >= 0
    row, slots = row[inside], slot[bucket[inside]]
    first = np.searchsorted(row, np.arange(n + 1))
    weight = np.where(toxic, n / (2 * n1), n / (2 * n0))
    seen_b, seen_w, seen_v = 1e-8, np.full(len(used), 1e-8), np.full(machine.factors.shape, 1e-8)
    for _ in range(EPOCHS):
        order = rng.permutation(n)
        for at in range(0, n, BATCH):
            docs = order[at : at + BATCH]
            sizes = first[docs + 1] - first[docs]
            local = np.repeat(np.arange(len(docs)), sizes)
            own = slots[np.repeat(first[docs] - np.r_[0, np.cumsum(sizes)[:-1]], sizes) + np.arange(sizes.sum())]
            margin, sums = machine.margins(local, own, len(docs))
            step = (logistic(margin) - toxic[docs]) * weight[docs] / len(docs)
            g = float(step.sum())
            seen_b += g * g
            machine.bias -= RATE * g / np.sqrt(seen_b)
            gw = np.bincount(own, step[local], len(used)) + SHRINK * machine.weights
            gv = np.zeros_like(machine.factors)
            np.add.at(gv, own, step[local, None] * (sums[local] - machine.factors[own]))
            gv += SHRINK * machine.factors
            seen_w += gw * gw
            seen_v += gv * gv
            machine.weights -= RATE * gw / np.sqrt(seen_w)
            machine.factors -= RATE * gv / np.sqrt(seen_v)
    return machine


def labelled_sample(docs: DataFrame, labels: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Terms and toxicity labels of at most ``SAMPLE_ROWS`` documents of each class.

    Rows are taken by hash of their id, the same on every run; null labels are left out.  Only term
    buckets reach the driver, so what it holds is bounded however long the texts are.
    """
    known = labels.where("toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = [
        known.where(F.col("toxic") == y).orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_ROWS) for y in (0, 1)
    ]
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen[0].union(chosen[1])), "doc_id")

    def terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, row, bucket in hashed_terms(batch.column("text")):
                ends = np.searchsorted(row, np.arange(len(part) + 1))
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(bucket, pa.int32()))
                own = batch.slice(part.start, len(part))
                columns = [own.column("doc_id").cast(pa.int64()), own.column("toxic").cast(pa.int32()), lists]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "toxic", "terms"])

    found = rows.select("doc_id", "toxic", "text").mapInArrow(terms, "doc_id long, toxic int, terms array<int>")
    sample = found.toPandas().sort_values("doc_id", kind="stable")
    sizes = [len(x) for x in sample["terms"]]
    bucket = np.concatenate([np.zeros(0, np.int64), *sample["terms"]]).astype(np.int64)
    return np.repeat(np.arange(len(sample)), sizes), bucket, sample["toxic"].to_numpy(np.int64)


def score_toxicity(docs: DataFrame, machine: FactorizationMachine) -> DataFrame:
    """``docs`` with ``score``: how likely each whole text is toxic, from 0 to 1.

    Null and empty texts get the score of a text without known terms.  Other columns stay; a column that
    is already named ``score`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(machine)
    kept = docs.drop("score")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fm = shared.value
        for batch in batches:
            scores = np.zeros(batch.num_rows)
            for part, row, bucket in hashed_terms(batch.column("text")):
                slots = fm.slot[bucket]
                margin, _ = fm.margins(row[slots >= 0], slots[slots >= 0], len(part))
                scores[part.start : part.stop] = logistic(margin)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores)], names=[*batch.schema.names, "score"])

    return kept.mapInArrow(score, T.StructType([*kept.schema, T.StructField("score", T.DoubleType())]))


def held_out(doc_id: Column) -> Column:
    """A third of all documents by checksum of their id, whose labels are never learned."""
    return F.crc32(doc_id.cast("string")) % 3 == 1


def fitted_toxicity_model(docs: DataFrame, labels: DataFrame) -> FactorizationMachine:
    """The machine fitted to labelled documents outside the held-out third."""
    return fit_machine(*labelled_sample(docs, labels.where(~held_out(F.col("doc_id")))))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score and call of every document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    scored = score_toxicity(docs, fitted_toxicity_model(docs, read_table(spark, tables_dir, "labels")))
    call = (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted")
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", call)
