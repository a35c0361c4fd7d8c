"""Exact search for the vectors with the highest inner products, with MaxScore.

A vector's components are terms with integer weights.  Candidates lie in shards, whose inverted index
is a matrix with one row, a posting list, per term; embeddings have few zeros, so lists store them.  In
each shard a query's terms are split by the most that each can add to a score: the least ones which
together stay below the query's threshold can't lift a row by themselves.  Only the others' lists
are traversed in full; the rest are probed for rows that can still reach the threshold.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordermart.llm.tables import read_table, stored

#: Components are scaled by this and rounded down.
SCALE = 64
TOP = 20
#: Rows in a shard and queries in a block, which bound what a task holds at a time.
SHARD_ROWS = 4096
BLOCK_QUERIES = 256
#: Vectors whose id is a multiple of this are the queries.
QUERY_STEP = 20
#: Least threshold, before any row is scored.
NONE = np.iinfo(np.int64).min
#: Doubles hold whole numbers below this exactly.
EXACT = 1 << 53
#: Columns of a packed block, and of a block of queries beside a shard.
BLOCK = {"ids": "array<long>", "width": "int", "size": "int", "terms": "binary"}
QUERIES = {f"q_{name}": kind for name, kind in BLOCK.items()}


def ddl(columns: dict[str, str]) -> str:
    return ", ".join(f"{name} {kind}" for name, kind in columns.items())


def integer_terms(vectors: DataFrame) -> DataFrame:
    """(vec_id, terms) of the vectors that take part: those with an id and only finite components."""

    def scaled(x: Column) -> Column:
        return x.cast("double") * SCALE

    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(scaled(x)) < float("inf"), F.lit(False)))
    return vectors.where(F.col("vec_id").isNotNull() & finite).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(scaled(x))).alias("terms")
    )


def packed(size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function that packs rows of :func:`integer_terms` into blocks of at most ``size`` rows."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, size):
                batch = whole.slice(at, size)
                lists = batch.column("terms")
                lengths = lists.value_lengths().to_numpy(zero_copy_only=False)
                width = int(lengths.max())
                matrix = np.zeros((len(lists), width), np.int64)
                # Shorter vectors lack their last terms.
                matrix[np.arange(width) < lengths[:, None]] = lists.flatten().to_numpy()
                most = np.abs(matrix).max(initial=0)
                kind = next(t for t in (np.int16, np.int32, np.int64) if most <= np.iinfo(t).max)
                row = {
                    "ids": [batch.column("vec_id").to_pylist()], "width": [width],
                    "size": [np.dtype(kind).itemsize], "terms": [matrix.astype(kind).tobytes()],
                }
                types = [pa.list_(pa.int64()), pa.int32(), pa.int32(), pa.binary()]
                yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(row.values(), types)], names=list(row))

    return pack


def blocks(rows: DataFrame, size: int, job: str) -> DataFrame:
    """The vectors of ``rows`` as a stored table of blocks of about ``size``."""
    full = rows.coalesce(max(1, rows.count() // size))
    return stored(full.mapInArrow(packed(size), ddl(BLOCK)), job)


def unpacked(row: dict, prefix: str) -> tuple[np.ndarray, np.ndarray]:
    """Ids and terms, one vector to a row, of a packed block."""
    ids = np.array(row[f"{prefix}ids"], np.int64)
    terms = np.frombuffer(row[f"{prefix}terms"], f"<i{row[f'{prefix}size']}")
    return ids, terms.reshape(len(ids), row[f"{prefix}width"])


def comparable(queries: np.ndarray, shard: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Weights by query and posting lists by term, of a type that holds every inner product exactly."""
    width = min(queries.shape[1], shard.shape[1])
    queries, lists = queries[:, :width], shard[:, :width].T
    most = width * int(np.abs(queries).max(initial=0)) * int(np.abs(lists).max(initial=0))
    kind = np.float64 if most < EXACT else np.int64
    return queries.astype(kind), np.ascontiguousarray(lists, kind)


def lower_bounds(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, shard: np.ndarray, top: int) -> np.ndarray:
    """Each query's ``top``-th best score in one shard: no lower score can be among its best anywhere."""
    weights, lists = comparable(queries, shard)
    scores = (weights @ lists).astype(np.int64)
    scores[query_ids[:, None] == ids] = NONE
    if len(ids) < top:
        return np.full(len(queries), NONE)
    return np.partition(scores, len(ids) - top, axis=1)[:, len(ids) - top]


def best_in_shard(
    query_ids: np.ndarray, queries: np.ndarray, least: np.ndarray, ids: np.ndarray, shard: np.ndarray, top: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query index, row index and score of each query's ``top`` best rows that reach its threshold ``least``."""
    weights, lists = comparable(queries, shard)
    n, width = weights.shape
    # A row with a zero adds nothing, so no bound is negative.
    bounds = np.maximum(weights * lists.max(axis=1, initial=0), weights * lists.min(axis=1, initial=0))
    order = np.argsort(bounds, axis=1, kind="stable")
    reach = np.c_[np.zeros(n, bounds.dtype), np.cumsum(np.take_along_axis(bounds, order, 1), axis=1)]
    # The first ``left`` terms of the order are non-essential: together they stay below the threshold.
    left = np.maximum((reach < least[:, None]).sum(axis=1) - 1, 0)
    essential = np.zeros((n, width), bool)
    np.put_along_axis(essential, order, np.arange(width) >= left[:, None], 1)
    scores = (weights * essential) @ lists
    q, row = np.nonzero(scores + reach[np.arange(n), left][:, None] >= least[:, None])
    score = scores[q, row]
    while True:
        open_ = left[q] > 0
        if not open_.any():
            break
        left = np.maximum(left - 1, 0)
        term = order[q, left[q]]
        score = score + np.where(open_, weights[q, term] * lists[term, row], 0)
        able = score + reach[q, left[q]] >= least[q]
        q, row, score = q[able], row[able], score[able]
    other = query_ids[q] != ids[row]
    q, row, score = q[other], row[other], score[other].astype(np.int64)
    ranked = np.lexsort((ids[row], -score, q))
    q, row, score = q[ranked], row[ranked], score[ranked]
    first = np.arange(len(q)) - np.searchsorted(q, q) < top
    return q[first], row[first], score[first]


def first_thresholds(top: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function that adds thresholds from the shard beside it to each block of queries."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [lower_bounds(*unpacked(row, "q_"), *unpacked(row, ""), top).tolist() for row in batch.to_pylist()]
            columns = [batch.column(name) for name in QUERIES] + [pa.array(found, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, names=[*QUERIES, "least"])

    return add


def search(top: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function that searches the shard beside each block of queries."""

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                pair = batch.slice(k, 1).to_pylist()[0]
                (query_ids, weights), (ids, shard) = unpacked(pair, "q_"), unpacked(pair, "")
                q, row, score = best_in_shard(query_ids, weights, np.array(pair["least"], np.int64), ids, shard, top)
                columns = [pa.array(x) for x in (query_ids[q], ids[row], score)]
                yield pa.RecordBatch.from_arrays(columns, names=["query_id", "vec_id", "score"])

    return best


def top_products(vectors: DataFrame, queries: DataFrame, top: int = TOP) -> DataFrame:
    """(query_id, rank, vec_id, score): each query's ``top`` vectors with the highest inner products.

    Both tables have ``vec_id`` and ``embedding``.  Equal scores rank by smaller vec_id.  A query's own id
    is left out of its results.  Vectors without an id, null ones and those with a null or non-finite
    component take no part; terms that a shorter vector lacks count as zero.  Repeated rows are
    candidates of their own, but of queries with one id only the greatest is used.  Scores must fit a
    long.  Other columns are ignored.

    Every query meets every shard, in blocks, as exactness demands; no task holds more than a shard
    and a block of queries, and each pair of them yields at most ``top`` rows for a query.
    """
    shards = blocks(integer_terms(vectors), SHARD_ROWS, "vector-shards")
    single = integer_terms(queries).groupBy("vec_id").agg(F.max("terms").alias("terms"))
    asked = blocks(single, BLOCK_QUERIES, "query-blocks").toDF(*QUERIES)

    # One shard of bounded size sets the first thresholds, so that all shards can be searched at once.
    schema = ddl(QUERIES | {"least": "array<long>"})
    ready = stored(asked.join(F.broadcast(shards.limit(1))).mapInArrow(first_thresholds(top), schema), "query-thresholds")
    pairs = shards.hint("shuffle_replicate_nl").join(ready)
    found = pairs.mapInArrow(search(top), "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).select(
        "query_id", "rank", "vec_id", "score"
    )


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The highest inner products of every twentieth vector with all others."""
    vectors = read_table(spark, tables_dir, "embeddings").select("vec_id", "embedding")
    return top_products(vectors, vectors.where(F.col("vec_id") % QUERY_STEP == 0))
