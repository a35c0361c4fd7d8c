"""Links between alike rows that share a bucket, and the connected components that links form.

All tables here grow with the input, and their files are far smaller than their rows.  So joins name a
shuffled strategy: a broadcast chosen by file size would gather millions of rows on Spark's driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.llm.tables import stored

#: Rows that one comparison block holds; larger buckets are compared block by block in separate tasks.
BLOCK_ROWS = 1024
#: Up to so many links, a few MB, are broadcast to join them.
FEW_LINKS = 100_000

Alike = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]


def link_buckets(members: DataFrame, features: DataFrame, alike: Alike) -> DataFrame:
    """Links (a, b) that join all rows of a bucket that ``alike`` connects.

    ``members`` has (bucket, id) and ``features`` one row (id, feature) per id.  Of all alike pairs in
    a bucket only a spanning set is returned, so output stays linear in the bucket's size.  Buckets
    with the same members are compared once.  Buckets above ``BLOCK_ROWS`` are dealt into blocks, and
    every two blocks meet in a task of their own, so no bucket is ever gathered whole.
    """
    buckets = (
        members.groupBy("bucket")
        .agg(F.count("*").alias("n"), F.min("id").alias("low"), F.bit_xor(F.xxhash64("id")).alias("mark"))
        .where("n > 1")
        .groupBy("n", "low", "mark")
        .agg(F.min("bucket").alias("bucket"))
        .select("bucket", F.ceil(F.col("n") / BLOCK_ROWS).cast("int").alias("blocks"))
    )
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    pairs = F.when(F.col("blocks") == 1, F.array(F.lit(0))).otherwise(
        F.transform(
            F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: other != own),
            lambda other: F.least(own, other) * F.col("blocks") + F.greatest(own, other),
        )
    )
    placed = members.join(buckets.hint("shuffle_hash"), "bucket").select("bucket", F.explode(pairs).alias("pair"), "id")

    def link(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in whole_groups(frames):
            yield spanning_links(frame, alike)

    return (
        placed.join(features.hint("merge"), "id")
        .repartition("bucket", "pair")
        .sortWithinPartitions("bucket", "pair", "id")
        .select("bucket", "pair", "id", "feature")
        .mapInPandas(link, "a long, b long")
        .distinct()
    )


def whole_groups(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The sorted rows again, cut only where (bucket, pair) changes."""
    rest: list[pd.DataFrame] = []
    for frame in frames:
        if frame.empty:
            continue
        keys = frame[["bucket", "pair"]].to_numpy()
        last = int(np.argmax((keys == keys[-1]).all(axis=1)))
        if last or (rest and not (rest[-1][["bucket", "pair"]].to_numpy()[-1] == keys[0]).all()):
            yield pd.concat([*rest, frame.iloc[:last]], ignore_index=True)
            rest = []
        rest.append(frame.iloc[last:])
    if rest:
        yield pd.concat(rest, ignore_index=True)


def spanning_links(frame: pd.DataFrame, alike: Alike) -> pd.DataFrame:
    """Links that connect the alike rows of each group in ``frame``.

    Rows are compared with the row 1, 2, 3, ... places on; pairs that are connected already are skipped.
    """
    ids, features = frame["id"].to_numpy(), frame["feature"].to_numpy()
    keys = frame[["bucket", "pair"]].to_numpy()
    n = len(ids)
    first = np.flatnonzero(np.r_[True, (keys[1:] != keys[:-1]).any(axis=1)]) if n else np.zeros(0, int)
    end = np.repeat(np.r_[first[1:], n], np.diff(np.r_[first, n])) if n else first
    root = np.arange(n)

    def top(x: int) -> int:
        while root[x] != x:
            x = root[x]
        return x

    links, left, gap = [], np.arange(n), 1
    while (left := left[left + gap < end[left]]).size:
        open_pairs = left[root[left] != root[left + gap]]
        if open_pairs.size:
            hits = open_pairs[alike(features, open_pairs, open_pairs + gap)]
            for a, b in zip(hits.tolist(), (hits + gap).tolist(), strict=True):
                if (low := top(a)) != (high := top(b)):
                    root[max(low, high)] = min(low, high)
                    links.append((ids[a], ids[b]))
            while hits.size and not np.array_equal(flat := root[root], root):
                root = flat
        gap += 1
    return pd.DataFrame(links, columns=["a", "b"], dtype="int64")


def components(links: DataFrame) -> DataFrame:
    """(id, component_id) for every id in ``links``: the smallest id that it reaches.

    Alternates two star contractions until the links are stars around their smallest ids, which takes
    a number of rounds that grows with the logarithm of the longest chain.  Each round is a stored table.
    """
    stars = stored(links.where("a != b").selectExpr("greatest(a, b) a", "least(a, b) b").distinct(), "links")
    before = None
    while True:
        now = stars.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before or not now[0]:
            return stars.select(F.col("a").alias("id"), F.col("b").alias("component_id")).union(
                stars.select("b", "b").distinct()
            )
        before, way = now, "broadcast" if now[0] <= FEW_LINKS else "merge"
        both = stars.union(stars.select("b", "a"))
        lowest = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("low"))
        wide = both.join(lowest.hint(way), "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        least = wide.groupBy("a").agg(F.min("b").alias("low"))
        near = wide.join(least.hint(way), "a")
        stars = stored(
            near.where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
            .union(least.select("a", "low"))
            .distinct(),
            "links",
        )
