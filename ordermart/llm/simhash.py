"""Near-duplicate documents by SimHash fingerprints that differ in few bits."""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordermart.llm.linking import components, link_buckets
from ordermart.llm.tables import read_table, stored

#: Words in a shingle and the seed of its hash.
SHINGLE_WORDS = 3
HASH_SEED = 42
#: Fingerprints this close are linked.  Two segments suffice: of three bits, one segment has one at most.
MAX_BITS = 3
SEGMENT_BITS = 32
#: Shingles hashed at a time, which bounds memory for very long texts.
SHINGLES_AT_ONCE = 1 << 16


def fingerprint(text: str | None) -> int:
    """The signed 64-bit SimHash of a text's word shingles; 0 for a text without words."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.r_[0, ends[:-1] + 1]
    size = min(SHINGLE_WORDS, len(words))
    starts, ends = starts[: len(words) - size + 1], ends[size - 1 :]
    ones = np.zeros(64, np.int64)
    digest = xxhash.xxh64_intdigest
    for at in range(0, len(starts), SHINGLES_AT_ONCE):
        part = slice(at, at + SHINGLES_AT_ONCE)
        hashes = [digest(line[a:b], HASH_SEED) for a, b in zip(starts[part].tolist(), ends[part].tolist(), strict=True)]
        bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * ones > len(starts), bitorder="little").view("<i8")[0])


@F.pandas_udf(T.LongType())
def fingerprints(texts: pd.Series) -> pd.Series:
    return pd.Series([fingerprint(t) for t in texts], dtype="int64")


def segment_variants(mark: Column) -> Column:
    """64 bucket numbers: each half of the fingerprint with each one of its bits blanked."""
    half = F.lit((1 << SEGMENT_BITS) - 1)

    def bucket(k: Column) -> Column:
        segment = F.when(k < SEGMENT_BITS, mark.bitwiseAND(half)).otherwise(F.shiftrightunsigned(mark, SEGMENT_BITS))
        blank = F.call_function("shiftleft", F.lit(1).cast("long"), k % SEGMENT_BITS)
        kept = segment.bitwiseAND(F.bitwise_not(blank))
        return F.shiftleft(k.cast("long"), SEGMENT_BITS).bitwiseOR(kept)

    return F.transform(F.sequence(F.lit(0), F.lit(2 * SEGMENT_BITS - 1)), bucket)


def few_bits_apart(marks: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count((marks[a] ^ marks[b]).view(np.uint64)) <= MAX_BITS


def simhash_groups(docs: DataFrame) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every document.

    Documents link when their fingerprints differ in at most ``MAX_BITS`` bits; ``component_id`` is the
    smallest doc_id that links reach.  Texts without words (null and empty ones too) all have fingerprint
    zero and so link with each other.  Rows with a null doc_id keep their fingerprint and take the
    component of their equals.  Equal fingerprints are merged before the search, so large groups of
    copies cost one row.  Other columns are ignored.
    """
    marks = stored(docs.select("doc_id", fingerprints("text").alias("mark")), "fingerprints")
    distinct = marks.groupBy("mark").agg(F.min("doc_id").alias("id")).where("id is not null")
    members = distinct.select(F.explode(segment_variants(F.col("mark"))).alias("bucket"), "id")
    links = link_buckets(members, distinct.select("id", F.col("mark").alias("feature")), few_bits_apart)
    found = distinct.join(components(links).hint("merge"), "id", "left").select(
        "mark", F.coalesce("component_id", "id").alias("component_id")
    )
    return marks.join(found.hint("merge"), "mark", "left").select(
        "doc_id", F.lower(F.lpad(F.hex("mark"), 16, "0")).alias("fingerprint"), "component_id"
    )


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash_groups(read_table(spark, tables_dir, "documents"))
