"""How text filters interact: what each removes in every order of application, and what only it finds.

Each document gets the set of filters that it fails, as bits.  Counts of these sets answer every
question about orders, so the texts are read once however many orders there are.
"""

from __future__ import annotations

import json
from itertools import permutations
from math import factorial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordermart.llm.hash_filter import passing, shared_filter
from ordermart.llm.quality_rules import bound
from ordermart.llm.tables import read_table, stored

#: A: few words, B: few distinct words, C: many capitals, D: symbols, E: copy of a text with a smaller id.
FILTERS = "ABCDE"
BITS = {name: 1 << k for k, name in enumerate(FILTERS)}
LEAST_WORDS = 100
LEAST_DISTINCT_PERCENT = 80
MOST_CAPITALS_PERCENT = 10
SYMBOLS = "[#$%&*|]"
NOT_CAPITALS = "[^A-Z]+"


def own_failures(text: Column) -> Column:
    """Bits of the filters that look at one text alone."""
    spaced = F.translate(text, "\t\n\x0b\f\r", " " * 5)

    def of_words(words: Column) -> Column:
        n, distinct = F.size(words), F.size(F.array_distinct(words))
        return bit("A", n < LEAST_WORDS) + bit("B", 100 * distinct < LEAST_DISTINCT_PERCENT * n)

    def bit(name: str, fails: Column) -> Column:
        return F.when(fails, BITS[name]).otherwise(0)

    capitals = F.length(F.regexp_replace(text, NOT_CAPITALS, ""))
    return (
        bound(F.array_remove(F.split(spaced, " "), ""), of_words)
        + bit("C", 100 * capitals.cast("long") > MOST_CAPITALS_PERCENT * F.char_length(text).cast("long"))
        + bit("D", text.rlike(SYMBOLS))
    )


def later_copies(docs: DataFrame, hashes: DataFrame) -> DataFrame:
    """Rows of ``docs`` whose exact text also stands under a smaller doc_id.

    Only texts whose hash occurs under several ids are compared; a filter of fixed size finds them, so
    all other texts stay where they are.  Each of these texts meets one row, that of its smallest id,
    however many copies there are.
    """
    several = hashes.groupBy("hash").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high")
    known = shared_filter(several.select("hash"))

    @F.arrow_udf(T.BooleanType())
    def may_repeat(values: pa.Array) -> pa.Array:
        found = values.to_numpy(zero_copy_only=False).view("uint64")
        hit = passing(known.value, found)
        mask = found != found
        mask[hit] = True
        return pa.array(mask)

    again = stored(docs.where(may_repeat("hash")), "repeated-texts")
    firsts = stored(again.groupBy("hash", "text").agg(F.min("doc_id").alias("first")), "first-copies")
    same = (again["hash"] == firsts["hash"]) & (again["text"] == firsts["text"]) & (firsts["first"] < again["doc_id"])
    return again.join(firsts, same, "left_semi")


def failure_sets(docs: DataFrame) -> DataFrame:
    """(doc_id, part, failed, documents): the bits of all filters that each document fails.

    ``part`` is the language.  Null languages and texts count as empty ones.  Rows that repeat id,
    language and text are one row with their number in ``documents``.  Rows without an id are never
    later copies, nor do they make others so.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), text.alias("text"), F.xxhash64(text).alias("hash"))
    key = ["doc_id", "part", "hash"]
    single = stored(rows.select(*key, own_failures(F.col("text")).alias("failed"), F.lit(1).alias("n")), "own-failures")
    copies = later_copies(rows, single.select("doc_id", "hash")).select(*key, F.lit(BITS["E"]).alias("failed"), F.lit(0).alias("n"))
    return single.union(copies).groupBy(*key).agg(F.bit_or("failed").alias("failed"), F.sum("n").alias("documents")).drop("hash")


def order_steps() -> Column:
    """Each order of the filters with its steps: the filter's bit and the bits of those before it.

    A constant, written as JSON: 600 entries for five filters.
    """
    steps = [
        {"filter_order": "".join(order), "step": k + 1, "bit": BITS[name], "earlier": sum(BITS[x] for x in order[:k])}
        for order in permutations(FILTERS)
        for k, name in enumerate(order)
    ]
    return F.from_json(F.lit(json.dumps(steps)), "array<struct<filter_order string, step int, bit int, earlier int>>")


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Counts per language, order of the filters and step.

    ``kept`` are the documents left after the step and ``removed`` those that it takes.  ``redundant``
    fail its filter but went earlier, ``unique_fails`` fail no other filter, ``good_lost`` and
    ``toxic_lost`` are removed documents of these labels, and ``shapley`` is what the filter removes
    over all orders.  Of repeated labels of one id the highest counts.  An empty table gives no rows.
    """
    known = labels.groupBy("doc_id").agg(F.max("quality").alias("quality"), F.max("toxic").alias("toxic"))
    n = F.col("documents")
    sets = failure_sets(docs).join(known, "doc_id", "left").groupBy("part", "failed").agg(
        F.sum(n).alias("documents"),
        F.sum(F.when(F.col("quality") == 1, n).otherwise(0)).alias("good"),
        F.sum(F.when(F.col("toxic") == 1, n).otherwise(0)).alias("toxic"),
    )
    failed, own, earlier = F.col("failed"), F.col("bit"), F.col("earlier")
    fails = failed.bitwiseAND(own) != 0
    gone = failed.bitwiseAND(earlier) != 0
    # Of all orders, a filter comes first among those that a document fails in one part of so many.
    turns = F.lit(factorial(len(FILTERS))) / F.greatest(F.bit_count("failed"), F.lit(1))

    def count(condition: Column, value: Column = n) -> Column:
        return F.sum(F.when(condition, value).otherwise(0)).cast("long")

    return sets.select("*", F.inline(order_steps())).groupBy("part", "filter_order", "step").agg(
        count(failed.bitwiseAND(own.bitwiseOR(earlier)) == 0).alias("kept"),
        count(fails & ~gone).alias("removed"),
        count(fails & gone).alias("redundant"),
        count(failed == own).alias("unique_fails"),
        count(fails & ~gone, F.col("good")).alias("good_lost"),
        count(fails & ~gone, F.col("toxic")).alias("toxic_lost"),
        count(fails, n * turns).alias("shapley"),
    )


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each of the five filters removes from the documents in every order."""
    return audit_filters(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
