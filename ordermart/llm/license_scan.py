"""License notices in documents: fixed phrases, and an exact containment join with notice templates."""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.llm.tables import read_table, stored
from ordermart.llm.word_arrays import MARKS, folding, words_of

#: Phrases that name a license by themselves.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
#: Usual notices of each license or license version.
TEMPLATES = (
    ("gpl-3.0", "licensed under the GNU General Public License version 3"),
    ("gpl", "you can redistribute it and/or modify it under the terms of the GNU General Public License"),
    ("lgpl", "under the terms of the GNU Lesser General Public License"),
    ("apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("mit", "released under the MIT License"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("mpl-2.0", "subject to the terms of the Mozilla Public License, v. 2.0"),
    ("cc-by-4.0", "licensed under a Creative Commons Attribution 4.0 International License"),
    ("cc-by-nc-4.0", "licensed under CC BY-NC 4.0"),
)
#: Share of a template's distinct words that a block must hold.
CONTAINMENT = 0.9
WORD_TABLE = folding(MARKS)


def hashed_words(text: str) -> np.ndarray:
    return next(words_of(pa.array([text]), WORD_TABLE)).hash


def word_counts(docs: DataFrame, vocabulary: np.ndarray) -> np.ndarray:
    """How often each word of the sorted ``vocabulary`` stands in all documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(vocabulary), np.int64)
        for batch in batches:
            for words in words_of(batch.column("text"), WORD_TABLE):
                total += np.bincount(vocabulary_places(words.hash, vocabulary), minlength=len(vocabulary) + 1)[:-1]
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], names=["word", "n"])

    counts = docs.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    found = counts.toPandas().set_index("word")["n"]
    return found.reindex(range(len(vocabulary)), fill_value=0).to_numpy()


def vocabulary_places(words: np.ndarray, vocabulary: np.ndarray) -> np.ndarray:
    """The place of each word in the sorted ``vocabulary``, or its length for other words."""
    place = np.searchsorted(vocabulary, words)
    return np.where(vocabulary[np.minimum(place, len(vocabulary) - 1)] == words, place, len(vocabulary))


def scanned_documents(docs: DataFrame, vocabulary: np.ndarray, rank: np.ndarray, rare: np.ndarray, span: int) -> DataFrame:
    """Phrase places of each document, and its blocks that hold a template word from ``rare``.

    Blocks are ``2 * span`` words long and start every ``span`` words, so any ``span`` words in a row lie in
    one.  A block is the ascending ranks of its distinct template words.
    """
    phrases = [(vocabulary_places(hashed_words(p), vocabulary), label) for p, label in PHRASES.items()]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[dict] = []
            for words in words_of(batch.column("text"), WORD_TABLE):
                place, first = vocabulary_places(words.hash, vocabulary), words.first()
                found = [
                    {"n_words": int(n), "n_base": 0, "first_word": None, "last_word": None, "base_labels": [], "blocks": []}
                    for n in np.diff(first)
                ]
                starts: list[tuple[int, str]] = []
                for phrase, label in phrases:
                    at = np.flatnonzero(place == phrase[0])
                    for k, word in enumerate(phrase[1:], 1):
                        at = at[at + k < len(place)]
                        at = at[(place[at + k] == word) & (words.text[at + k] == words.text[at])]
                    starts.extend((int(i), label) for i in at)
                for i, label in sorted(starts):
                    row = found[words.text[i] - words.rows.start]
                    at = i - int(first[words.text[i] - words.rows.start])
                    row["n_base"] += 1
                    row["first_word"] = at if row["first_word"] is None else row["first_word"]
                    row["last_word"] = at
                    row["base_labels"].append(label)
                known = np.flatnonzero(place < len(vocabulary))
                marked = known[rare[place[known]]]
                text = words.text[marked] - words.rows.start
                step = (marked - first[text]) // span
                both = np.r_[np.c_[text, step], np.c_[text, step - 1][step > 0]]
                for t, b in np.unique(both, axis=0).tolist():
                    low = int(first[t]) + b * span
                    inside = place[low : min(low + 2 * span, int(first[t + 1]))]
                    found[t]["blocks"].append(np.unique(rank[inside[inside < len(vocabulary)]]))
                rows.extend(found)
            columns = [
                batch.column("doc_id"),
                *(pa.array([r[c] for r in rows], pa.int64()) for c in ("n_words", "n_base", "first_word", "last_word")),
                pa.array([sorted(set(r["base_labels"])) for r in rows], pa.list_(pa.string())),
                pa.array([r["blocks"] for r in rows], pa.list_(pa.list_(pa.int64()))),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=SCANNED)

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, n_words long, n_base long, first_word long, last_word long, base_labels array<string>, blocks array<array<long>>"
    return docs.select("doc_id", "text").mapInArrow(scan, schema)


SCANNED = ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "blocks"]


def scan_licenses(docs: DataFrame, templates: tuple[tuple[str, str], ...] = TEMPLATES) -> DataFrame:
    """License labels of every document.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` tell where phrases of ``PHRASES`` stand;
    ``labels`` adds those of templates of which a text block holds ``CONTAINMENT`` of the distinct words,
    and ``score`` is the largest such share, or 1 where a phrase stands.  Null and empty texts have no
    words or labels.  Repeated rows are judged one by one; other columns are ignored.

    Template words are ordered by how rare they are in all documents.  A block can only hold enough of
    a template if they share a word among the template's rarest, so blocks and templates are joined on
    those; lengths and places in the order rule out more pairs before words are compared.
    """
    sets = [np.unique(hashed_words(text)) for _, text in templates]
    phrase_words = [hashed_words(p) for p in PHRASES]
    vocabulary = np.unique(np.concatenate([*sets, *phrase_words]))
    rank = np.empty(len(vocabulary), np.int64)
    rank[np.lexsort((vocabulary, word_counts(docs, vocabulary)))] = np.arange(len(vocabulary))
    rows, rare = [], np.zeros(len(vocabulary), bool)
    for k, ((label, _), words) in enumerate(zip(templates, sets, strict=True)):
        order = np.sort(rank[np.searchsorted(vocabulary, words)])
        least = ceil(CONTAINMENT * len(order))
        prefix = order[: len(order) - least + 1]
        rare |= np.isin(rank, prefix)
        rows.extend((k, label, order.tolist(), least, int(word), at) for at, word in enumerate(prefix))
    spark = docs.sparkSession
    prefixes = spark.createDataFrame(rows, "template int, label string, words array<long>, least int, word long, place int")

    span = max(len(hashed_words(text)) for _, text in templates)
    scanned = scanned_documents(docs, vocabulary, rank, rare, span)
    scanned = stored(scanned.withColumn("row", F.monotonically_increasing_id()), "license-scan")
    blocks = scanned.select("row", F.explode("blocks").alias("block")).where(F.size("block") > 0)
    placed = blocks.select("row", "block", F.posexplode("block").alias("at", "word"))
    left = F.least(F.size("block") - F.col("at"), F.size("words") - F.col("place"))
    pairs = placed.join(F.broadcast(prefixes), "word").where(
        (F.size("block") >= F.col("least")) & (F.least("at", "place") + left >= F.col("least"))
    )
    shared = F.size(F.array_intersect("block", "words"))
    matches = (
        pairs.withColumn("shared", shared)
        .where("shared >= least")
        .groupBy("row")
        .agg(F.collect_set("label").alias("found"), F.max(F.col("shared") / F.size("words")).alias("share"))
    )
    labels = F.array_sort(F.array_union("base_labels", F.coalesce("found", F.array().cast("array<string>"))))
    return scanned.drop("blocks").join(matches, "row", "left").select(
        "doc_id", "n_words", "n_base", "first_word", "last_word",
        F.array_join("base_labels", ",").alias("base_labels"),
        F.array_join(labels, ",").alias("labels"),
        F.when(F.col("n_base") > 0, 1.0).otherwise(F.coalesce("share", F.lit(0.0))).alias("score"),
    )


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License labels of every document."""
    return scan_licenses(read_table(spark, tables_dir, "documents"))
