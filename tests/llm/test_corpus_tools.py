"""Fill-in-the-middle texts, filter audits and vector search against plain readings of their rules."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from ordermart.llm import vector_search
from ordermart.llm.fill_in_middle import WaveletMatrix, fill_in_middle, restored_text
from ordermart.llm.filter_audit import audit_filters
from ordermart.llm.vector_search import top_products

SPACE = "\x20\x09-\x0d"


def test_wavelet_ranks():
    values = np.random.default_rng(1).integers(0, 8, 500).astype(np.uint8)
    matrix, at = WaveletMatrix(values, 3), np.array([0, 1, 77, 499, 500])
    for value in range(8):
        assert matrix.rank(value, at).tolist() == [(values[:k] == value).sum() for k in at]


def plain_cut(doc_id: int, text: str) -> tuple:
    units = re.findall(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+", text)
    digest = hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()
    h = [int(digest[k : k + 8], 16) for k in range(0, 32, 8)]
    low, high = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(part) for part in (units[:low], units[low:high], units[high:]))
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 50:
        return len(units), "plain", None, None, text
    if h[3] % 100 < 80:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_middles(spark, documents, texts):
    # Made-up rows: marks inside a text, characters of several bytes, white space at the ends.
    more = {100 + k: t for k, t in enumerate(["a <P> b", " lead", "trail \n", "é漢 字\x0b😀  x y ", "\t"] * 8)}
    rows = documents.unionByName(spark.createDataFrame(list(more.items()), "doc_id long, text string"), allowMissingColumns=True)
    made = fill_in_middle(rows).withColumn("restored", restored_text(F.col("output"), F.col("form")))
    found = {r.doc_id: tuple(r)[1:] for r in made.collect()}
    for doc_id, text in (texts | more).items():
        assert found[doc_id] == (*plain_cut(doc_id, text or ""), text or ""), doc_id
    assert {f[1] for f in found.values()} == {"plain", "spm", "psm"}


def audited(rows: list[tuple], labels: dict) -> dict:
    """The audit by the book: every order applied to every document, one after another."""

    def failures(doc_id, text):
        words = re.findall(f"[^{SPACE}]+", text)
        found = "A" * (len(words) < 100) + "B" * (100 * len(set(words)) < 80 * len(words))
        found += "C" * (100 * len(re.findall("[A-Z]", text)) > 10 * len(text)) + "D" * bool(re.search("[#$%&*|]", text))
        copy = doc_id is not None and any(i is not None and i < doc_id and (t or "") == text for i, _, t in rows)
        return found + "E" * copy

    out: dict = {}
    for doc_id, lang, text in rows:
        failed, (good, toxic) = failures(doc_id, text or ""), labels.get(doc_id, (0, 0))
        for order in map("".join, permutations("ABCDE")):
            there = True
            for step, name in enumerate(order, 1):
                c = out.setdefault((lang or "", order, step), Counter())
                if name in failed:
                    c.update(removed=there, redundant=not there, unique_fails=failed == name)
                    c.update(good_lost=there and good == 1, toxic_lost=there and toxic == 1)
                    out.setdefault((lang or "", name), Counter())["shapley"] += there
                    there = False
                c["kept"] += there
    fields = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost")
    return {
        k: (*(c[f] for f in fields), out.get((k[0], k[1][k[2] - 1]), Counter())["shapley"]) for k, c in out.items() if len(k) == 3
    }


def test_filter_audit(spark):
    rng = random.Random(3)
    vocabulary = [f"w{k}" for k in range(400)] + ["LOUD"] * 40
    texts = [" ".join(rng.choices(vocabulary, k=rng.choice([20, 120, 150]))) + rng.choice(["", " #", "\t"]) for _ in range(12)]
    texts += ["", None, " \n ", "A" * 50, "word " * 200]
    rows = [(k, rng.choice(["de", "en", None]), rng.choice(texts)) for k in range(60)]
    rows += [(None, "de", texts[0]), (7, *rows[7][1:]), (7, *rows[7][1:])]
    labels = {k: (k % 2, k % 3 % 2) for k in range(0, 60, 4)}
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, lang string, text string, n int, part string")
    marks = spark.createDataFrame([(k, *v) for k, v in labels.items()], "doc_id long, quality int, toxic int")
    found = {tuple(r)[:3]: tuple(r)[3:] for r in audit_filters(docs, marks).collect()}
    assert found == audited(rows, labels)
    assert audit_filters(docs.limit(0), marks).count() == 0


@pytest.mark.parametrize("size", [vector_search.SHARD_ROWS, 16])
def test_top_products(spark, monkeypatch, size):
    """One or many shards give each query's best vectors, ties and vectors of odd lengths included."""
    monkeypatch.setattr(vector_search, "SHARD_ROWS", size)
    monkeypatch.setattr(vector_search, "BLOCK_QUERIES", 4)
    rng = np.random.default_rng(5)
    vectors = {k: np.round(rng.normal(size=8), 2).tolist() for k in range(150)}
    vectors |= {k: vectors[3] for k in range(150, 200)}  # a third of all rows are copies
    vectors |= {200: [0.5] * 3, 201: [], 202: [1e8] * 8, 203: [-1e8, 1.0]}
    odd = [(210, None), (211, [1.0, None]), (212, [float("nan")] * 8), (213, [float("inf")] * 8), (None, [9.0] * 8)]
    table = spark.createDataFrame([*vectors.items(), *odd], "vec_id long, embedding array<double>")
    table = table.selectExpr("*", "1 as terms", "'x' as ids", "2 as score")
    found: dict = {}
    for r in top_products(table, table.where("vec_id % 5 = 0"), top=7).collect():
        found.setdefault(r.query_id, {})[r["rank"]] = (r.vec_id, r.score)
    whole = {k: [int(np.floor(64 * x)) for x in v] for k, v in vectors.items()}
    for query in (k for k in whole if k % 5 == 0):
        scores = sorted((-sum(a * b for a, b in zip(whole[query], v)), k) for k, v in whole.items() if k != query)
        assert found.pop(query) == {n: (k, -s) for n, (s, k) in enumerate(scores[:7], 1)}, query
    assert not found
    assert top_products(table.limit(0), table.limit(0)).count() == 0
