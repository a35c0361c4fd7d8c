"""Rows for the text operators: ordinary documents and odd ones, all made up for the tests."""

from __future__ import annotations

import random

import pytest

WORDS = [a + b + c for a in ("ka", "lo", "mi", "ne", "su") for b in ("ra", "ti", "vo", "pe") for c in ("", "n", "st")]


def sentence(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="session")
def texts() -> dict[int | None, str | None]:
    """Texts by id: plain, copied, nearly copied, sharing a passage, empty, null, blank and very long."""
    rng = random.Random(7)
    shared = sentence(rng, 60)
    plain = [sentence(rng, rng.randint(20, 150)) for _ in range(30)]
    found = dict(enumerate(plain))
    found |= {40 + k: plain[k] for k in range(5)}
    found |= {50 + k: plain[k + 10] + " extra" for k in range(5)}
    found |= {60 + k: f"{sentence(rng, 30)}\n{shared}\n{sentence(rng, 30)}" for k in range(5)}
    found |= {70: "", 71: None, 72: " \n\t ", 73: "one", 74: sentence(rng, 20_000), 75: "é ñ 漢字 <|im_end|> ▁x", 76: "a" * 3000}
    return found


@pytest.fixture(scope="session")
def documents(spark, texts):
    """The texts as a table, with columns whose names operators use themselves."""
    rows = [(i, t, "x", 1.0, 7) for i, t in texts.items()]
    return spark.createDataFrame(rows, "doc_id long, text string, component_id string, score double, n int")


@pytest.fixture(scope="session")
def no_documents(documents):
    return documents.limit(0)
