"""Inputs of the corpus operators' tests: small rows that each test builds."""

from __future__ import annotations

import random

import pytest


@pytest.fixture()
def documents(spark):
    """Builds a documents table from texts; ids count from 0 unless given."""

    def build(texts, ids=None):
        rows = [(i, t) for i, t in zip(ids or range(len(texts)), texts)]
        return spark.createDataFrame(rows, "doc_id long, text string").repartition(3)

    return build


@pytest.fixture()
def prose():
    """Made-up word sequences, the same on every run."""
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(400)]

    def build(n: int) -> list[str]:
        return rng.choices(words, k=n)

    build.rng = rng
    return build
