"""Exact duplicates against plain grouping in Python."""

from __future__ import annotations

import hashlib
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from bidlab.llm import exact_duplicates
from bidlab.llm.exact_duplicates import exact_duplicate_groups, without_exact_duplicates


def expected(rows):
    groups = {}
    for i, text in rows:
        groups.setdefault(re.sub("[ \t-\r]+", " ", text or ""), []).append(i)
    out = []
    for text, ids in groups.items():
        known = [i for i in ids if i is not None]
        keep, kept = min(known, default=None), False
        for i in sorted(ids, key=lambda i: (i is None, i)):
            out.append((i, keep, len(ids), i == keep and not kept, hashlib.sha256(text.encode()).hexdigest()))
            kept = kept or i == keep
    return sorted(out, key=str)


@pytest.mark.parametrize("part_rows", [1000, 7])
def test_groups_equal_plain_grouping(documents, prose, monkeypatch, part_rows):
    monkeypatch.setattr(exact_duplicates, "LEAST_PART", part_rows)
    texts = ["a b", "a \n b", " a b", "A b", "a\xa0b", "", None, " ", "\t\n", "long " * 20000, "long  " * 20000]
    texts += ["the same text"] * 60 + [" ".join(prose(3)) for _ in range(40)]
    ids = [*range(3, 3 + len(texts))]
    rows = [*zip(ids, texts), (5, "the same text"), (14, "the same text"), (14, "the same text"), (None, "a b"), (None, "only"), (None, "only")]
    docs = documents([t for _, t in rows], [i for i, _ in rows])
    got = exact_duplicate_groups(docs).collect()
    assert sorted(map(tuple, got), key=str) == expected(rows)
    kept = without_exact_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((str(r.doc_id) for r in kept.collect())) == sorted(str(r.doc_id) for r in got if r.kept)


def test_copies_of_a_common_text_stay_apart(spark, documents, monkeypatch):
    monkeypatch.setattr(exact_duplicates, "LEAST_PART", 20)
    small = "spark.sql.adaptive.coalescePartitions.enabled"  # else so few rows share one task
    spark.conf.set(small, "false")
    try:
        got = exact_duplicate_groups(documents(["the same text"] * 1000))
        sizes = Counter(r.task for r in got.withColumn("task", F.spark_partition_id()).collect()).values()
    finally:
        spark.conf.unset(small)
    assert sum(sizes) == 1000 and max(sizes) < 800


def test_empty_table_and_clashing_columns(spark):
    docs = spark.createDataFrame([(1, "x", "p", 2), (2, "x", None, None)], "doc_id long, text string, part string, digest int")
    assert [tuple(r) for r in without_exact_duplicates(docs).collect()] == [(1, "x", "p", 2)]
    assert without_exact_duplicates(docs.limit(0)).count() == 0
    assert exact_duplicate_groups(docs.limit(0)).count() == 0
