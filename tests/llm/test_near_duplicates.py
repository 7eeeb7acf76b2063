"""Near-duplicate groups against a comparison of all pairs."""

from __future__ import annotations

import re

import numpy as np

from bidlab.llm.components import connected_components
from bidlab.llm.near_duplicates import near_duplicate_groups, similarity_sketch, without_near_duplicates


def shingles(text, size):
    words = re.findall(r"[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return set()
    n = min(size, len(words))
    return {tuple(words[i : i + n]) for i in range(len(words) - n + 1)}


def brute_force(texts, size, percent):
    sets = [shingles(t, size) for t in texts]
    root = list(range(len(texts)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                x, y = find(i), find(j)
                root[max(x, y)] = min(x, y)
    return {i: (len(s), find(i)) for i, s in enumerate(sets)}


def test_groups_equal_all_pairs(spark, documents, prose):
    texts = [None, "", " \n\t ", "one", "ONE", "a b", "A  b", "É b", "é b", " ".join(prose(30000))]
    for size in (12, 40, 200):
        for _ in range(6):
            original = prose(size)
            texts.append(" ".join(original))
            for _ in range(12):
                copy = list(original)
                for _ in range(prose.rng.randint(0, max(1, size // 25))):
                    copy[prose.rng.randrange(len(copy))] = prose(1)[0]
                texts.append(" ".join(copy))
    texts += texts[12:20]
    for size in (4, 5):
        got = {
            r.doc_id: (r.n_shingles, r.component_id)
            for r in near_duplicate_groups(documents(texts), size, 80).collect()
        }
        assert got == brute_force(texts, size, 80)


def test_large_group_is_compared_in_blocks(documents, prose):
    original = prose(60)
    texts = []
    for _ in range(700):
        copy = list(original)
        for _ in range(prose.rng.randint(0, 4)):
            copy[prose.rng.randrange(60)] = prose(1)[0]
        texts.append(" ".join(copy))
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicate_groups(documents(texts), 4).collect()}
    assert got == brute_force(texts, 4, 80)


def test_every_bin_fills_and_agreement_follows_similarity():
    rng = np.random.default_rng(1)
    pool = rng.integers(0, 2**64, 3000, dtype=np.uint64)
    assert (similarity_sketch(pool[:1]) != np.iinfo(np.uint64).max).all()
    a, b = similarity_sketch(pool[:2000], 1024), similarity_sketch(pool[500:2500], 1024)
    assert abs((a == b).mean() - 0.6) < 0.06


def test_components_of_paths_and_stars(spark):
    edges = [(i, i + 1) for i in range(1, 60)] + [(100, i) for i in range(101, 140)] + [(7, 7), (None, 3)]
    got = dict(connected_components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert got == {**{i: 1 for i in range(1, 61)}, **{i: 100 for i in range(100, 140)}}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_removal_keeps_columns_and_odd_rows(spark, prose):
    text = " ".join(prose(50))
    rows = [(1, text, "x"), (2, text + " end", "y"), (3, None, None), (None, text, "z"), (None, None, "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id string")
    kept = without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(map(str, kept.collect())) == sorted(map(str, [r for r in docs.collect() if r.doc_id != 2]))
    assert without_near_duplicates(docs.limit(0)).count() == 0


def test_rows_that_repeat_an_id_are_judged_by_their_own_text(spark, prose):
    one, two, three = (" ".join(prose(50)) for _ in range(3))
    rows = [
        ("a", 5, one + " end"), ("b", 5, two), ("c", 1, one), ("d", 9, two + " end"), ("e", 7, three), ("f", 7, three), ("g", 7, three + " end"),
    ]
    docs = spark.createDataFrame(rows, "name string, doc_id long, text string").repartition(3)
    kept = without_near_duplicates(docs)
    assert kept.columns == docs.columns
    names = {r.name for r in kept.collect()}
    assert names & set("abcd") == {"b", "c"} and len(names) == 3 and names - set("bc") <= set("efg")
    got = sorted((r.doc_id, r.component_id) for r in near_duplicate_groups(docs).collect())
    assert got == [(1, 1), (5, 1), (5, 5), (7, 7), (7, 7), (7, 7), (9, 5)]
