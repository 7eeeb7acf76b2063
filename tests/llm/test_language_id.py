"""Language identification: accuracy on held-out documents, and odd rows."""

from __future__ import annotations

import random

import numpy as np

from bidlab.llm.language_id import SIZE, clustered, gram_counts, held_out, identify_languages

#: Made-up languages: each draws its words from its own syllables.
SYLLABLES = {"aa": ["ba", "no", "ti", "re"], "bb": ["ск", "до", "ра", "но"], "cc": ["sch", "ung", "ei", "no"]}


def made_up(n: int, seed: int = 1):
    rng = random.Random(seed)
    for i in range(n):
        lang = rng.choice(list(SYLLABLES))
        words = ["".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(rng.randint(3, 40))]
        yield i, " ".join(words), lang, "text of another column"


def test_held_out_documents(spark):
    rows = list(made_up(400))
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, score string").repartition(4)
    got = {r.doc_id: r for r in identify_languages(df).collect()}
    assert len(got) == 400 and sum(r.held_out for r in got.values()) > 40
    assert all(got[i].held_out == held_out(i) for i, *_ in rows)
    right = [got[i].lang_pred == lang for i, _, lang, _ in rows if held_out(i)]
    assert np.mean(right) > 0.97
    assert all(0 <= r.score <= 1 for r in got.values())


def test_labels_of_held_out_documents_change_nothing(spark):
    rows = [r[:3] for r in made_up(150)]
    wrong = [(i, text, "aa" if held_out(i) else lang) for i, text, lang in rows]
    schema = "doc_id long, text string, lang string"
    one, two = (
        {r.doc_id: (r.lang_pred, round(r.score, 6)) for r in identify_languages(spark.createDataFrame(t, schema)).collect()}
        for t in (rows, wrong)
    )
    assert one == two


def test_odd_rows(spark):
    taught = [r[:3] for r in made_up(60)]
    odd = [(1000, None, "aa"), (1001, "", "aa"), (1002, "12 %% ½ ²_", "aa"), (None, "bano tire", None), (1003, "bano " * 300_000, None)]
    df = spark.createDataFrame(taught + odd, "doc_id long, text string, lang string")
    got = {r.doc_id: r for r in identify_languages(df).collect()}
    assert [(got[i].lang_pred, got[i].score) for i in (1000, 1001, 1002)] == [("und", 0.0)] * 3
    assert got[None].held_out and got[None].lang_pred == got[1003].lang_pred == "aa"


def test_without_labels(spark):
    schema = "doc_id long, text string, lang string"
    assert identify_languages(spark.createDataFrame([], schema)).count() == 0
    only = identify_languages(spark.createDataFrame([(1, "bano", None)], schema)).first()
    assert (only.lang_pred, only.score) == ("und", 0.0)


def test_long_texts_count_every_pair_and_triple():
    text = "bano tire " * 150_000
    counts = gram_counts(text)
    assert counts.sum() == 2 * (len(text) + 1) - 3 and len(counts) == SIZE


def test_clusters_part_unlike_vectors():
    vectors = np.repeat(np.eye(4), 10, axis=0)
    centres, radii = clustered(vectors, clusters=4)
    assert sorted(centres.argmax(1)) == [0, 1, 2, 3] and np.allclose(radii, 1)
