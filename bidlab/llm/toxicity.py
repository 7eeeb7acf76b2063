"""Severity of toxic language, by ordinal regression on hashed words.

A cumulative-link model shares one set of word weights across rising
thresholds, one per grade. Only words that labelled documents tie to toxicity
carry a weight, so the length of a document does not matter. The model is
fitted on a bounded sample of labelled documents and applied to all of them.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidlab.llm.decontamination import WORDS
from bidlab.llm.linear import fit_ordinal, sigmoid
from bidlab.llm.words import as_bytes

LABELLED_ROWS = 10_000
FEATURES = 1_000
GRADES = 3
LEAST_EVIDENCE = 6.0
LEAST_LIFT = 3.0


def _features(text: bytes | None) -> set[int]:
    return {zlib.crc32(word) for word in set((text or b"").translate(WORDS).split())}


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [sorted(_features(t)) for t in as_bytes(batch.column(1))]
        yield pa.record_batch([batch.column(0), batch.column(2), pa.array(found, pa.list_(pa.int64()))], ["row", "toxic", "words"])


class SeverityModel:
    """Word weights and grade thresholds; small enough to travel with each task."""

    def __init__(self, weights: dict[int, float], thresholds: np.ndarray) -> None:
        self.weights, self.thresholds = weights, thresholds

    def above(self, texts: list[bytes | None]) -> np.ndarray:
        """For each text, the chance of each grade being exceeded."""
        known = self.weights.keys()
        scores = [sum(self.weights[w] for w in sorted(known & _features(t))) for t in texts]
        return sigmoid(np.array(scores, float).reshape(-1, 1) - self.thresholds)


def fit_severity(docs: DataFrame, labels: DataFrame, rows: int = LABELLED_ROWS, grades: int = GRADES) -> SeverityModel:
    """A model from ``labels`` (``doc_id``, ``toxic`` 0 or 1) on at most ``rows`` of them.

    Labels only say whether a document is toxic. Toxic ones are graded from 1
    to ``grades - 1`` by how many distinct words they have that labelled
    documents tie to toxicity. Without toxic or without clean documents to
    learn from, every document gets the lowest grade.
    """
    chosen = (
        labels.where("toxic in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    )
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select(
        F.monotonically_increasing_id().alias("row"), "text", F.col("toxic").cast("int").alias("toxic")
    )
    hashed = sample.mapInArrow(_hashed, "row long, toxic int, words array<long>").persist()
    try:
        total, toxic = hashed.agg(F.count("*"), F.sum("toxic")).first()
        if not toxic or toxic == total:
            return SeverityModel({}, np.full(grades - 1, 10.0))
        rate = toxic / total
        excess = F.sum("toxic") - F.count("*") * rate
        chosen_words = (
            hashed.select("toxic", F.explode("words").alias("word")).groupBy("word")
            .agg((excess / F.sqrt(F.count("*") * rate * (1 - rate))).alias("evidence"), F.avg("toxic").alias("share"))
            # a word that is merely frequent in long documents tells nothing
            .where((F.col("evidence") > LEAST_EVIDENCE) & (F.col("share") > min(0.9, LEAST_LIFT * rate)))
            .orderBy(F.desc("evidence"), "word").limit(FEATURES)
        )
        words = {r.word: (i, r.evidence) for i, r in enumerate(chosen_words.collect())}
        known = F.array(*map(F.lit, words)) if words else F.array().cast("array<long>")
        found = hashed.orderBy("row").select("toxic", F.array_intersect("words", known).alias("words")).collect()
    finally:
        hashed.unpersist()
    presence = np.zeros((len(found), len(words)))
    for i, r in enumerate(found):
        presence[i, [words[w][0] for w in r.words]] = 1
    is_toxic = np.array([r.toxic for r in found]) == 1
    strong = presence @ np.array([e > 0 for _, e in words.values()], float) if words else np.zeros(len(found))
    cuts = np.quantile(strong[is_toxic], np.arange(1, grades - 1) / (grades - 1))
    above = np.column_stack([is_toxic, *(is_toxic & (strong > c) for c in cuts)]).astype(float)
    # one telling word must suffice, so its weight is hardly held back
    weights, thresholds = fit_ordinal(presence, above, penalty=1e-6, steps=600)
    return SeverityModel({w: float(weights[i]) for w, (i, _) in words.items()}, thresholds)


def toxicity(docs: DataFrame, labels: DataFrame, rows: int = LABELLED_ROWS) -> DataFrame:
    """Expected severity of every document.

    Returns ``doc_id``, ``toxic`` (more likely than not above the lowest
    grade), ``toxic_score`` (that chance) and ``severity`` (the expected grade,
    from 0), one row for each input row. Null and empty texts have no words and
    are judged by the thresholds alone. Other columns are ignored.
    """
    model = docs.sparkSession.sparkContext.broadcast(fit_severity(docs, labels, rows))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            above = model.value.above(as_bytes(batch.column(1)))
            yield pa.record_batch(
                [batch.column(0), pa.array(above[:, 0] > 0.5), pa.array(above[:, 0]), pa.array(above.sum(1))],
                ["doc_id", "toxic", "toxic_score", "severity"],
            )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, toxic boolean, toxic_score double, severity double"
    )
