"""Text quality without hand-made labels.

Simple heuristics vote on each document: good, poor, or no opinion. They
overlap and err, so expectation-maximisation estimates from all documents how
far each one can be trusted, and gives every pattern of votes a chance of
being good. These chances then train a linear scorer on hashed word shapes,
which judges documents by more than the heuristics look at.

Only counts of vote patterns (at most 3 to the number of heuristics) and a
bounded training sample reach the driver.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidlab.llm.linear import fit_ordinal, sigmoid
from bidlab.llm.words import as_bytes, word_hashes

TRAINING_ROWS = 10_000
FEATURES = 512
GOOD, POOR, NONE = "g", "p", "-"

#: Each heuristic: what it measures, up to which value it says good, from which it says poor.
HEURISTICS = {
    "repeats the word before": (0.05, 0.2),
    "pairs of words that recur": (0.5, 0.65),
    "words in capitals": (0.1, 0.3),
    "words with odd symbols": (0.05, 0.2),
    "words of symbols only": (0.1, 0.25),
    "odd symbols per letter": (0.05, 0.12),
    "lines that repeat": (0.3, 0.6),
}

#: Letters as a or A (beyond ASCII: a), digits as 0, white space as a space; symbols stand for themselves.
_SHAPE = bytes(
    97 if i >= 128 or 97 <= i < 123 else 65 if 65 <= i < 91 else 48 if 48 <= i < 58 else 32 if i in b"\t\n\r\v\f " else i
    for i in range(256)
)
_ORDINARY = frozenset(b"aA0 .,;:'\"?-()")


def _shapes(text: bytes) -> tuple[list[bytes], np.ndarray]:
    """The words' shapes, runs of one kind shortened (``Abc!!`` is ``Aa!``), and their distinct bytes' counts."""
    data = np.frombuffer(text.translate(_SHAPE), np.uint8)
    first = np.ones(len(data), bool)
    first[1:] = data[1:] != data[:-1]
    return data[first].tobytes().split(), np.bincount(data, minlength=256)


def _measures(text: bytes) -> tuple[list[float], np.ndarray]:
    """The heuristics' measures and the hashed features of one text."""
    shapes, counts = _shapes(text)
    features = np.zeros(FEATURES)
    if not shapes:
        return [0.0] * len(HEURISTICS), features
    tally: dict[bytes, int] = {}
    for shape in shapes:
        tally[shape] = tally.get(shape, 0) + 1
    total = len(shapes)
    hashes = word_hashes(text)
    repeats = float((hashes[1:] == hashes[:-1]).mean()) if total > 1 else 0.0
    pairs = hashes[1:] * np.uint64(3) + hashes[:-1]
    recurring = 1 - len(np.unique(pairs)) / max(len(pairs), 1) if len(pairs) else 0.0
    capitals = odd = plain = 0
    for shape, n in tally.items():
        features[zlib.crc32(shape) % FEATURES] += n / total
        letters = b"a" in shape or b"A" in shape
        capitals += n * (b"A" in shape and not shape.startswith((b"Aa", b"a")))
        odd += n * (not _ORDINARY.issuperset(shape))
        plain += n * (not letters and b"0" not in shape)
    features[zlib.crc32(b"repeats the word before") % FEATURES] += repeats
    features[zlib.crc32(b"pairs of words that recur") % FEATURES] += recurring
    letters = counts[97] + counts[65]
    symbols = len(text) - counts[list(_ORDINARY)].sum()
    lines = [line for line in text.split(b"\n") if line.strip()]
    repeated = 1 - len(set(lines)) / len(lines)
    measures = [repeats, recurring, capitals / total, odd / total, plain / total, symbols / max(letters, 1), repeated]
    return measures, np.sqrt(features)


def _votes(measures: list[float]) -> str:
    return "".join(
        GOOD if m <= good else POOR if m >= poor else NONE for m, (good, poor) in zip(measures, HEURISTICS.values())
    )


def _vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        votes = [_votes(_measures(t or b"")[0]) for t in as_bytes(batch.column(1))]
        yield pa.record_batch([batch.column(0), pa.array(votes, pa.string())], ["doc_id", "votes"])


def chances_of_patterns(patterns: dict[str, int], rounds: int = 200) -> dict[str, float]:
    """For each pattern of votes the chance that such a document is good.

    ``patterns`` counts documents. Each heuristic has, for good and for poor
    documents, a rate of each vote; rates and chances are refined in turn. The
    start takes any vote for poor as a sign of a poor document, since most
    heuristics know only one kind of fault.
    """
    names = sorted(patterns)
    if not names:
        return {}
    weight = np.array([patterns[n] for n in names], float)
    votes = np.array([[[v == kind for kind in (GOOD, POOR, NONE)] for v in n] for n in names], float)
    good = np.array([0.1 if POOR in n else 0.9 for n in names])
    for _ in range(rounds):
        logs = []
        for share in (good, 1 - good):
            mass = weight * share
            rates = (np.einsum("p,pvk->vk", mass, votes) + 0.1) / (mass.sum() + 0.3)
            logs.append(np.log((mass.sum() + 1) / (weight.sum() + 2)) + np.einsum("pvk,vk->p", votes, np.log(rates)))
        good = sigmoid(logs[0] - logs[1])
    return dict(zip(names, map(float, good)))


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [_measures(t or b"") for t in as_bytes(batch.column(0))]
        yield pa.record_batch(
            [batch.column(1), pa.array([_votes(m) for m, _ in found], pa.string()),
             pa.array([f.astype(np.float32) for _, f in found], pa.list_(pa.float32()))],
            ["draw", "votes", "features"],
        )


def fit_quality(docs: DataFrame, rows: int = TRAINING_ROWS) -> tuple[np.ndarray, float]:
    """Weights and threshold of the scorer; the votes of all documents, ``rows`` of them for the weights."""
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    counted = texts.mapInArrow(_vote, "doc_id long, votes string").groupBy("votes").count().collect()
    chances = chances_of_patterns({r.votes: r["count"] for r in counted})
    if not chances:
        return np.zeros(FEATURES), -10.0
    draw = F.xxhash64("doc_id", F.lit("quality"))
    share = min(1.0, 2 * rows / sum(r["count"] for r in counted))
    # the sample is measured where its texts are, so that only numbers are moved
    sample = texts.where(F.abs(draw % 1_000_000) <= share * 1_000_000).select("text", draw.alias("draw"))
    measured = sample.mapInArrow(_features, "draw long, votes string, features array<float>")
    found = measured.orderBy("draw").limit(rows).select("votes", "features").toArrow()
    if not found.num_rows:
        return np.zeros(FEATURES), -10.0
    features = found["features"].combine_chunks().flatten().to_numpy().reshape(-1, FEATURES).astype(float)
    weights, thresholds = fit_ordinal(features, np.array([[chances[v]] for v in found["votes"].to_pylist()]))
    return weights, float(thresholds[0])


def _scorer(model, names: list[str]):
    text_at = names.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, threshold = model.value
        for batch in batches:
            scores = [float(sigmoid(_measures(t or b"")[1] @ weights - threshold)) for t in as_bytes(batch.column(text_at))]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())], [*names, "quality_score"])

    return run


def quality(docs: DataFrame, rows: int = TRAINING_ROWS) -> DataFrame:
    """Quality of every document: ``doc_id``, ``quality_score`` (chance of being good) and ``good``.

    One row for each input row. Null, empty and blank texts score 0. Other
    columns are ignored.
    """
    scored = _scored(docs.select("doc_id", F.col("text").cast("string").alias("text")), rows)
    return scored.select("doc_id", "quality_score", (F.col("quality_score") > 0.5).alias("good"))


def _scored(docs: DataFrame, rows: int) -> DataFrame:
    model = docs.sparkSession.sparkContext.broadcast(fit_quality(docs, rows))
    schema = docs.withColumn("quality_score", F.lit(0.0).cast("double")).schema
    schema["quality_score"].nullable = True
    scored = docs.mapInArrow(_scorer(model, docs.columns), schema)
    blank = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"\s+", " ")) == ""
    return scored.withColumn("quality_score", F.when(blank, 0.0).otherwise(F.col("quality_score")))


def good_documents(docs: DataFrame, rows: int = TRAINING_ROWS) -> DataFrame:
    """The documents more likely good than poor, with all columns of ``docs``."""
    inner = docs.select(F.struct("*").alias("row"), "doc_id", F.col("text").cast("string").alias("text"))
    return _scored(inner, rows).where("quality_score > 0.5").select("row.*")
