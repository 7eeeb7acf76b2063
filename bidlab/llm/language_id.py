"""Language of each document, by the nearest of several centroids a language.

A text becomes a vector of hashed pairs and triples of bytes, weighed by how
rare they are (TF-IDF) and scaled to length one. Each language's training
documents are clustered, so that unlike kinds of text get centroids of their
own. A document takes the language of the centroid with the largest cosine;
one that lies further out than nearly all of that centroid's own documents is
marked as rejected.

Document frequencies come from all training documents. Clusters are fitted to
a sample of at most about ``SAMPLE`` documents a language.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidlab.llm.stages import written

FOLDS, HELD_OUT = 5, 0
SIZE_BITS = 13
SIZE = 1 << SIZE_BITS
SAMPLE = 2_000
#: Only so many of the most frequent labels are learned.
LANGUAGES = 300
CLUSTERS = 4
#: Share of a cluster's own documents that lie outside its radius.
OUTSIDE = 0.002
UNKNOWN = "und"

LETTER = regex.compile(r"\p{L}")
#: ASCII characters but letters become spaces; bytes of other scripts stay.
SPACED = bytes(i if i > 127 or chr(i).isalpha() else 32 for i in range(256))
PIECE = 1 << 20


def _crc(doc_id: int | None) -> int | None:
    return None if doc_id is None else zlib.crc32(str(doc_id).encode())


def held_out(doc_id: int | None) -> bool:
    """Whether a document is kept out of training; one without an id always is."""
    return doc_id is None or _crc(doc_id) % FOLDS == HELD_OUT


def gram_counts(text: str | None) -> np.ndarray | None:
    """How often each hashed pair or triple of bytes occurs; None for a text without letters."""
    if not text or not LETTER.search(text):
        return None
    data = np.frombuffer(b" %b " % b" ".join(text.lower().encode().translate(SPACED).split()), np.uint8)
    counts = np.zeros(SIZE)
    for at in range(0, len(data) - 1, PIECE):
        b = data[at : at + PIECE + 2].astype(np.uint32)
        pairs = b[:-1] | b[1:] << 8
        triples = pairs[:-1] | b[2:] << 16
        for grams, factor in ((pairs[:PIECE], 2654435761), (triples, 2246822519)):
            counts += np.bincount(grams * np.uint32(factor) >> np.uint32(32 - SIZE_BITS), minlength=SIZE)
    return counts


def _scaled(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=-1, keepdims=True), 1e-12)


def clustered(vectors: np.ndarray, clusters: int = CLUSTERS, passes: int = 12) -> tuple[np.ndarray, np.ndarray]:
    """Centroids of unit vectors by cosine, and the least cosine that belongs to each.

    The first centroid is the common direction; each next one starts from the
    vector that is furthest from those before.
    """
    centres = _scaled(vectors.mean(0, keepdims=True))
    while len(centres) < min(clusters, len(vectors)):
        nearest = (vectors @ centres.T).max(1)
        if nearest.min() > 1 - 1e-9:
            break
        centres = np.vstack([centres, vectors[nearest.argmin()]])
    for _ in range(passes):
        own = (vectors @ centres.T).argmax(1)
        centres = _scaled(np.array([vectors[own == k].mean(0) for k in np.unique(own)]))
    near = vectors @ centres.T
    own = near.argmax(1)
    kept = np.unique(own)
    return centres[kept], np.array([np.quantile(near[own == k, k], OUTSIDE) for k in kept])


class LanguageCentroids:
    """Weights of the byte groups and the centroids of every learned language."""

    def __init__(self, weights: np.ndarray, names: list[str], centres: np.ndarray, radii: np.ndarray) -> None:
        self.weights, self.names, self.centres, self.radii = weights, names, centres, radii

    def nearest(self, counts: np.ndarray | None) -> tuple[str, float, bool]:
        """Language, cosine and whether the text lies too far out."""
        if counts is None or not self.names:
            return UNKNOWN, 0.0, True
        near = self.centres @ _scaled(counts * self.weights)
        best = int(near.argmax())
        return self.names[best], float(np.clip(near[best], 0, 1)), bool(near[best] < self.radii[best])


def learn_languages(docs: DataFrame) -> LanguageCentroids:
    """Centroids from the labelled documents of ``docs`` (``doc_id``, ``text``, ``lang``) that are not held out."""
    labelled = docs.where("lang is not null and doc_id is not null").where(
        F.crc32(F.col("doc_id").cast("string")) % FOLDS != HELD_OUT
    )
    sizes = labelled.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(LANGUAGES).collect()
    share = {r.lang: SAMPLE / r["count"] for r in sizes}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, documents = np.zeros(SIZE, np.int64), 0

        def row(lang: str | None, places: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
            return pa.record_batch([pa.array([lang], pa.string()), pa.array([places]), pa.array([counts])], ["lang", "places", "counts"])

        for batch in batches:
            for doc_id, text, lang in zip(*(c.to_pylist() for c in batch.columns)):
                counts = gram_counts(text)
                if counts is None:
                    continue
                places = np.flatnonzero(counts)
                seen[places] += 1
                documents += 1
                # multiplied, so that the choice does not follow the folds
                if _crc(doc_id) * 2654435761 % 2**32 < share.get(lang, 0) * 2**32:
                    yield row(lang, places, counts[places].astype(np.int64))
        yield row(None, np.arange(SIZE + 1), np.append(seen, documents))

    counted = written(labelled.select("doc_id", "text", "lang").mapInArrow(count, "lang string, places array<long>, counts array<long>"), "languages")
    sums = (
        counted.where("lang is null").select(F.posexplode("counts").alias("i", "n"))
        .groupBy("i").agg(F.sum("n").alias("n")).orderBy("i").collect()
    )
    seen = np.array([r.n for r in sums] or [0] * (SIZE + 1), float)
    weights = np.log((seen[-1] + 1) / (seen[:-1] + 1)) + 1

    def cluster(table: pa.Table) -> pa.Table:
        vectors = np.zeros((len(table), SIZE), np.float32)
        for v, places, counts in zip(vectors, table["places"].to_pylist(), table["counts"].to_pylist()):
            v[places] = counts
        centres, radii = clustered(_scaled(vectors * weights.astype(np.float32)))
        return pa.table({
            "lang": pa.array([table["lang"][0].as_py()] * len(centres), pa.string()),
            "centre": pa.array(list(centres.astype(np.float32)), pa.list_(pa.float32())), "radius": pa.array(radii, pa.float64()),
        })

    found = counted.where("lang is not null").groupBy("lang").applyInArrow(cluster, "lang string, centre array<float>, radius double")
    found = sorted(found.collect(), key=lambda r: (r.lang, r.centre))
    centres = np.array([r.centre for r in found], np.float32).reshape(-1, SIZE)
    return LanguageCentroids(weights, [r.lang for r in found], centres, np.array([r.radius for r in found]))


def identify_languages(docs: DataFrame) -> DataFrame:
    """The language of every document of ``docs`` (``doc_id``, ``text``, ``lang``).

    Documents whose ``crc32(doc_id) mod 5`` is 0 are held out; the labels of the
    others teach the centroids, and no label is read when a language is
    predicted. Returns ``doc_id``, ``held_out``, ``lang_pred``, ``score`` (the
    cosine, 0 to 1) and ``rejected``, one row for each input row. A null text or
    one without letters is ``und`` with score 0, and so is every text if no
    label was learned. Rows without an id are held out. Repeated rows are
    judged one by one; other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.col("lang").cast("string"))
    shared = docs.sparkSession.sparkContext.broadcast(learn_languages(docs))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_pylist()
            found = [shared.value.nearest(gram_counts(text)) for text in batch.column(1).to_pylist()]
            names, scores, rejected = zip(*found) if found else ((), (), ())
            yield pa.record_batch(
                [batch.column(0), pa.array(map(held_out, ids), pa.bool_()), pa.array(names, pa.string()),
                 pa.array(scores, pa.float64()), pa.array(rejected, pa.bool_())],
                ["doc_id", "held_out", "lang_pred", "score", "rejected"],
            )

    return docs.select("doc_id", "text").mapInArrow(
        judge, "doc_id long, held_out boolean, lang_pred string, score double, rejected boolean"
    )
