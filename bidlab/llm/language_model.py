"""Scoring documents with a language model learned from the corpus itself.

A document is read word by word. What comes next is predicted by logistic
context mixing (``word_order``), bit by bit of the word's code, from the words
before it. Which of the words with that code it is follows from how often the
training documents have each of them, counted apart for the corpus's main
languages; the document's own words tell its language, so the score needs no
label. A word that no training document has is spelled out byte by byte
(``spelling``), by mixing too.

Words are counted once per distinct word (see ``vocabulary``). The mixing weights
are learned from all training documents and all their distinct words. The driver
gets only sums and tables of fixed size.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidlab.llm import mixing, spelling, word_order
from bidlab.llm.spelling import SpellingModel
from bidlab.llm.stages import written
from bidlab.llm.vocabulary import (
    back_in_place, distinct_words, in_buckets, in_order, number_words, packed, packed_words, unpacked, unpacked_words,
)
from bidlab.llm.word_order import CODES, WordOrderModel
from bidlab.llm.words import LOWER

FOLDS, HELD_OUT = 7, 2
LANGUAGES = 7
PIECES = 64
#: Distinct words whose spelling is looked at together.
SPELLED = 20_000
#: How many parts' tables one task adds up at a time.
MERGED = 64
#: Documents are scored together up to this many words.
RUN = 500_000
#: Log probabilities travel in steps of this size, rounded down.
STEP = 1 / 1024
END = b"\n"


def held_out(doc_id: int | None) -> bool:
    """Whether a document is kept out of training; one without an id always is."""
    return doc_id is None or zlib.crc32(str(doc_id).encode()) % FOLDS == HELD_OUT


def _words(text: str) -> list[bytes]:
    return [*text.encode().translate(LOWER).split(), END]


def _tally(languages: list[str]) -> Callable:
    """Counts of each word in the training documents, by language; the last count is for all others."""

    def tally(rows: list[tuple], owner: np.ndarray, places: np.ndarray, words: int) -> list[np.ndarray]:
        number = {name: i for i, name in enumerate(languages)}
        group = np.array([-1 if held_out(r[0]) else number.get(r[2], len(number)) for r in rows])
        of_place = group[owner]
        return [
            np.bincount(places[of_place == g], minlength=words).astype(np.uint32) for g in range(len(languages) + 1)
        ]

    return tally


def _merged(words: list[bytes], lists: list) -> np.ndarray:
    counts = np.zeros((len(lists[0][1]), len(words)), np.int64)
    for own, tallies in lists:
        for total, part in zip(counts, tallies):
            total[own] += part  # a block lists a word once
    return counts


def _hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(zlib.crc32, words), np.uint32, len(words))


def _sums(counts: np.ndarray) -> np.ndarray:
    """Distinct words, words seen once, and all words by language; adds up over buckets."""
    total = counts.sum(0)
    return np.concatenate([[(total > 0).sum(), (total == 1).sum()], counts.sum(1)]).astype(float)


def _masses(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """What the weights of all words with a code add up to: a row for each language, and one for all alike."""
    total = counts.sum(0)
    kept = total / (total + 1)
    code = word_order.codes(hashes)
    return np.array([np.bincount(code, part, CODES) for part in (*(counts * kept), kept)])


class LanguageModel:
    """Probabilities of words: codes by the words before them, then words by their counts."""

    def __init__(
        self, sums: np.ndarray, masses: np.ndarray, spelled: SpellingModel, followers: np.ndarray, sample: list[np.ndarray]
    ) -> None:
        """``sample``: see ``WordOrderModel``."""
        self.distinct, once = sums[:2]
        self.total = sums[2:].sum()
        self.prior = (sums[2:] + 1) / (sums[2:] + 1).sum()
        self.new = (once + 1) / (self.total + 2) if self.total else 1.0
        self.mass = masses[:-1] / self.prior[:, None] + masses[-1]
        self.order = WordOrderModel(self.mass, self.prior, followers, sample)
        self.spelling = spelled

    def within_code(self, words: list[bytes], hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Log10 probability of each word among those of its code, by language; of unknown words, their whole one."""
        total = counts.sum(0)
        logs = np.empty(counts.shape)
        known, new = np.flatnonzero(total), np.flatnonzero(total == 0)
        share = total[known] / (total[known] + 1)
        weight = counts[:, known] * share / self.prior[:, None] + share
        logs[:, known] = np.log10(weight / self.mass[:, word_order.codes(hashes[known])])
        if self.new < 1:
            logs[:, known] += np.log10(1 - self.new)
        for at in range(0, len(new), SPELLED):
            part = new[at : at + SPELLED]
            logs[:, part] = self.spelling.log10([words[i] for i in part], False) + np.log10(self.new)
        return np.minimum(logs, 0)

    def log10(self, hashes: np.ndarray, known: np.ndarray, within: list[np.ndarray], starts: np.ndarray) -> np.ndarray:
        """Log10 probability of each word of documents that begin at ``starts``."""
        coded, language = self.order.log10(hashes, starts)
        coded[~known] = 0
        for number, logs in enumerate(within):
            own = language == number
            coded[own] += logs[own]
        return coded


def _counted(table: pa.Table) -> pa.Table:
    """Sums of a bucket (piece -1), its training words (-2), and its spelling counts and code masses in pieces."""
    words, lists = distinct_words(table)
    counts = _merged(words, lists)
    known = sorted((words[i] for i in np.flatnonzero(counts.sum(0))), key=zlib.crc32)
    known = [known[at : at + SPELLED] for at in range(0, len(known), SPELLED)]
    bits = np.zeros((spelling.ORDERS, 2 * spelling.SLOTS), np.uint32)
    for part in known:
        bits += spelling.count_bits(part)
    masses = _masses(_hashes(words), counts).ravel()
    return pa.table({
        "piece": pa.array([-1, *range(PIECES + 1), *[-2] * len(known)], pa.int32()),
        "sums": pa.array([_sums(counts), *[None] * (PIECES + 1 + len(known))], pa.list_(pa.float64())),
        "bits": pa.array([None, *map(packed, bits.reshape(PIECES, -1)), packed(masses), *map(packed_words, known)], pa.binary()),
    })


def _training(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The hashed words of a block's training documents, and where each begins."""
    ids, sizes, hashes = in_order(data)
    learned = np.array([not held_out(i) for i in ids.tolist()])
    hashes, sizes = hashes[np.repeat(learned, sizes)], sizes[learned]
    return hashes, np.cumsum(sizes) - sizes


def _runs(starts: np.ndarray, words: int) -> Iterator[tuple[slice, slice]]:
    """Documents that are taken together, and their words; ``starts`` says where each document begins."""
    first = np.flatnonzero(np.diff(starts // RUN, prepend=-1)).tolist()
    for a, b in zip(first, [*first[1:], len(starts)]):
        yield slice(a, b), slice(int(starts[a]), int(starts[b]) if b < len(starts) else words)


def _followers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What follows what in the training documents of some blocks, in pieces."""
    counts = np.zeros((word_order.ORDERS, 2 * word_order.SLOTS), np.uint32)
    part = None
    for batch in batches:
        for block, data in zip(batch["block"], batch["docs"]):
            part = part or zlib.crc32(block.as_py().encode()) >> 1
            word_order.count_followers(counts, *_training(data.as_py()))
    if part is None:
        return
    pieces = [packed(piece, level=1) for piece in counts.reshape(PIECES, -1)]
    yield pa.record_batch({
        "part": pa.array([part] * PIECES, pa.int64()), "piece": pa.array(range(PIECES), pa.int32()), "bits": pa.array(pieces, pa.binary()),
    })


def _spelling_lesson(model: SpellingModel, mixer: mixing.Mixer, data: bytes) -> None:
    model.teach(mixer, unpacked_words(data))


def _order_lesson(model: WordOrderModel, mixer: mixing.Mixer, data: bytes) -> None:
    hashes, starts = _training(data)
    for docs, words in _runs(starts, len(hashes)):
        model.teach(mixer, hashes[words], starts[docs] - words.start)


def _added(table: pa.Table) -> pa.Table:
    total = sum(unpacked(data.as_py())[0] for data in table["bits"])
    return pa.table({"piece": table["piece"][:1], "bits": pa.array([packed(total, level=1)], pa.binary())})


def _in_bytes(table: pa.Table) -> pa.Table:
    total = sum(unpacked(data.as_py())[0].astype(np.int64) for data in table["bits"])
    return pa.table({"piece": table["piece"][:1], "bits": pa.array([packed(word_order.in_bytes(total))], pa.binary())})


def _pieces(df: DataFrame) -> list[np.ndarray]:
    return [unpacked(r.bits)[0] for r in sorted(df.select("piece", "bits").collect())]


def learn(blocks: DataFrame) -> LanguageModel | None:
    """The model of all training words in ``blocks``; None if there are no words at all."""
    counted = written(
        blocks.where("bucket >= 0").groupBy("bucket").applyInArrow(_counted, "piece int, sums array<double>, bits binary"),
        "word-counts",
    )
    heads = counted.where("piece = -1").select(F.posexplode("sums").alias("i", "x")).groupBy("i").agg(F.sum("x").alias("x"))
    sums = np.array([r.x for r in heads.orderBy("i").collect()])
    if not len(sums):
        return None
    *bits, masses = _pieces(counted.where("piece >= 0").groupBy("piece").applyInArrow(_added, "piece int, bits binary"))
    spelled = SpellingModel(np.concatenate(bits).reshape(spelling.ORDERS, -1), [])
    mixing.fit(spelled, counted.where("piece = -2").select("bits"), _spelling_lesson)
    documents = blocks.where("bucket < 0")
    following = written(
        documents.select("block", "docs").mapInArrow(_followers, "part long, piece int, bits binary"), "followers"
    )
    parts = -(-following.where("piece = 0").count() // MERGED)
    tables = following
    if parts > 1:
        tables = tables.groupBy("piece", F.pmod("part", F.lit(parts))).applyInArrow(_added, "piece int, bits binary")
    followers = np.concatenate(_pieces(tables.groupBy("piece").applyInArrow(_in_bytes, "piece int, bits binary")))
    model = LanguageModel(sums, masses.reshape(-1, CODES), spelled, followers.reshape(word_order.ORDERS, -1), [])
    mixing.fit(model.order, documents.select("docs"), _order_lesson)
    return model


def score_documents(docs: DataFrame, language_col: str = "lang") -> DataFrame:
    """Log probability of every document under a model of the training documents.

    Training documents are those whose ``crc32(doc_id) mod 7`` is not 2; all
    documents are scored. A-Z count as a-z, words end at ASCII white space, and
    the end of a document is a word of its own. Returns ``doc_id``,
    ``held_out``, ``n_tokens``, ``n_known`` (words that the training documents
    have), ``train_tokens``, ``base_score`` (by add-one word counts) and
    ``score`` (by the model), both as log10, and ``bits_per_byte`` of the text.
    One row for each input row; a null text is empty, and a row without an id is
    scored but never learned from. ``language_col`` may be missing or null.
    """
    language = F.col(language_col) if language_col in docs.columns else F.lit(None)
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), language.cast("string").alias("language"))
    learned_from = (F.crc32(F.col("doc_id").cast("string")) % FOLDS != HELD_OUT) & F.col("language").isNotNull()
    common = docs.where(learned_from).groupBy("language").count().orderBy(F.desc("count"), "language")
    languages = [r.language for r in common.limit(LANGUAGES).collect()]
    blocks = number_words(docs, _words, _tally(languages), hashed=True)
    schema = (
        "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
        "base_score double, score double, bits_per_byte double"
    )
    learned = learn(blocks)
    if learned is None:
        return docs.sparkSession.createDataFrame([], schema)
    model = docs.sparkSession.sparkContext.broadcast(learned)

    def work(words: list[bytes], lists: list) -> Callable:
        counts, hashes = _merged(words, lists), _hashes(words)
        logs = np.ceil(-model.value.within_code(words, hashes, counts) / STEP).astype(np.uint32)
        total, sizes = counts.sum(0), np.fromiter(map(len, words), np.uint32, len(words))
        return lambda own: (total[own], sizes[own], hashes[own], *(log[own] for log in logs))

    def finish(doc_ids: pa.Array, counts: np.ndarray, places: np.ndarray, parts: list) -> pa.Table:
        own = model.value
        seen, sizes, hashes, *logs = (np.concatenate(column) for column in zip(*parts))
        logs = [np.float32(-STEP) * log for log in logs]
        starts = np.cumsum(counts) - counts
        add = lambda values: np.add.reduceat(values[places], starts)
        base = add(np.log10(seen + 1.0)) - counts * np.log10(own.total + own.distinct + 1.0)
        size = add(sizes.astype(np.int64) + 1)
        known = seen > 0
        score = np.empty(len(counts))
        for docs, words in _runs(starts, len(places)):
            here, begins = places[words], starts[docs] - words.start
            logs_here = own.log10(hashes[here], known[here], [log[here] for log in logs], begins)
            score[docs] = np.add.reduceat(logs_here, begins)
        return pa.table({
            "doc_id": doc_ids, "held_out": pa.array([held_out(i) for i in doc_ids.to_pylist()], pa.bool_()),
            "n_tokens": counts, "n_known": add(known.astype(np.int64)),
            "train_tokens": np.full(len(counts), int(own.total)), "base_score": base, "score": score,
            "bits_per_byte": -score * np.log2(10) / size,
        })

    return back_in_place(blocks, in_buckets(blocks, work), finish, schema)
