"""Byte-level BPE encoding and decoding with a given table of ranks.

Texts are cut into pre-tokens; each distinct one of the corpus is encoded
once, and the ids return to all its places (see ``vocabulary``). Decoding
joins the ids to the bytes that each token stands for.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidlab.llm.vocabulary import back_in_place, in_buckets, number_words

#: The split pattern that belongs to the rank tables.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class Tokenizer:
    """Ranks of byte sequences, as read from a ``.tiktoken`` file."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks = ranks
        self._ready = None

    @classmethod
    def read(cls, path: str) -> Tokenizer:
        with open(path, "rb") as lines:
            return cls({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)})

    def __getstate__(self) -> dict:
        return {"ranks": self.ranks, "_ready": None}

    def encode(self, pieces: list[bytes]) -> list[list[int]]:
        """Ids of pre-tokens, each taken on its own."""
        if self._ready is None:
            self._ready = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=self.ranks, special_tokens={})
        return [[rank] if (rank := self.ranks.get(p)) is not None else self._ready.encode_ordinary(p.decode()) for p in pieces]

    def token_bytes(self) -> list[bytes]:
        """The bytes of each token, by id; ids without a token are empty."""
        table = [b""] * (max(self.ranks.values(), default=-1) + 1)
        for token, rank in self.ranks.items():
            table[rank] = token
        return table


def _ragged(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Places of all elements of the given slices, one slice after the other."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)


def _encoded(
    docs: DataFrame, tokenizer: Tokenizer, finish: Callable, schema: str, block_bytes: int | None = None
) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def work(words: list[bytes], _: list) -> Callable:
        ids = shared.value.encode(words)
        sizes = np.fromiter(map(len, ids), np.int64, len(ids))
        flat = np.array([i for word in ids for i in word], np.uint32)
        starts = np.cumsum(sizes) - sizes
        return lambda own: (sizes[own].astype(np.uint32), flat[_ragged(starts[own], sizes[own])])

    def place(doc_ids: pa.Array, counts: np.ndarray, places: np.ndarray, parts: list) -> pa.Table:
        sizes = np.concatenate([p[0] for p in parts] or [np.empty(0)]).astype(np.int64)
        flat = np.concatenate([p[1] for p in parts] or [np.empty(0, np.uint32)])
        starts, ends = np.cumsum(sizes) - sizes, np.cumsum(counts)
        ids = []
        for a, b in zip((ends - counts).tolist(), ends.tolist()):
            own = places[a:b]
            ids.append(flat[_ragged(starts[own], sizes[own])])
        return finish(doc_ids, ids, shared.value)

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    blocks = number_words(texts, regex.compile(PATTERN).findall, block_bytes=block_bytes)
    return back_in_place(blocks, in_buckets(blocks, work), place, schema)


def encode(docs: DataFrame, tokenizer: Tokenizer, block_bytes: int | None = None) -> DataFrame:
    """Token ids of every document: ``doc_id`` and ``ids``, one row for each input row.

    The ids equal those of encoding the text as a whole, without special
    tokens. Null and empty texts have no ids. Other columns are ignored.
    ``block_bytes`` of text are worked on at once in a task.
    """

    def finish(doc_ids: pa.Array, ids: list[np.ndarray], _: Tokenizer) -> pa.Table:
        sizes = np.cumsum([0, *map(len, ids)]).astype(np.int32)
        flat = np.concatenate([*ids, np.empty(0, np.uint32)]).astype(np.int32)
        return pa.table({"doc_id": doc_ids, "ids": pa.ListArray.from_arrays(pa.array(sizes), pa.array(flat))})

    return _encoded(docs, tokenizer, finish, "doc_id long, ids array<int>", block_bytes)


def decode(tokens: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """The bytes that ``ids`` stand for: ``doc_id`` and ``bytes``; null ids give null."""
    shared = tokens.sparkSession.sparkContext.broadcast(tokenizer)

    def run(batches):
        table = shared.value.token_bytes()
        for batch in batches:
            found = [None if ids is None else b"".join(map(table.__getitem__, ids)) for ids in batch.column(1).to_pylist()]
            yield pa.record_batch([batch.column(0), pa.array(found, pa.binary())], ["doc_id", "bytes"])

    return tokens.select("doc_id", "ids").mapInArrow(run, "doc_id long, bytes binary")


def round_trip_digests(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Every document encoded and decoded again, with digests of both results.

    Returns ``doc_id``, ``n_tokens``, ``ids_sha256`` (of the ids as
    little-endian unsigned 32-bit integers) and ``decoded_sha256``, in lowercase
    hexadecimal, one row for each input row.
    """

    def finish(doc_ids: pa.Array, ids: list[np.ndarray], own: Tokenizer) -> pa.Table:
        table = own.token_bytes()
        decoded = [b"".join(map(table.__getitem__, i.tolist())) for i in ids]
        return pa.table({
            "doc_id": doc_ids, "n_tokens": pa.array([len(i) for i in ids], pa.int64()),
            "ids_sha256": [hashlib.sha256(i.astype("<u4").tobytes()).hexdigest() for i in ids],
            "decoded_sha256": [hashlib.sha256(d).hexdigest() for d in decoded],
        })

    return _encoded(
        docs, tokenizer, finish, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    )
