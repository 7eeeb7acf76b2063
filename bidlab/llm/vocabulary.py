"""Work on each distinct word once, then bring the results back to its places.

A corpus has far fewer distinct words than words. Documents are taken in
blocks of bounded size. A block becomes one row with the place of every word,
as numbers into the block's own word list, and that list is dealt by word into
buckets. All blocks' lists for a bucket meet in one task, which sees each
distinct word of the corpus exactly once; its results return to the blocks and
are joined to the places. What travels is thus the distinct words of each
block and small numbers, not a row for every word.
"""

from __future__ import annotations

import uuid
import zlib
from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidlab.llm.stages import written

BLOCK_BYTES = 32_000_000
PART = 1 << 20
SCHEMA = "block string, bucket int, docs binary, words binary"


def packed(*arrays: np.ndarray | list[np.ndarray], level: int = 9) -> bytes:
    """Arrays of numbers in one compressed piece; equal bytes of neighbouring numbers lie together.

    A list of arrays of one kind is packed as a single array, part by part.
    """
    arrays = [a if isinstance(a, list) else [a] for a in arrays]
    # the packer takes memory by the size it expects
    packer = zstandard.ZstdCompressor(level).compressobj(size=sum(24 + a.nbytes for parts in arrays for a in parts))
    out = []
    for parts in arrays:
        for i, a in enumerate(parts):
            planes = np.ascontiguousarray(a).view(np.uint8).reshape(len(a), a.dtype.itemsize)
            head = f"{a.dtype.str}{'+' if i + 1 < len(parts) else ' '}{len(a)}"
            out += [packer.compress(head.encode().ljust(24)), packer.compress(planes.T.tobytes())]
    return b"".join([*out, packer.flush()])


def unpacked(data: bytes) -> list[np.ndarray]:
    """The arrays given to ``packed``."""
    data, at, arrays, parts = zstandard.decompress(data), 0, [], []
    while at < len(data):
        kind, size = np.dtype(data[at : at + 3].decode()), int(data[at + 4 : at + 24])
        planes = np.frombuffer(data, np.uint8, size * kind.itemsize, at + 24).reshape(kind.itemsize, size)
        parts.append(np.ascontiguousarray(planes.T).reshape(-1).view(kind))
        if data[at + 3 : at + 4] != b"+":
            arrays.append(np.concatenate(parts) if len(parts) > 1 else parts[0])
            parts = []
        at += 24 + size * kind.itemsize
    return arrays


def packed_words(words: list[bytes]) -> bytes:
    """Words in one compressed piece."""
    sizes = np.fromiter(map(len, words), np.uint32, len(words))
    return zstandard.compress(len(words).to_bytes(8, "little") + sizes.tobytes() + b"".join(words), 9)


def unpacked_words(data: bytes) -> list[bytes]:
    """The words given to ``packed_words``."""
    data = zstandard.decompress(data)
    count = int.from_bytes(data[:8], "little")
    ends = np.cumsum(np.frombuffer(data, np.uint32, count, 8), dtype=np.int64) + 8 + 4 * count
    starts = np.concatenate(([8 + 4 * count], ends[:-1]))
    return [data[a:b] for a, b in zip(starts.tolist(), ends.tolist())]


def _numbered(split: Callable[[str], list], buckets: int, tally: Callable | None, block_bytes: int, hashed: bool):
    """Blocks of rows of (id, text, ...): word places, and each bucket's words.

    Only the numbering of a block's words is held for the whole block; places
    are kept in parts of ``PART`` words, which are renumbered and packed in turn.
    """

    def close(rows: list[tuple], sizes: list[int], parts: list[np.ndarray], number: dict) -> Iterator[tuple]:
        block = uuid.uuid4().hex
        raw = [w.encode() if isinstance(w, str) else w for w in number]
        number.clear()
        seen = np.zeros(len(raw), np.int64)
        for part in parts:
            seen += np.bincount(part, minlength=len(raw))
        order = np.argsort(-seen, kind="stable")
        rank = np.empty(len(raw), np.uint32)
        rank[order] = np.arange(len(raw), dtype=np.uint32)
        raw = [raw[i] for i in order]
        hashes = np.fromiter(map(zlib.crc32, raw), np.uint32, len(raw))
        home = (hashes % buckets).astype(np.uint16)
        counts, first, ends = None, 0, np.cumsum(sizes)
        for i, part in enumerate(parts):
            part[:] = rank[part]
            if tally:
                last = int(np.searchsorted(ends, (ends[first - 1] if first else 0) + len(part), "right"))
                own = tally(rows[first:last], np.repeat(np.arange(last - first), sizes[first:last]), part, len(raw))
                counts = [a + b for a, b in zip(counts, own)] if i else own
                first = last
        ids = np.array([r[0] if r[0] is not None else 0 for r in rows], np.int64)
        missing = np.array([r[0] is None for r in rows], np.uint8)
        more = [hashes] if hashed else []
        yield block, -1, packed(ids, missing, np.array(sizes, np.uint32), parts, home, *more), None
        parts.clear()
        for bucket in np.unique(home).tolist():
            own = np.flatnonzero(home == bucket)
            more = packed(*(c[own] for c in counts)) if tally else None
            yield block, bucket, more, packed_words([raw[i] for i in own])

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        rows, sizes, parts, recent, waiting, size = [], [], [], [], 0, 0
        number: defaultdict = defaultdict()
        number.default_factory = number.__len__

        def joined() -> list[np.ndarray]:
            return [*parts, np.concatenate([*recent, np.empty(0, np.uint32)])]

        for batch in batches:
            lengths = pc.binary_length(batch.column(1)).to_pylist()
            for i, length in enumerate(lengths):
                words = split(batch.column(1)[i].as_py() or "")
                recent.append(np.fromiter(map(number.__getitem__, words), np.uint32, len(words)))
                sizes.append(len(words))
                rows.append((batch.column(0)[i].as_py(), None, *(c[i].as_py() for c in batch.columns[2:])))
                size += (length or 0) + 100
                waiting += len(words)
                if waiting > PART:
                    parts, recent, waiting = joined(), [], 0
                if size > block_bytes:
                    yield from close(rows, sizes, joined(), number)
                    rows, sizes, parts, recent, waiting, size = [], [], [], [], 0, 0
        if rows:
            yield from close(rows, sizes, joined(), number)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in blocks(batches):
            yield pa.record_batch(
                [pa.array([v], t) for v, t in zip(row, (pa.string(), pa.int32(), pa.binary(), pa.binary()))],
                ["block", "bucket", "docs", "words"],
            )

    return run


def number_words(
    docs: DataFrame, split: Callable[[str], list], tally: Callable | None = None, block_bytes: int | None = None,
    hashed: bool = False,
) -> DataFrame:
    """The words of ``docs`` (id, text and more columns) in blocks, written to the shared folder.

    ``tally`` may add arrays of numbers to each block's words: it gets the
    rows, the row and the word number of each place, and how many words there
    are. It may see a block's rows in several parts. Smaller blocks take less
    memory and more disk; the results do not depend on them. ``hashed`` keeps
    the words' CRC-32 with their places, for ``in_order``.
    """
    buckets = min(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), 60_000)
    return written(docs.mapInArrow(_numbered(split, buckets, tally, block_bytes or BLOCK_BYTES, hashed), SCHEMA), "words")


def in_order(data: bytes) -> tuple[np.ma.MaskedArray, np.ndarray, np.ndarray]:
    """A block's document ids, how many words each has, and the CRC-32 of every word in order."""
    ids, missing, sizes, places, _, hashes = unpacked(data)
    return np.ma.array(ids, mask=missing.astype(bool)), sizes.astype(np.int64), hashes[places]


def distinct_words(table: pa.Table) -> tuple[list[bytes], list]:
    """The distinct words of a bucket; and for each block the numbers of its words in that list, with their tallies."""
    number: defaultdict = defaultdict()
    number.default_factory = number.__len__
    lists = []
    for words, more in zip(table["words"].to_pylist(), table["docs"].to_pylist()):
        words = unpacked_words(words)
        own = np.fromiter(map(number.__getitem__, words), np.int64, len(words))
        lists.append((own, unpacked(more) if more else []))
    return list(number), lists


def in_buckets(blocks: DataFrame, work: Callable[[list[bytes], list], list]) -> DataFrame:
    """``work`` on each bucket's distinct words; its results return to every block that has them.

    ``work`` gets what ``distinct_words`` gives, and returns a function from
    numbers in the distinct list to arrays of results for those words.
    """

    def run(table: pa.Table) -> pa.Table:
        words, lists = distinct_words(table)
        results = work(words, lists)
        back = [packed(*results(own)) for own, _ in lists]
        return pa.table({
            "block": table["block"].cast(pa.string()), "bucket": table["bucket"],
            "docs": pa.array(back, pa.binary()), "words": pa.nulls(len(back), pa.binary()),
        })

    return blocks.where("bucket >= 0").groupBy("bucket").applyInArrow(run, SCHEMA)


def back_in_place(blocks: DataFrame, values: DataFrame, finish: Callable, schema: str) -> DataFrame:
    """Each block's documents with the values of their words.

    ``finish`` gets the document ids, how many words each has, the word number
    of every place, and the values by bucket order; it returns a table.
    """

    def run(table: pa.Table) -> pa.Table:
        rows = sorted(zip(table["bucket"].to_pylist(), table["docs"].to_pylist()))
        ids, missing, sizes, places, home = unpacked(rows[0][1])[:5]
        parts = [unpacked(data) for _, data in rows[1:]]
        # words are numbered by frequency, values come bucket by bucket
        at = np.empty(len(home), np.int64)
        at[np.argsort(home, kind="stable")] = np.arange(len(home))
        ids = pa.array(ids, mask=missing.astype(bool))
        return finish(ids, sizes.astype(np.int64), at[places], parts)

    return blocks.where("bucket < 0").unionByName(values).groupBy("block").applyInArrow(run, schema)
