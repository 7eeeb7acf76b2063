"""Byte-level helpers shared by the corpus operators.

Texts are handled as UTF-8 bytes: ``bytes.translate`` folds the case of A-Z
and ``bytes.split`` cuts at ASCII white space only, so other letters and
spaces of any script pass unchanged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))

_rng = np.random.default_rng(20180101)
_BYTE_VALUES = _rng.integers(0, 2**64, 256, dtype=np.uint64)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
_powers: dict[int, np.ndarray] = {}


def as_bytes(column: pa.Array | pa.ChunkedArray) -> list[bytes | None]:
    """A string column as UTF-8 bytes, without decoding it first."""
    return column.cast(pa.large_binary()).to_pylist()


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit moves every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_table(base: np.uint64, length: int) -> np.ndarray:
    table = _powers.get(int(base))
    if table is None or len(table) < length:
        table = np.full(max(length, 1 << 16), base, np.uint64)
        table[0] = 1
        table = np.multiply.accumulate(table)
        if length <= 1 << 20:  # longer tables serve one rare text and are not kept
            _powers[int(base)] = table
    return table[:length]


def word_hashes(text: bytes) -> np.ndarray:
    """A 64-bit hash of each word of ``text``, in order; words end at ASCII white space."""
    if not text:
        return np.empty(0, np.uint64)
    data = np.frombuffer(text, np.uint8)
    inside = np.concatenate(([False], ~_IS_SPACE[data], [False]))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * _power_table(_BASE, len(data)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _power_table(_BASE_INVERSE, len(data) + 1)[starts])


def shingle_set(text: bytes, size: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of each run of ``size`` words.

    A text of fewer words is one shingle; a text without words has none.
    """
    words = word_hashes(text)
    if not len(words):
        return words
    width = min(size, len(words))
    out = np.full(len(words) - width + 1, width, np.uint64)
    for i in range(width):
        out = mix(out * _BASE + words[i : len(words) - width + 1 + i])
    return np.unique(out)
