"""How likely a word's spelling is, bit by bit, by logistic context mixing.

A word is its bytes and a space, eight binary decisions each. Four predictors
look at the last one to four bytes, hashed into tables of counts. ``Mixer``
combines their opinions, with weights chosen by how much the longest context
has seen.
"""

from __future__ import annotations

import numpy as np

from bidlab.llm.mixing import Mixer

ORDERS, SLOT_BITS = 4, 18
SLOTS = 1 << SLOT_BITS
GATES = 8
#: Bytes learned at a time: a hundredth of what there is, within these bounds.
STEPS = 200, 4_000


def _contexts(words: list[bytes]) -> tuple[np.ndarray, list[np.ndarray], np.ndarray]:
    """Bytes of all words in a row, a hash of each one's last 1 to 4 bytes, and the words' starts."""
    sizes = np.fromiter(map(len, words), np.int64, len(words)) + 1
    starts = np.cumsum(sizes) - sizes
    data = np.frombuffer(b" ".join([*words, b""]), np.uint8).astype(np.uint64)
    place = np.arange(len(data)) - np.repeat(starts, sizes)
    hashes, context = [], np.zeros(len(data), np.uint64)
    for back in range(1, ORDERS + 1):
        before = np.zeros(len(data), np.uint64)
        before[back:] = data[:-back] + np.uint64(1)
        before[place < back] = 0
        context = (context + before + np.uint64(back)) * np.uint64(0x9E3779B97F4A7C15)
        context ^= context >> np.uint64(29)
        hashes.append(context)
    return data, hashes, starts


def _decisions(data: np.ndarray, hashes: list[np.ndarray]):
    """For each bit of the bytes: the slots of the predictors, and the bit."""
    known = np.ones(len(data), np.uint64)
    for shift in range(7, -1, -1):
        bit = (data >> np.uint64(shift)) & np.uint64(1)
        slots = [
            ((h + known * np.uint64(0xD6E8FEB86659FD93)) * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(64 - SLOT_BITS)).astype(np.int64)
            for h in hashes
        ]
        yield slots, bit.astype(np.int64)
        known = known * np.uint64(2) + bit


def count_bits(words: list[bytes]) -> np.ndarray:
    """How often each slot saw a 0 and a 1, each word counted once."""
    counts = np.zeros((ORDERS, 2 * SLOTS), np.uint32)
    if words:
        data, hashes, _ = _contexts(words)
        for slots, bit in _decisions(data, hashes):
            for order, slot in enumerate(slots):
                counts[order] += np.bincount(2 * slot + bit, minlength=2 * SLOTS).astype(np.uint32)
    return counts


class SpellingModel:
    """Predictors' counts and how to mix their opinions."""

    def __init__(self, counts: np.ndarray, sample: list[bytes]) -> None:
        """``sample``: words that were counted, to learn the weights from at once; see also ``teach``."""
        self.counts = counts
        self.mixer = self.new_mixer()
        if sample:
            self.teach(self.mixer, sample)

    @staticmethod
    def new_mixer() -> Mixer:
        return Mixer(GATES, [1 / ORDERS] * ORDERS)

    def teach(self, mixer: Mixer, words: list[bytes]) -> None:
        """Let ``mixer`` learn from words that were counted."""
        data, hashes, _ = _contexts(words)
        steps = [(self._opinions(slots, bit, True), bit) for slots, bit in _decisions(data, hashes)]
        size = int(np.clip(len(data) // 100, *STEPS))
        for at in range(0, len(data), size):
            part = slice(at, at + size)
            for (opinions, gate), bit in steps:
                mixer.learn(opinions[:, part], gate[part], bit[part])

    def _opinions(self, slots: list[np.ndarray], bit: np.ndarray, counted: bool) -> tuple[np.ndarray, np.ndarray]:
        """Each predictor's log odds of a 1, and the weight set; ``counted`` words are taken out of the counts."""
        odds = np.empty((ORDERS, len(bit)), np.float32)
        for order, slot in enumerate(slots):
            zeros, ones = (self.counts[order][2 * slot + i].astype(np.float32) for i in (0, 1))
            if counted:
                zeros, ones = np.maximum(zeros - (1 - bit), 0), np.maximum(ones - bit, 0)
            odds[order] = np.log((ones + 0.2) / (zeros + 0.2))
        return odds, np.minimum(np.log2(zeros + ones + 1).astype(np.int64) // 2, GATES - 1)

    def log10(self, words: list[bytes], counted: bool) -> np.ndarray:
        """Log10 probability of each word; ``counted`` says whether the words are among those counted."""
        if not words:
            return np.zeros(0)
        data, hashes, starts = _contexts(words)
        total = np.zeros(len(data))
        for slots, bit in _decisions(data, hashes):
            total += np.log10(self.mixer.chance(*self._opinions(slots, bit, counted), bit))
        return np.add.reduceat(total, starts)
