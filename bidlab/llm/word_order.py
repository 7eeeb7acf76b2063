"""How likely a word is after the words before it, by logistic context mixing.

Every word has a code of ``CODE_BITS`` bits, the first ones of its hash, and a
code is predicted as that many binary decisions. Three predictors give their
opinions: how common the codes are in the language that the document has shown
so far, what followed the previous word, and what followed the previous two.
The last two are counts in hashed tables of fixed size, merged from all
training documents. ``Mixer`` combines them, with weights chosen by how much
the two contexts have seen.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from bidlab.llm.mixing import Mixer

CODE_BITS, SLOT_BITS = 12, 21
CODES, SLOTS, ORDERS = 1 << CODE_BITS, 1 << SLOT_BITS, 2
NEAR = 4
LEVELS = 6
#: Words learned at a time: a hundredth of what there is, within these bounds.
STEPS = 250, 4_000
CHUNK = 1 << 14


def codes(hashes: np.ndarray) -> np.ndarray:
    """The codes of words, given their 32-bit hashes."""
    return (hashes >> np.uint32(32 - CODE_BITS)).astype(np.int64)


def _contexts(hashes: np.ndarray, starts: np.ndarray) -> list[np.ndarray]:
    """A hash of the word before each word, and of the two before it; documents begin at ``starts``."""
    before = np.zeros((ORDERS, len(hashes)), np.uint64)
    before[0, 1:] = hashes[:-1]
    before[0, 1:] += np.uint64(1)
    before[0, starts] = 0
    before[1, 1:] = before[0, :-1]
    before[1, starts] = 0
    one = (before[0] + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    two = (one ^ (one >> np.uint64(31))) + (before[1] + np.uint64(1)) * np.uint64(0xC2B2AE3D27D4EB4F)
    return [one, two ^ (two >> np.uint64(29))]


def _decisions(code: np.ndarray, contexts: list[np.ndarray]) -> Iterator[tuple]:
    """For each bit of the codes: the bits before it as a number, the predictors' slots, and the bit.

    The slots of ``NEAR`` bits in a row lie side by side, so they are in the processor's cache together.
    """
    for done in range(CODE_BITS):
        left = CODE_BITS - 1 - done
        node = (code >> (left + 1)) | (1 << done)
        if done % NEAR == 0:
            salt = node.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)
            first = [
                ((c + salt) * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(64 - SLOT_BITS)).view(np.int64) for c in contexts
            ]
        step = 1 << done % NEAR
        own = (node & (step - 1)) | step
        yield node, [slot ^ own for slot in first], (code >> left) & 1


def count_followers(counts: np.ndarray, hashes: np.ndarray, starts: np.ndarray) -> None:
    """Add what the slots saw, zeros and ones side by side, to ``counts``."""
    contexts = _contexts(hashes, starts)
    for at in range(0, len(hashes), CHUNK):
        part = slice(at, at + CHUNK)
        for _, slots, bit in _decisions(codes(hashes[part]), [c[part] for c in contexts]):
            for own, slot in zip(counts, slots):
                np.add.at(own, 2 * slot + bit, np.uint32(1))


def in_bytes(counts: np.ndarray) -> np.ndarray:
    """Pairs of counts, scaled down where one is over 255, so that each takes a byte."""
    pairs = counts.reshape(-1, 2)
    over = np.maximum(pairs.max(1, keepdims=True) / 255, 1)
    return np.ceil(pairs / over).astype(np.uint8).reshape(counts.shape)


class WordOrderModel:
    """Predicts the codes of a document's words one after the other."""

    def __init__(self, mass: np.ndarray, prior: np.ndarray, counts: np.ndarray, sample: list[np.ndarray]) -> None:
        """``mass``: how common each code is, by language; ``counts``: pairs in bytes, an array for each context.

        ``sample``: hashed words of documents that were counted, to learn the weights from at once; see also ``teach``.
        """
        share = (mass + 0.01) / (mass + 0.01).sum(1, keepdims=True)
        self.prior, self.share = np.log(prior), np.log(share).astype(np.float32)
        tree = np.concatenate([np.zeros_like(share), share], 1)
        for node in range(CODES - 1, 0, -1):
            tree[:, node] = tree[:, 2 * node] + tree[:, 2 * node + 1]
        self.common = np.log(tree[:, 1::2] / np.maximum(tree[:, ::2], 1e-300)).astype(np.float32).ravel()
        self.counts = [own.view("<u2") for own in counts]
        zeros, ones = np.arange(1 << 16) & 255, np.arange(1 << 16) >> 8
        self.odds = np.log((ones + 0.2) / (zeros + 0.2)).astype(np.float32)
        self.level = np.minimum(np.log2(zeros + ones + 1), LEVELS - 1).astype(np.int64)
        self.mixer = self.new_mixer()
        if sample:
            sizes = np.array([len(s) for s in sample])
            self.teach(self.mixer, np.concatenate(sample), np.cumsum(sizes) - sizes)

    @staticmethod
    def new_mixer() -> Mixer:
        return Mixer(LEVELS**ORDERS, [0.8, 0.2, 0.2])

    def languages(self, code: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """The language that fits best with the words before each word."""
        sizes = np.diff(np.append(starts, len(code)))
        best, chosen = np.full(len(code), -np.inf), np.zeros(len(code), np.int64)
        for number, (prior, share) in enumerate(zip(self.prior, self.share)):
            own = share.take(code)
            fit = np.cumsum(own, dtype=np.float64) - own
            fit += np.repeat(prior - fit[starts], sizes)
            better = fit > best
            best[better], chosen[better] = fit[better], number
        return chosen

    def _opinions(self, node: np.ndarray, slots: list, language: np.ndarray, learned: np.ndarray | None = None) -> tuple:
        """Log odds of a 1 and the weight set; the decisions ``learned`` are taken out of the counts first."""
        odds, gate = [self.common.take(language * CODES + node)], 0
        for own, slot in zip(self.counts, slots):
            seen = own.take(slot)
            if learned is not None:
                step = np.where(learned == 1, 256, 1).astype(np.uint16)
                there = np.where(learned == 1, seen >> 8, seen & 255)
                seen = seen - step * ((there > 0) & (there < 255))
            odds.append(self.odds.take(seen))
            gate = gate * LEVELS + self.level.take(seen)
        return odds, gate

    def teach(self, mixer: Mixer, hashes: np.ndarray, starts: np.ndarray) -> None:
        """Let ``mixer`` learn from documents that were counted."""
        code, contexts = codes(hashes), _contexts(hashes, starts)
        language = self.languages(code, starts)
        size = int(np.clip(len(code) // 100, *STEPS))
        for at in range(0, len(code), size):
            part = slice(at, at + size)
            for node, slots, bit in _decisions(code[part], [c[part] for c in contexts]):
                mixer.learn(*self._opinions(node, slots, language[part], bit), bit)

    def log10(self, hashes: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Log10 probability of each word's code after the words before it, and the language at that place."""
        code, contexts = codes(hashes), _contexts(hashes, starts)
        language = self.languages(code, starts)
        total = np.empty(len(code))
        for at in range(0, len(code), CHUNK):
            part = slice(at, at + CHUNK)
            chance = np.ones(len(code[part]))
            for node, slots, bit in _decisions(code[part], [c[part] for c in contexts]):
                chance *= self.mixer.chance(*self._opinions(node, slots, language[part]), bit)
            total[part] = np.log10(chance)
        return total, language
