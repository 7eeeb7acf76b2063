"""Logistic mixing of several predictors' opinions on binary decisions.

Opinions are log odds. They are added up with weights from a set that the
caller chooses for each decision, and an adaptive map then corrects the result
where it tends to be over- or underconfident. Weights and map are learned
online, each decision being predicted before it is learned. Parts of a corpus
are learned side by side, and ``fit`` puts the results together.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidlab.llm.linear import sigmoid

CELLS = 33
#: Results are looked up on a finer grid of the mixed log odds.
FINE = 1024
#: How many decisions the map's first guess counts for.
GUESSED = 50
#: Fractions of weights when they are added up as whole numbers, whose sum does not depend on their order.
FRACTION = 1 << 12


class Mixer:
    """Mixing weights and the adaptive map, one set of each for every gate."""

    def __init__(self, gates: int, start: list[float]) -> None:
        self.weights = np.tile(np.array(start, np.float32)[:, None], (1, gates))
        self.seen, self.ones = np.zeros((2, gates, CELLS), np.int64)
        self._chances = None

    def _mixed(self, odds: list[np.ndarray], gate: np.ndarray) -> np.ndarray:
        mixed = odds[0] * self.weights[0].take(gate)
        for own, weights in zip(odds[1:], self.weights[1:]):
            mixed += own * weights.take(gate)
        return np.clip(mixed, -7.99, 7.99, out=mixed)

    def learn(self, odds: list[np.ndarray], gate: np.ndarray, bit: np.ndarray, rate: float = 0.02) -> None:
        """Learn from decisions whose outcome is ``bit``; ``odds`` has each predictor's log odds of a 1."""
        mixed = self._mixed(odds, gate)
        miss = bit - sigmoid(mixed)
        gates = self.weights.shape[1]
        cell = gate * CELLS + np.rint((mixed + 8) * (CELLS - 1) / 16).astype(np.int64)
        zeros, ones = np.bincount(2 * cell + bit, minlength=2 * self.seen.size).reshape(-1, 2).T.reshape(2, gates, CELLS)
        self.seen += zeros + ones
        self.ones += ones
        seen = np.maximum((zeros + ones).sum(1), 1)
        for own, weights in zip(odds, self.weights):
            weights += rate * np.bincount(gate, miss * own, gates) / seen
        self._chances = None

    def learned(self) -> np.ndarray:
        """What was learned, as whole numbers that add up over parts of a corpus."""
        weighted = np.rint(self.weights.astype(float) * self.seen.sum(1) * FRACTION).astype(np.int64)
        return np.concatenate([self.seen.ravel(), self.ones.ravel(), weighted.ravel()])

    def take_over(self, learned: np.ndarray) -> None:
        """Use what all parts learned: the map's counts, and weights averaged by how often each was used."""
        seen, ones, weighted = np.split(learned, [self.seen.size, 2 * self.seen.size])
        self.seen, self.ones = seen.reshape(self.seen.shape), ones.reshape(self.seen.shape)
        used = self.seen.sum(1)
        mean = weighted.reshape(self.weights.shape) / FRACTION / np.maximum(used, 1)
        self.weights = np.where(used > 0, mean, self.weights).astype(np.float32)
        self._chances = None

    def chance(self, odds: list[np.ndarray], gate: np.ndarray, bit: np.ndarray) -> np.ndarray:
        """The probability of the outcomes ``bit``."""
        if self._chances is None:
            at = (np.arange(FINE) + 0.5) * 16 / FINE - 8
            cells = np.linspace(-8, 8, CELLS)
            corrected = (self.ones + GUESSED * sigmoid(cells)) / (self.seen + GUESSED)
            refined = np.array([np.interp(at, cells, row) for row in corrected])
            one = np.clip((sigmoid(at) + refined) / 2, 1e-4, 1 - 1e-4)
            self._chances = np.concatenate([1 - one, one]).astype(np.float32).ravel()
        mixed = self._mixed(odds, gate)
        mixed += 8
        mixed *= FINE / 16
        return self._chances.take(mixed.astype(np.int64) + (gate + bit * self.weights.shape[1]) * FINE)


def fit(model, rows: DataFrame, lesson: Callable) -> None:
    """Learn the weights of ``model.mixer`` from all ``rows``, which have one binary column.

    Each task begins with the model's weights and learns from its own rows;
    ``lesson`` gets the model, the mixer to teach, and a row's value. Only sums
    of fixed size reach the driver.
    """
    shared = rows.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mixer = shared.value.new_mixer()
        for batch in batches:
            for data in batch.column(0):
                lesson(shared.value, mixer, data.as_py())
        yield pa.record_batch({"learned": pa.array([mixer.learned()], pa.list_(pa.int64()))})

    parts = rows.mapInArrow(run, "learned array<long>").select(F.posexplode("learned").alias("i", "x"))
    sums = sorted(parts.groupBy("i").agg(F.sum("x").alias("x")).collect())
    if sums:
        model.mixer.take_over(np.array([r.x for r in sums]))
    shared.unpersist()
