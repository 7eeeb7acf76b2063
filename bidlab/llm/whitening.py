"""Whitening of embeddings: uncorrelated components of equal variance.

Entries are rounded down to 64ths and shifted to whole numbers, so sums over
any number of rows are exact. Repeated vectors count once when the components
are fitted. Each task reduces its centred rows to a triangular matrix, block by
block; the triangles are reduced again in groups, until one is left, whose
singular values and vectors give the components (``bidiagonal``). The driver
gets that one matrix, of the vectors' width, and totals.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidlab.llm.bidiagonal import EPS, bidiagonal, right_vectors, squared_singular_values
from bidlab.llm.stages import written

STEPS, SHIFT = 64, 1_000_000
#: Entries from here on could not be counted in 64 bits, and are taken as not finite.
TOO_LARGE = 2.0**56
FAN_IN = 64


def whole_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``vec_id`` and ``x``, the vector in whole 64ths; rows with missing or non-finite entries are left out."""
    usable = F.forall(vector_col, lambda c: F.coalesce(F.abs(c.cast("double")) < TOO_LARGE, F.lit(False)))
    return vectors.where(usable & (F.size(vector_col) > 0)).select(
        F.col(id_col).alias("vec_id"), F.transform(vector_col, lambda c: F.floor(c.cast("double") * STEPS) + SHIFT).alias("x")
    )


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _offsets(x: np.ndarray, n: int, sums: list[int]) -> np.ndarray:
    """``n * x - sums`` without rounding; as Python's numbers if the sum of squares needs over 63 bits."""
    widest = max(abs(n * int(v) - s) for edge in (x.min(0), x.max(0)) for v, s in zip(edge, sums))
    if len(sums) * widest**2 < 2**63:
        # products may wrap around, but the differences fit
        return x * np.int64(n % 2**64 - (n % 2**64 >> 63 << 64)) - np.array([s % 2**64 for s in sums], np.uint64).view(np.int64)
    return x.astype(object) * n - np.array(sums, object)


@dataclass(frozen=True)
class Whitening:
    """A fitted whitening: the fitted rows' count and sums, and the leading components."""

    n: int
    sums: list[int]
    variances: np.ndarray
    """Variance along each component, largest first."""
    total_variance: float
    directions: np.ndarray
    """Unit vectors, as columns; only of components with a variance."""

    def project(self, offsets: np.ndarray) -> np.ndarray:
        """Whitened coordinates of rows given as ``n * x - sums``."""
        kept = self.variances[: self.directions.shape[1]]
        return (offsets / self.n).astype(float) @ (self.directions / np.sqrt(kept))


def _totals(fitted: DataFrame) -> tuple[int, list[int]]:
    """Rows and exact sums over the most frequent width of vectors."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            widths = np.array([len(v) for v in batch.column(0)])
            for width in np.unique(widths).tolist():
                x = _matrix(batch.column(0).filter(pa.array(widths == width)))
                # halves of 32 bits add up without overflow
                high, low = (x >> 32).sum(0), (x & 0xFFFFFFFF).sum(0)
                yield pa.record_batch([pa.array([v]) for v in (width, len(x), high, low)], ["width", "n", "high", "low"])

    parts = written(fitted.select("x").mapInArrow(run, "width long, n long, high array<long>, low array<long>"), "sums")
    widths = parts.groupBy("width").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), F.desc("width")).first()
    if widths is None:
        return 0, []
    wide = lambda c: F.sum(F.col(f"both.{c}").cast("decimal(38,0)")).alias(c)
    sums = (
        parts.where(F.col("width") == widths.width).select(F.posexplode(F.arrays_zip("high", "low")).alias("i", "both"))
        .groupBy("i").agg(wide("high"), wide("low")).orderBy("i").collect()
    )
    return widths.n, [(int(r.high) << 32) + int(r.low) for r in sums]


def _triangle(fitted: DataFrame, n: int, sums: list[int]) -> np.ndarray:
    """The triangular factor of the centred rows, reduced block by block and then in groups."""
    width = len(sums)

    def reduce(rows: np.ndarray) -> np.ndarray:
        return np.linalg.qr(rows, mode="r")

    def row(group: int, r: np.ndarray) -> list[pa.Array]:
        return [pa.array([group], pa.int64()), pa.array([r.ravel()], pa.list_(pa.float64()))]

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        r = np.empty((0, width))
        for batch in batches:
            if len(batch.column(0)):
                r = reduce(np.vstack([r, (_offsets(_matrix(batch.column(0)), n, sums) / n).astype(float)]))
        if len(r):
            yield pa.record_batch(row(TaskContext.get().partitionId(), r), ["part", "r"])

    def merged(table: pa.Table) -> pa.Table:
        r = reduce(np.vstack([np.reshape(part, (-1, width)) for part in table["r"].to_pylist()]))
        return pa.table(row(table["part"][0].as_py() // FAN_IN, r), ["part", "r"])

    parts = written(fitted.select("x").mapInArrow(first, "part long, r array<double>"), "triangles")
    while parts.count() > 1:
        group = F.floor(F.col("part") / FAN_IN).alias("group")
        parts = written(parts.groupBy(group).applyInArrow(merged, "part long, r array<double>"), "triangles")
    r = np.reshape(parts.first().r, (-1, width))
    return np.vstack([r, np.zeros((width - len(r), width))])


def fit_whitening(fitted: DataFrame, components: int = 16) -> Whitening | None:
    """The whitening of the rows of ``fitted`` (column ``x``), each counted once; None without rows.

    If vectors differ in width, those of the most frequent one count.
    """
    n, sums = _totals(fitted)
    if not n:
        return None
    triangle = _triangle(fitted.where(F.size("x") == len(sums)), n, sums)
    diagonal, above, right = bidiagonal(triangle)
    squares = squared_singular_values(diagonal, above)
    leading = squares[:components]
    real = leading[leading > squares[0] * (EPS * len(squares)) ** 2] if squares[0] > 0 else leading[:0]
    return Whitening(n, sums, leading / n, float((triangle**2).sum() / n), right @ right_vectors(diagonal, above, real))


def identity_error(fitted: DataFrame, model: Whitening) -> float:
    """How far the covariance of the whitened rows is from the identity, at its worst entry; 0 without components."""
    size = model.directions.shape[1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((size + 1, size))
        for batch in batches:
            if len(batch.column(0)):
                y = model.project(_offsets(_matrix(batch.column(0)), model.n, model.sums))
                sums += np.vstack([y.T @ y, y.sum(0)])
        yield pa.record_batch([pa.array([sums.ravel()])], ["sums"])

    if not size:
        return 0.0
    parts = fitted.where(F.size("x") == len(model.sums)).select("x").mapInArrow(run, "sums array<double>")
    added = parts.select(F.posexplode("sums").alias("i", "v")).groupBy("i").agg(F.sum("v").alias("v")).orderBy("i").collect()
    means = np.array([r.v for r in added]).reshape(size + 1, size) / model.n
    return float(np.abs(means[:-1] - np.outer(means[-1], means[-1]) - np.eye(size)).max())


def whiten(vectors: DataFrame, components: int = 16, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Whitened coordinates of every usable vector.

    Returns ``vec_id``; ``component``, from 1 by falling variance, up to
    ``components``; ``n``, the distinct vectors fitted; ``deviation``, the exact
    sum of ``(n * x - sum)^2`` over dimensions, null beyond 64 bits;
    ``whitened``; ``explained``, the component's share of all variance; and
    ``identity_error`` of the whole fit. Rows whose vector is null, empty or of
    unusual width, or holds null, non-finite or uncountable entries, are left
    out; repeated ids are kept. A component without variance has no whitened
    coordinate (null). An empty table gives no rows.
    """
    rows = whole_vectors(vectors, id_col, vector_col)
    fitted = written(rows.select("x").distinct(), "distinct-vectors")
    model = fit_whitening(fitted, components)
    kind = vectors.schema[id_col].dataType.simpleString()
    schema = f"vec_id {kind}, deviation long, whitened array<double>"
    if model is None:
        model, rows = Whitening(0, [0], np.zeros(1), 0.0, np.zeros((1, 0))), rows.limit(0)
    missing = [None] * (len(model.variances) - model.directions.shape[1])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch.column(1)):
                continue
            offsets = _offsets(_matrix(batch.column(1)), model.n, model.sums)
            squares = (offsets * offsets).sum(1).tolist()
            y = model.project(offsets).tolist()
            yield pa.record_batch(
                [batch.column(0), pa.array([s if s < 2**63 else None for s in squares], pa.int64()),
                 pa.array([v + missing for v in y], pa.list_(pa.float64()))],
                ["vec_id", "deviation", "whitened"],
            )

    shares = [float(v / model.total_variance) if model.total_variance else None for v in model.variances]
    return (
        rows.where(F.size("x") == len(model.sums)).mapInArrow(run, schema)
        .select("vec_id", "deviation", F.posexplode("whitened").alias("i", "whitened"))
        .select(
            "vec_id", (F.col("i") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
            F.element_at(F.lit(shares).cast("array<double>"), F.col("i") + 1).alias("explained"),
            F.lit(identity_error(fitted, model) if model.n else 0.0).alias("identity_error"),
        )
    )
