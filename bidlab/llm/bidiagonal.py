"""Singular values and right singular vectors of a small square matrix.

The matrix is brought to bidiagonal form by Householder reflections. The dqds
recurrence (differential quotient-difference with shifts) then gives all
singular values to high relative accuracy, and a twisted factorisation gives
the vector of each. All steps take time in proportion to the square of the
matrix's width, but for the reflections.
"""

from __future__ import annotations

import numpy as np

EPS = np.finfo(float).eps
NEGLIGIBLE = (10 * EPS) ** 2
#: Squared values closer than this, relative to their size, share a subspace, not fixed vectors.
CLOSE = 1e-6


def _reflector(x: np.ndarray) -> np.ndarray | None:
    """Unit vector whose reflection maps ``x`` to a multiple of the first axis."""
    size = np.linalg.norm(x)
    if size == 0:
        return None
    v = x / size
    v[0] += np.copysign(1.0, v[0])
    return v / np.linalg.norm(v)


def bidiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal and superdiagonal of ``U.T @ matrix @ V``, and ``V``."""
    m, width = np.array(matrix, float), len(matrix)
    right = np.eye(width)
    for i in range(width):
        v = _reflector(m[i:, i])
        if v is not None:
            m[i:, i:] -= 2 * np.outer(v, v @ m[i:, i:])
        v = _reflector(m[i, i + 1 :]) if i < width - 2 else None
        if v is not None:
            m[i:, i + 1 :] -= 2 * np.outer(m[i:, i + 1 :] @ v, v)
            right[:, i + 1 :] -= 2 * np.outer(right[:, i + 1 :] @ v, v)
    return np.diag(m).copy(), np.diag(m, 1).copy(), right


def _swept(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float]] | None:
    """One dqds step; None if the shift lies above the least squared value."""
    d, new_q, new_e = q[0] - shift, [], []
    for i in range(len(e)):
        if d < 0:
            return None
        new_q.append(d + e[i])
        ratio = q[i + 1] / new_q[-1]
        new_e.append(e[i] * ratio)
        d = d * ratio - shift
    return None if d < 0 else ([*new_q, d], new_e)


def _next_shift(q: list[float], e: list[float]) -> float:
    """A guess just below the least squared value, from the last two rows."""
    before = e[-2] if len(e) > 1 else 0.0
    a, b, off = q[-2] + before, q[-1] + e[-1], q[-2] * e[-1]
    least = (a * q[-1] + before * e[-1]) / ((a + b) / 2 + np.hypot((a - b) / 2, np.sqrt(off)))
    return max(0.0, least - np.sqrt(before * (q[-3] if len(q) > 2 else 0.0)))


def squared_singular_values(diagonal: np.ndarray, above: np.ndarray) -> np.ndarray:
    """Squares of the singular values of an upper bidiagonal matrix, largest first."""
    found, parts = [], [((diagonal**2).tolist(), (above**2).tolist(), 0.0)]
    while parts:
        q, e, moved = parts.pop()
        cut = next((i for i in reversed(range(len(e))) if e[i] <= NEGLIGIBLE * (moved + q[i + 1]) or e[i] == 0), None)
        if not e:
            found.append(moved + q[0])
        elif cut is not None:
            parts += [(q[: cut + 1], e[:cut], moved), (q[cut + 1 :], e[cut + 1 :], moved)]
        else:
            shift, swept = _next_shift(q, e), None
            for shift in (shift, shift / 4, shift / 64, 0.0):
                swept = _swept(q, e, shift)
                if swept:
                    break
            parts.append((*swept, moved + shift))
    return np.sort(found)[::-1]


def _twisted(diagonal: np.ndarray, above: np.ndarray, square: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Factorisations of ``B.T @ B - square`` from the top and from the bottom, and the pivot where each row would join them."""
    width = len(diagonal)
    pivots, steps = diagonal**2, above / diagonal[:-1]
    tiny = EPS * EPS * max(pivots.max(), square)
    down, up = np.zeros(width), np.zeros(width)
    top, bottom = np.full(width, -square), np.full(width, pivots[-1] - square)
    for i in range(width - 1):
        pivot = top[i] + pivots[i] or tiny
        down[i] = pivots[i] * steps[i] / pivot
        top[i + 1] = down[i] * steps[i] * top[i] - square
    for i in range(width - 2, -1, -1):
        pivot = pivots[i] * steps[i] ** 2 + bottom[i + 1] or tiny
        up[i] = pivots[i] * steps[i] / pivot
        bottom[i] = bottom[i + 1] * pivots[i] / pivot - square
    return down, up, np.abs(top + bottom + square)


def right_vectors(diagonal: np.ndarray, above: np.ndarray, squares: np.ndarray) -> np.ndarray:
    """Unit right singular vectors, as columns, of a bidiagonal matrix for some of its squared singular values.

    ``squares`` start at the largest. Equal values get orthogonal vectors.
    """
    floor = EPS * max(np.abs(diagonal).max(), np.abs(above).max(initial=0.0), EPS)
    diagonal = np.where(np.abs(diagonal) < floor, floor, diagonal)
    width, vectors = len(diagonal), []
    for k, square in enumerate(squares):
        down, up, pivots = _twisted(diagonal, above, square)
        close = [v for v, s in zip(vectors, squares) if s - square <= CLOSE * s]
        best = None
        for row in np.argsort(pivots, kind="stable"):
            z = np.zeros(width)
            z[row] = 1.0
            for i in range(row - 1, -1, -1):
                z[i] = -down[i] * z[i + 1]
            for i in range(row, width - 1):
                z[i + 1] = -up[i] * z[i]
            z /= np.linalg.norm(z)
            for v in close + close:
                z -= (v @ z) * v
            size = np.linalg.norm(z)
            if best is None or size > best[0]:
                best = size, z / size if size else z
            if size > 0.1:
                break
        vectors.append(best[1])
    return np.array(vectors).reshape(-1, width).T
