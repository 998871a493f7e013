"""Singular values and vectors of a small square matrix, to high relative accuracy.

Reflections make the matrix bidiagonal, the quotient-difference iteration with
shifts finds its singular values, and a factorisation twisted at the largest
entry of each vector gives the vectors.
"""

from __future__ import annotations

import numpy as np

EPSILON = np.finfo(float).eps
# Eigenvalues closer than this, relative to their size, get their vectors made orthogonal.
CLOSE = 1e-3


def leading_directions(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest singular values, falling, and their right singular vectors as columns.

    Values that are zero to working precision are left out.
    """
    scale = float(np.abs(matrix).max(initial=0.0))
    if scale == 0 or not count:
        return np.zeros(0), np.zeros((len(matrix), 0))
    diagonal, beside, turned = bidiagonalise(matrix / scale)
    squares = np.sort(squared_singular_values(diagonal, beside))[::-1]
    squares = squares[squares > squares[0] * (EPSILON * len(matrix)) ** 2][:count]
    return np.sqrt(squares) * scale, turned @ _vectors(diagonal, beside, squares)


def bidiagonalise(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal and upper neighbours of U' A V, and V, by Householder reflections."""
    a = np.array(matrix, float)
    size = len(a)
    turned = np.eye(size)
    for at in range(size):
        mirror = _mirror(a[at:, at])
        a[at:, at:] -= 2 * np.outer(mirror, mirror @ a[at:, at:])
        if at < size - 2:
            mirror = _mirror(a[at, at + 1 :])
            a[at:, at + 1 :] -= 2 * np.outer(a[at:, at + 1 :] @ mirror, mirror)
            turned[:, at + 1 :] -= 2 * np.outer(turned[:, at + 1 :] @ mirror, mirror)
    return np.diag(a).copy(), np.diag(a, 1).copy(), turned


def _mirror(column: np.ndarray) -> np.ndarray:
    """Unit vector of the reflection that leaves only the first entry of ``column``."""
    mirror = column.copy()
    mirror[0] += np.copysign(np.linalg.norm(column), column[0])
    length = np.linalg.norm(mirror)
    return mirror / length if length else mirror


def squared_singular_values(diagonal: np.ndarray, beside: np.ndarray) -> np.ndarray:
    """Squares of the singular values of an upper bidiagonal matrix, in no order."""
    found: list[float] = []
    blocks = [((diagonal * diagonal).tolist(), (beside * beside).tolist(), 0.0)]
    while blocks:
        q, e, shifted = blocks.pop()
        while len(q) > 1:
            # A neighbour that no longer matters splits the matrix.
            cut = next((i for i in range(len(e) - 1, -1, -1) if e[i] <= EPSILON**2 * (shifted + q[i])), None)
            if cut is not None:
                blocks.append((q[: cut + 1], e[:cut], shifted))
                q, e = q[cut + 1 :], e[cut + 1 :]
                continue
            shift = _shift(q, e)
            step = _step(q, e, shift)
            while step is None:
                shift = shift / 4 if shift > EPSILON * q[-1] else 0.0
                step = _step(q, e, shift)
            q, e = step
            shifted += shift
        found += [shifted + value for value in q]
    return np.array(found)


def _shift(q: list[float], e: list[float]) -> float:
    """Just under the smaller eigenvalue of the last two rows, which the whole may not reach."""
    before = e[-2] if len(e) > 1 else 0.0
    a, b, c = q[-2] + before, q[-1] + e[-1], q[-2] * e[-1]
    least = (a * b - c) / ((a + b) / 2 + np.hypot((a - b) / 2, np.sqrt(c)))
    return max(0.0, float(least) * (1 - 1e-6)) if len(q) > 2 else 0.0 if least <= 0 else float(least) * (1 - 1e-12)


def _step(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float]] | None:
    """One differential quotient-difference step; none if the shift was too large."""
    new_q, new_e, rest = [], [], q[0] - shift
    for here, after in zip(e, q[1:]):
        if rest < 0:
            return None
        total = rest + here
        ratio = after / total if total else 0.0
        new_q.append(total)
        new_e.append(here * ratio)
        rest = rest * ratio - shift if total else after - shift
    if rest < 0:
        return None
    return [*new_q, rest], new_e


def _vectors(diagonal: np.ndarray, beside: np.ndarray, squares: np.ndarray) -> np.ndarray:
    """Unit right singular vectors of the bidiagonal matrix as columns."""
    # An exact zero on the diagonal would hide how its neighbours hang together.
    pivots = np.maximum(np.abs(diagonal), 2.0**-100 * np.abs(diagonal).max())
    links = beside * np.where(diagonal[:-1] < 0, -1, 1) / pivots[:-1]
    pivots = pivots * pivots
    vectors = np.zeros((len(pivots), len(squares)))
    for at, square in enumerate(squares):
        near = [i for i in range(at) if squares[i] - square <= CLOSE * squares[i]]
        down, up, misfit = _twists(pivots, links, float(square))
        for twist in np.argsort(np.abs(misfit), kind="stable"):
            vector = np.zeros(len(pivots))
            vector[twist] = 1
            for i in range(twist - 1, -1, -1):
                vector[i] = -down[i] * vector[i + 1]
            for i in range(twist, len(pivots) - 1):
                vector[i + 1] = -up[i] * vector[i]
            vector /= np.linalg.norm(vector)
            for _ in range(2):
                vector = vector - vectors[:, near] @ (vectors[:, near].T @ vector)
            length = np.linalg.norm(vector)
            if length > 0.1:
                break
        vectors[:, at] = vector / length
    return vectors


def _twists(pivots: np.ndarray, links: np.ndarray, square: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Factors from the top and from the bottom, and what is left over where they meet in each row."""
    size, tiny = len(pivots), EPSILON**4 * pivots.max()
    down, up, top, bottom = np.zeros(size - 1), np.zeros(size - 1), np.zeros(size), np.zeros(size)
    top[0] = -square
    for i in range(size - 1):
        whole = top[i] + pivots[i] or tiny
        down[i] = pivots[i] * links[i] / whole
        top[i + 1] = down[i] * links[i] * top[i] - square
    bottom[-1] = pivots[-1] - square
    for i in range(size - 2, -1, -1):
        rest = bottom[i + 1] or tiny
        whole = pivots[i] * links[i] * links[i] + rest or tiny
        up[i] = links[i] * pivots[i] / whole
        bottom[i] = rest * pivots[i] / whole - square
    return down, up, top + bottom + square
