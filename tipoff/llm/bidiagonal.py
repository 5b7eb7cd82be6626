"""Singular values and right singular vectors of small matrices, one by one and accurate.

The matrix is brought to upper bidiagonal form by reflections. Its singular values come from
the shifted quotient-difference transform (dqds), which keeps even the smallest to nearly full
relative precision. Each vector comes from a twisted factorisation: eliminated from both ends,
the rows meet where the vector is large.
"""

from __future__ import annotations

import numpy as np

EPS = np.finfo(float).eps
#: Relative distance of squared singular values under which their vectors are kept apart by hand.
CLOSE = 1e-3


def bidiagonalise(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(diagonal, superdiagonal, w) of a square matrix: it is u @ bidiagonal @ w.T for some orthogonal u."""
    a = matrix.astype(float)
    n = len(a)
    w = np.eye(n)

    def reflector(x: np.ndarray) -> np.ndarray:
        v = x.copy()
        v[0] += np.copysign(np.linalg.norm(x), x[0])
        length = np.linalg.norm(v)
        return v / length if length else v

    for k in range(n):
        v = reflector(a[k:, k])
        a[k:, k:] -= 2 * np.outer(v, v @ a[k:, k:])
        if k < n - 1:
            v = reflector(a[k, k + 1 :])
            a[k:, k + 1 :] -= 2 * np.outer(a[k:, k + 1 :] @ v, v)
            w[:, k + 1 :] -= 2 * np.outer(w[:, k + 1 :] @ v, v)
    return np.diag(a).copy(), np.diag(a, 1).copy(), w


def _transform(q: np.ndarray, e: np.ndarray, shift: float) -> tuple[np.ndarray, np.ndarray, float] | None:
    """Squared entries of a similar matrix less ``shift``, and a bound on its least value; None if the shift is too large."""
    new_q, new_e = np.empty_like(q), np.empty_like(e)
    d = least = q[0] - shift
    for i, off in enumerate(e):
        new_q[i] = d + off
        if d < 0 or new_q[i] == 0:
            return None
        ratio = q[i + 1] / new_q[i]
        new_e[i] = off * ratio
        d = d * ratio - shift
        least = min(least, d)
    new_q[-1] = d
    return (new_q, new_e, least) if d >= 0 else None


def squared_values(diagonal: np.ndarray, above: np.ndarray) -> np.ndarray:
    """Squared singular values, falling, of an upper bidiagonal matrix whose diagonal has no zeros."""
    q, e = diagonal**2, above**2
    taken, shift, found = 0.0, 0.0, []
    while len(q):
        if len(q) == 1 or e[-1] <= EPS**2 * (taken + q[-1]):
            found.append(taken + q[-1])
            q, e, shift = q[:-1], e[:-1], 0.0
            if len(q) and q[0] < q[-1]:
                # Turned round, the small values are at the end again, where they are found.
                q, e = q[::-1].copy(), e[::-1].copy()
            continue
        changed = _transform(q, e, shift)
        if changed is None:
            shift = shift / 2 if shift > EPS * taken else 0.0
            continue
        taken += shift
        q, e, least = changed
        shift = max(0.0, least - np.sqrt(e[-1] * least)) if e[-1] < least else least / 4
    return np.sort(found)[::-1]


class Twisted:
    """b.T @ b - value for an upper bidiagonal b, eliminated from both ends to the row with the least remainder."""

    def __init__(self, diagonal: np.ndarray, above: np.ndarray, value: float):
        square, step, n = diagonal**2, above / diagonal[:-1], len(diagonal)
        tiny = EPS * EPS * square.max()
        self.down, self.up = np.zeros(n - 1), np.zeros(n - 1)
        upper, lower = np.ones(n), np.ones(n)
        s = np.full(n, -value)
        for i in range(n - 1):
            upper[i] = (s[i] + square[i]) or tiny
            self.down[i] = square[i] * step[i] / upper[i]
            s[i + 1] = self.down[i] * step[i] * s[i] - value
        remainder = s + square
        p = square[-1] - value
        for i in range(n - 2, -1, -1):
            lower[i + 1] = (square[i] * step[i] ** 2 + p) or tiny
            self.up[i] = step[i] * square[i] / lower[i + 1]
            rest = square[i] * (p / lower[i + 1] if step[i] else 1.0)
            remainder[i] = s[i] + rest
            p = rest - value
        self.at = int(np.argmin(np.abs(remainder)))
        self.pivots = np.concatenate([upper[: self.at], [remainder[self.at] or tiny], lower[self.at + 1 :]])

    def solve(self, x: np.ndarray) -> np.ndarray:
        """The solution for the right-hand side ``x``, scaled to length 1."""
        x = x.copy()
        for i in range(self.at):
            x[i + 1] -= self.down[i] * x[i]
        for i in range(len(x) - 2, self.at - 1, -1):
            x[i] -= self.up[i] * x[i + 1]
        x /= self.pivots
        for i in range(self.at - 1, -1, -1):
            x[i] -= self.down[i] * x[i + 1]
        for i in range(self.at, len(x) - 1):
            x[i + 1] -= self.up[i] * x[i]
        return x / np.linalg.norm(x)


def right_vectors(diagonal: np.ndarray, above: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Right singular vectors, as columns, for the largest squared singular ``values``.

    Vectors of close values are solved for again, each from a start that is at right angles to the ones before.
    """
    rng = np.random.default_rng(0)
    found = np.zeros((len(diagonal), len(values)))
    for j, value in enumerate(values):
        factors = Twisted(diagonal, above, value)
        near = found[:, :j][:, values[:j] - value <= CLOSE * values[:j]]
        x = factors.solve(np.eye(len(diagonal))[factors.at])
        if near.size:
            x = rng.normal(size=len(x))
            for _ in range(4):
                x -= near @ (near.T @ x)
                x = factors.solve(x)
            for _ in range(2):
                x -= near @ (near.T @ x)
            x /= np.linalg.norm(x)
        found[:, j] = x
    return found


def principal(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest squared singular values of a square matrix, falling, and their right singular vectors as columns."""
    size = np.abs(matrix).max(initial=0.0)
    if size == 0:
        return np.zeros(count), np.eye(len(matrix))[:, :count]
    diagonal, above, w = bidiagonalise(matrix / size)
    # A zero counts as a value far below rounding.
    diagonal[np.abs(diagonal) < EPS**2] = EPS**2
    values = squared_values(diagonal, above)[:count]
    return values * size**2, w @ right_vectors(diagonal, above, values)
