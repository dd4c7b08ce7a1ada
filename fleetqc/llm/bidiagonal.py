"""Singular values and right singular vectors of a small square matrix by qd recurrences.

The matrix is made bidiagonal by Householder reflections. The differential qd
algorithm with shifts (dqds; Fernando and Parlett, 1994) finds the singular
values to high relative accuracy, and twisted factorisations give the vectors.
"""

from __future__ import annotations

import numpy as np

TINY = 1e-290
EPS = np.finfo(float).eps


def bidiagonalise(r: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``a``, ``b`` and ``v`` with r = u @ bidiagonal(a, b) @ v.T, where ``b`` lies above the diagonal ``a``."""
    r = np.array(r, float)
    n = len(r)
    v = np.eye(n)

    def reflector(x: np.ndarray) -> np.ndarray:
        w, size = x.copy(), np.linalg.norm(x)
        w[0] += np.copysign(size, x[0])
        length = np.linalg.norm(w)
        return w / length if length else w

    for k in range(n):
        w = reflector(r[k:, k])
        r[k:, k:] -= 2 * np.outer(w, w @ r[k:, k:])
        if k + 2 < n:
            w = reflector(r[k, k + 1 :])
            r[k:, k + 1 :] -= 2 * np.outer(r[k:, k + 1 :] @ w, w)
            v[:, k + 1 :] -= 2 * np.outer(v[:, k + 1 :] @ w, w)
    return np.diag(r).copy(), np.diag(r, 1).copy(), v


def squared_values(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """All squared singular values of the bidiagonal matrix, the greatest first."""
    found: list[float] = []
    parts = [([float(x) for x in a**2], [float(x) for x in b**2], 0.0)]
    while parts:
        q, e, shift = parts.pop()
        while q:
            n = len(q)
            total = shift + max(q)
            if n == 1:
                found.append(shift + q[0])
                break
            if e[-1] <= EPS**2 * (shift + q[-1]) or e[-1] <= EPS**2 * total * EPS:
                found.append(shift + q.pop())
                e.pop()
                continue
            cut = next((i for i in range(n - 2, -1, -1) if e[i] <= EPS**2 * (shift + min(q[i], q[i + 1]))), None)
            if cut is not None:
                parts.append((q[: cut + 1], e[:cut], shift))
                q, e = q[cut + 1 :], e[cut + 1 :]
                continue
            # The smaller value of the last two rows bounds the least one from above; a
            # shift that turns out too large is taken back.
            half = (q[-2] + e[-1] + q[-1]) / 2
            low = q[-2] * q[-1] / (half + max(half * half - q[-2] * q[-1], 0.0) ** 0.5 + TINY)
            for s in (0.98 * low if low > 1e-3 * q[-1] else 0.0, 0.25 * low, 0.0):
                swept = sweep(q, e, s)
                if swept:
                    q, e = swept
                    shift += s
                    break
    return np.sort(np.array(found))[::-1]


def sweep(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float]] | None:
    """One dqds step; None if ``shift`` exceeds the least squared singular value."""
    new_q, new_e = [], []
    d = q[0] - shift
    for i in range(len(e)):
        if d < 0:
            return None
        new_q.append(d + e[i])
        ratio = q[i + 1] / max(new_q[i], TINY)
        new_e.append(e[i] * ratio)
        d = d * ratio - shift
    return None if d < 0 else ([*new_q, d], new_e)


def twisted_vector(a: np.ndarray, b: np.ndarray, square: float, others: list[np.ndarray]) -> np.ndarray:
    """The unit right singular vector for a squared singular value, at right angles to ``others``.

    The factorisations from the top and from the bottom meet in the row where
    the remaining pivot is least. Values that nearly coincide give nearly the
    same vector, so what ``others`` already span is taken out, and the next
    best row is tried if little remains.
    """
    n = len(a)
    q, e, ab = a**2, b**2, a[:-1] * b
    s, p = np.empty(n), np.empty(n)
    top, bottom = np.empty(n), np.empty(n)

    def nonzero(x: float) -> float:
        return x if abs(x) > TINY else TINY

    s[0] = -square
    for i in range(n - 1):
        top[i] = nonzero(s[i] + q[i])
        s[i + 1] = e[i] / top[i] * s[i] - square
    p[-1] = q[-1] - square
    for i in range(n - 2, -1, -1):
        bottom[i + 1] = nonzero(e[i] + p[i + 1])
        p[i] = q[i] / bottom[i + 1] * p[i + 1] - square
    best = None
    for r in np.argsort(np.abs(s + p + square), kind="stable"):
        z = np.zeros(n)
        z[r] = 1.0
        for i in range(r - 1, -1, -1):
            z[i] = -ab[i] / top[i] * z[i + 1]
        for i in range(r, n - 1):
            z[i + 1] = -ab[i] / bottom[i + 1] * z[i]
        z /= np.linalg.norm(z)
        for _ in range(2):
            for other in others:
                z -= (other @ z) * other
        left = np.linalg.norm(z)
        if best is None or left > best[0]:
            best = left, z
        if left > 0.1:
            break
    return best[1] / best[0]


def right_singular(r: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The squared singular values, the greatest first, and the first ``count`` right singular vectors as columns.

    Values below the rounding error of the greatest are 0 and get no vector.
    """
    size = np.abs(r).max(initial=0.0)
    if not size:
        return np.zeros(len(r)), np.zeros((len(r), 0))
    a, b, v = bidiagonalise(r / size)
    # A negligible entry above the diagonal splits the matrix, and vectors of
    # different parts are at right angles whatever their values.
    cuts = [i + 1 for i in range(len(b)) if abs(b[i]) <= EPS * (abs(a[i]) + abs(a[i + 1]))]
    found = []
    for start, end in zip([0, *cuts], [*cuts, len(a)]):
        found += [(x, start, end) for x in squared_values(a[start:end], b[start : end - 1])]
    found.sort(key=lambda f: (-f[0], f[1]))
    squares = np.array([f[0] for f in found])
    columns: list[np.ndarray] = []
    for i, (square, start, end) in enumerate(found[:count]):
        if square <= (len(r) * EPS) ** 2 * squares[0]:
            break
        near = [columns[j][start:end] for j in range(i) if found[j][1] == start and squares[j] - square < 1e-3 * squares[j]]
        column = np.zeros(len(r))
        column[start:end] = twisted_vector(a[start:end], b[start : end - 1], square, near)
        columns.append(column)
    return squares * size**2, v @ np.array(columns).T if columns else np.zeros((len(r), 0))
