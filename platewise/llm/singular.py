"""Singular values and right singular vectors of a small square matrix.

Householder reflections make the matrix bidiagonal.  The differential qd
algorithm with shifts then finds every singular value to high relative accuracy,
small ones too, and twisted factorisations give the vectors.
"""

from __future__ import annotations

import numpy as np

EPS = np.finfo(float).eps
# Singular values with a smaller relative distance count as a cluster: their
# vectors come from inverse iteration and are made orthogonal to each other.
CLUSTER = 1e-3


def bidiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal a, superdiagonal b and orthogonal P, with matrix = Q B P'."""
    m, n = matrix.astype(float), len(matrix)
    right = np.eye(n)

    def reflector(x: np.ndarray) -> np.ndarray:
        v = x.copy()
        v[0] += np.copysign(np.linalg.norm(x), x[0])
        length = np.linalg.norm(v)
        return v / length if length else v

    for k in range(n):
        v = reflector(m[k:, k])
        m[k:, k:] -= 2 * np.outer(v, v @ m[k:, k:])
        if k < n - 2:
            v = reflector(m[k, k + 1:])
            m[k:, k + 1:] -= 2 * np.outer(m[k:, k + 1:] @ v, v)
            right[:, k + 1:] -= 2 * np.outer(right[:, k + 1:] @ v, v)
    return np.diag(m).copy(), np.diag(m, 1).copy(), right


def squared_values(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squares of the singular values of a bidiagonal matrix, largest first."""
    found, blocks = [], [((a * a).tolist(), (b * b).tolist(), 0.0)]
    while blocks:
        q, e, shift = blocks.pop()
        if len(q) == 1:
            found.append(q[0] + shift)
            continue
        cut = next((k for k in range(len(e) - 1, -1, -1)
                    if e[k] <= (10 * EPS) ** 2 * (shift + min(q[k], q[k + 1]))), None)
        if cut is not None:
            blocks += [(q[:cut + 1], e[:cut], shift), (q[cut + 1:], e[cut + 1:], shift)]
            continue
        if 1.5 * q[0] < q[-1]:  # small values are found at the end
            q, e = q[::-1], e[::-1]
        # The sum of 1 / d is the trace of the inverse: its reciprocal is a safe shift.
        *_, d = _transformed(q, e, 0.0)
        s = (1 - 1e-10) / sum(1 / x for x in d) if min(d) > 0 else 0.0
        new_q, new_e, d = _transformed(q, e, s)
        if min(d) < 0:
            s = 0.0
            new_q, new_e, d = _transformed(q, e, s)
        blocks.append((new_q, new_e, shift + s))
    return np.sort(found)[::-1]


def _transformed(q: list[float], e: list[float], s: float) -> tuple[list[float], list[float], list[float]]:
    """One step of the differential qd algorithm with shift ``s``, and its d."""
    d, new_q, new_e = [q[0] - s], [], []
    for k, ek in enumerate(e):
        new_q.append(d[-1] + ek)
        ratio = q[k + 1] / new_q[-1] if new_q[-1] else 0.0
        new_e.append(ek * ratio)
        d.append(d[-1] * ratio - s)
    return [*new_q, d[-1]], new_e, d


def twisted_vector(a: np.ndarray, b: np.ndarray, value: float) -> np.ndarray:
    """The right singular vector of a bidiagonal matrix for a squared singular
    value, from the factorisation that is twisted where its residual is least."""
    n, diagonal, low = len(a), a * a, b / a[:-1]
    s, p = np.full(n, -value), np.full(n, diagonal[-1] - value)
    down, up = np.zeros(n), np.zeros(n)
    floor = EPS * EPS * diagonal.max()
    for k in range(n - 1):
        pivot = diagonal[k] + s[k]
        down[k] = diagonal[k] * low[k] / (pivot if abs(pivot) > floor else floor)
        s[k + 1] = down[k] * low[k] * s[k] - value
    for k in range(n - 2, -1, -1):
        pivot = diagonal[k] * low[k] ** 2 + p[k + 1]
        ratio = diagonal[k] / (pivot if abs(pivot) > floor else floor)
        up[k] = low[k] * ratio
        p[k] = p[k + 1] * ratio - value
    twist = int(np.argmin(np.abs(s + p + value)))
    z = np.ones(n)
    for k in range(twist - 1, -1, -1):
        z[k] = -down[k] * z[k + 1]
    for k in range(twist, n - 1):
        z[k + 1] = -up[k] * z[k]
    return z / np.linalg.norm(z)


def right_singular(matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Squares of the ``most`` largest singular values that aren't zero to
    rounding, largest first, and their right vectors as columns."""
    a, b, right = bidiagonal(matrix)
    size = max(np.abs(a).max(), np.abs(b).max(initial=0))
    if not size:
        return np.zeros(0), np.zeros((len(a), 0))
    a, b = a / size, b / size
    # Zeros would divide; so small a change is below the rounding of the rest.
    a = np.where(np.abs(a) < EPS * EPS, EPS * EPS, a)
    values = squared_values(a, b)
    values = values[:most][values[:most] > (len(a) * EPS) ** 2 * values[0]]
    tridiagonal = np.diag(a * a + np.concatenate(([0], b * b))) + np.diag(a[:-1] * b, 1) + np.diag(a[:-1] * b, -1)
    vectors, random = np.zeros((len(a), len(values))), np.random.default_rng(0)
    for k, value in enumerate(values):
        vectors[:, k] = twisted_vector(a, b, value)
        near = np.abs(values[:k] - value) < CLUSTER * value
        if near.any():
            z = random.standard_normal(len(a))
            for _ in range(4):
                z -= vectors[:, :k][:, near] @ (vectors[:, :k][:, near].T @ z)
                z = np.linalg.solve(tridiagonal - value * (1 + 4 * EPS) * np.eye(len(a)), z)
                z /= np.linalg.norm(z)
            z -= vectors[:, :k][:, near] @ (vectors[:, :k][:, near].T @ z)
            vectors[:, k] = z / np.linalg.norm(z)
    return values * size ** 2, right @ vectors
