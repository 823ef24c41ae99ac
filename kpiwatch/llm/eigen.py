"""Leading eigenvalues and eigenvectors of a symmetric matrix that fits in memory.

Householder reflections turn the matrix into a tridiagonal one. Sturm counts tell how many
eigenvalues lie below a number, so bisection finds each eigenvalue by its place in the order.
Inverse iteration then finds the eigenvectors; those of close eigenvalues are kept at right
angles to each other.
"""

from __future__ import annotations

import numpy as np

EPS = np.finfo(float).eps
#: Eigenvalues closer than this share of the largest one form a cluster.
CLUSTER_GAP = 1e-3
MAX_STEPS = 8


def tridiagonal(a: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, off-diagonal and the orthogonal ``q`` with ``a = q @ t @ q.T``."""
    a, n = a.copy(), len(a)
    q = np.eye(n)
    for k in range(n - 2):
        v = a[k + 1 :, k].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        size = np.linalg.norm(v)
        if size == 0:
            continue
        v /= size
        a[k + 1 :] -= 2 * np.outer(v, v @ a[k + 1 :])
        a[:, k + 1 :] -= 2 * np.outer(a[:, k + 1 :] @ v, v)
        q[:, k + 1 :] -= 2 * np.outer(q[:, k + 1 :] @ v, v)
    return np.diag(a).copy(), np.diag(a, 1).copy(), q


def count_below(diagonal: np.ndarray, off: np.ndarray, x: np.ndarray) -> np.ndarray:
    """How many eigenvalues of the tridiagonal matrix are less than each number in ``x``."""
    smallest = np.finfo(float).tiny * max(1, (off**2).max(initial=0))
    count = np.zeros(len(x), dtype=int)
    pivot = np.ones(len(x))
    for i, d in enumerate(diagonal):
        pivot = d - x - (off[i - 1] ** 2 / pivot if i else 0)
        pivot = np.where(np.abs(pivot) < smallest, -smallest, pivot)
        count += pivot < 0
    return count


def largest_eigenvalues(diagonal: np.ndarray, off: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` largest eigenvalues of the tridiagonal matrix, falling."""
    reach = np.append(np.abs(off), 0) + np.append(0, np.abs(off))
    place = len(diagonal) - 1 - np.arange(k)
    low = np.full(k, (diagonal - reach).min())
    high = np.full(k, (diagonal + reach).max())
    high += EPS * np.abs(high) + np.finfo(float).tiny
    while True:
        middle = (low + high) / 2
        if ((middle <= low) | (middle >= high)).all():
            return middle
        above = count_below(diagonal, off, middle) > place
        low, high = np.where(above, low, middle), np.where(above, middle, high)


def _solve(diagonal: np.ndarray, off: np.ndarray, shift: float, right: np.ndarray, smallest: float) -> np.ndarray:
    """Solve ``(t - shift) y = right`` by elimination with row exchanges; zero pivots become ``smallest``."""
    n = len(diagonal)
    main, up, up2 = (diagonal - shift).tolist(), [*off.tolist(), 0.0], [0.0] * n
    down, y = off.tolist(), right.tolist()
    for i in range(n - 1):
        if abs(down[i]) > abs(main[i]):
            factor = main[i] / down[i]
            main[i], main[i + 1], up[i] = down[i], up[i] - factor * main[i + 1], main[i + 1]
            up2[i], up[i + 1] = up[i + 1], -factor * up[i + 1]
            y[i], y[i + 1] = y[i + 1], y[i] - factor * y[i + 1]
        else:
            factor = down[i] / (main[i] or smallest)
            main[i + 1] -= factor * up[i]
            y[i + 1] -= factor * y[i]
    for i in reversed(range(n)):
        after = (up[i] * y[i + 1] if i + 1 < n else 0.0) + (up2[i] * y[i + 2] if i + 2 < n else 0.0)
        y[i] = (y[i] - after) / (main[i] if abs(main[i]) > smallest else smallest)
    return np.array(y)


def leading_eigenpairs(a: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest eigenvalues of the symmetric ``a``, falling, and their unit eigenvectors as columns."""
    k = min(k, len(a))
    diagonal, off, q = tridiagonal(a)
    values = largest_eigenvalues(diagonal, off, k)
    norm = max(np.abs(diagonal).max(initial=0), np.abs(off).max(initial=0)) or 1.0
    vectors = np.zeros((len(a), k))
    start = np.random.default_rng(0)
    first = 0
    for j in range(k):
        if j and values[j - 1] - values[j] > CLUSTER_GAP * norm:
            first = j
        cluster = vectors[:, first:j]
        y = start.standard_normal(len(a))
        for step in range(MAX_STEPS):
            y = _solve(diagonal, off, values[j], y, EPS * norm)
            grown = np.linalg.norm(y)
            for _ in range(2):
                y -= cluster @ (cluster.T @ y)
            y /= np.linalg.norm(y)
            if step >= 2 and grown * EPS * norm * len(a) > 0.1:
                break
        vectors[:, j] = y
    return values, q @ vectors
