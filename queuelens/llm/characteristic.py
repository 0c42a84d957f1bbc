"""Eigenvalues and eigenvectors of a symmetric whole-number matrix through its exact characteristic polynomial.

The polynomial is computed modulo many primes, by reduction to Hessenberg form,
and put together by the Chinese remainder theorem.  All its roots are real, so the
sign changes of its coefficients, after a shift by ``a``, count the roots above
``a`` exactly, repeated ones included.  Halving intervals by that count isolates
the roots.  Inverse iteration then finds the null space of the matrix less each root.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb, isqrt, log2

import numpy as np

_PRIMES_BELOW = 2**31
# Binary places to which a root is known.
PLACES = 64


def primes(count: int) -> list[int]:
    """The ``count`` largest primes below 2**31."""
    found: list[int] = []
    stop = _PRIMES_BELOW
    small = np.arange(2, isqrt(stop) + 1)
    for p in range(2, isqrt(len(small) + 2) + 1):
        small[p * p - 2::p] = 0
    small = small[small > 0]
    while len(found) < count:
        start = stop - (1 << 16)
        prime = np.ones(1 << 16, dtype=bool)
        for p in small.tolist():
            prime[-start % p::p] = False
        found += (start + np.flatnonzero(prime)[::-1]).tolist()
        stop = start
    return found[:count]


def primes_needed(matrix: np.ndarray) -> int:
    """How many of these primes hold every coefficient for a ``matrix`` without negative eigenvalues.

    The coefficient of degree ``size - k`` is at most that of equal eigenvalues.
    """
    size = len(matrix)
    mean = int(np.trace(matrix)) // size + 1
    bits = max(log2(comb(size, k)) + k * log2(mean) for k in range(size + 1))
    return int(bits / 30.99) + 2


def polynomial_modulo(matrix: np.ndarray, moduli: np.ndarray) -> np.ndarray:
    """Coefficients of det(x - matrix) modulo each prime, from the constant to the leading one."""
    size, p = len(matrix), np.asarray(moduli, np.int64)
    h = np.stack([(matrix % int(m)).astype(np.int64) for m in p])
    every, p2, p3 = np.arange(len(p)), p[:, None], p[:, None, None]
    for k in range(1, size - 1):
        pivot = k + (h[:, k:, k - 1] != 0).argmax(axis=1)
        h[every, k], h[every, pivot] = h[every, pivot], h[every, k].copy()
        h[every, :, k], h[every, :, pivot] = h[every, :, pivot], h[every, :, k].copy()
        inverse = np.array([pow(int(v), -1, int(m)) if v else 0 for v, m in zip(h[:, k, k - 1], p, strict=True)])
        factor = h[:, k + 1:, k - 1] * inverse[:, None] % p2
        h[:, k + 1:] = (h[:, k + 1:] - factor[:, :, None] * h[:, None, k] % p3) % p3
        h[:, :, k] = (h[:, :, k] + (h[:, :, k + 1:] * factor[:, None] % p3).sum(axis=2)) % p2
    leading = np.zeros((size + 1, len(p), size + 1), np.int64)
    leading[0, :, 0] = 1
    for m in range(1, size + 1):
        new = np.roll(leading[m - 1], 1, axis=1) - h[:, m - 1, m - 1, None] * leading[m - 1] % p2
        product = np.ones(len(p), np.int64)
        for i in range(m - 1, 0, -1):
            product = product * h[:, i, i - 1] % p
            new -= (h[:, i - 1, m - 1] * product % p)[:, None] * leading[i - 1] % p2
        leading[m] = new % p2
    return leading[size]


def combined(residues: Iterator[tuple[int, list[int]]]) -> list[int]:
    """The whole numbers nearest to zero that leave each prime's residues."""
    values, product = [], 1
    for p, rest in residues:
        inverse = pow(product, -1, p)
        values = values or [0] * len(rest)
        values = [v + product * ((r - v) * inverse % p) for v, r in zip(values, rest, strict=True)]
        product *= p
    return [v - product if 2 * v > product else v for v in values]


def characteristic_coefficients(matrix: np.ndarray) -> list[int]:
    """det(x - ``matrix``), from the constant to the leading one, for a symmetric ``matrix`` without negative eigenvalues."""
    moduli = primes(primes_needed(matrix))
    return combined(zip(moduli, polynomial_modulo(matrix, np.array(moduli)).tolist(), strict=True))


def _roots_above(polynomial: list[int], at: int) -> int:
    """Roots greater than ``at``: the sign changes of the coefficients of p(x + at)."""
    c = polynomial[::-1]
    for end in range(len(c), 1, -1):
        for i in range(1, end):
            c[i] += at * c[i - 1]
    signs = [v > 0 for v in c if v]
    return sum(a != b for a, b in zip(signs[:-1], signs[1:], strict=True))


def _value(polynomial: list[int], at: int) -> int:
    value = 0
    for c in reversed(polynomial):
        value = value * at + c
    return value


def positive_roots(polynomial: list[int], count: int) -> list[int]:
    """The ``count`` largest positive roots, repeated ones repeated, as multiples of 2**-PLACES.

    ``polynomial`` has a leading one and real roots only.  Each root is rounded up.
    """
    size = len(polynomial) - 1
    scaled = [c << (PLACES * (size - k)) for k, c in enumerate(polynomial)]
    highest = 1
    while _roots_above(scaled, highest):
        highest <<= 8
    found: list[int] = []
    # Intervals, the highest last, with the number of roots above each end.
    todo = [(0, highest, _roots_above(scaled, 0), 0)]
    while todo and len(found) < count:
        low, high, above_low, above_high = todo.pop()
        if above_low - above_high == 1:
            side = -1 if above_high % 2 else 1  # the sign between this root and the next higher one
            while high - low > 1:
                middle = (low + high) // 2
                low, high = (low, middle) if _value(scaled, middle) * side >= 0 else (middle, high)
        if high - low == 1:
            found += [high] * (above_low - above_high)
        elif above_low > above_high:
            middle = (low + high) // 2
            above = _roots_above(scaled, middle)
            todo += [(low, middle, above_low, above), (middle, high, above, above_high)]
    return found[:count]


def _factored(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Triangular factors of ``matrix`` in one array, and the order of its rows."""
    lu, order = matrix.copy(), np.arange(len(matrix))
    for k in range(len(lu)):
        pivot = k + int(np.abs(lu[k:, k]).argmax())
        lu[[k, pivot]], order[[k, pivot]] = lu[[pivot, k]], order[[pivot, k]]
        lu[k, k] = lu[k, k] or np.finfo(lu.dtype).eps ** 2
        lu[k + 1:, k] /= lu[k, k]
        lu[k + 1:, k + 1:] -= np.outer(lu[k + 1:, k], lu[k, k + 1:])
    return lu, order


def null_vectors(matrix: np.ndarray, roots: list[int]) -> np.ndarray:
    """Unit eigenvectors of ``matrix``, one row per root of its polynomial, orthogonal to each other.

    Inverse iteration runs in extended precision on the matrix over its trace.
    """
    size, trace = len(matrix), int(np.trace(matrix))
    exact = [[np.longdouble(v * 2**PLACES // trace) / 2**PLACES for v in row] for row in matrix.tolist()]
    scaled, found = np.array(exact, np.longdouble), np.zeros((0, size), np.longdouble)
    for number, root in enumerate(roots):
        lu, order = _factored(scaled - np.longdouble(root // trace) / 2**PLACES * np.eye(size, dtype=np.longdouble))
        vector = np.random.default_rng(number).normal(size=size).astype(np.longdouble)
        for _ in range(4):
            vector = vector[order]
            for k in range(size):
                vector[k] -= lu[k, :k] @ vector[:k]
            for k in range(size - 1, -1, -1):
                vector[k] = (vector[k] - lu[k, k + 1:] @ vector[k + 1:]) / lu[k, k]
            for _ in range(2):
                vector = vector / np.sqrt(vector @ vector)
                vector = vector - found.T @ (found @ vector)
        found = np.vstack([found, vector / np.sqrt(vector @ vector)])
    return found.astype(float)
