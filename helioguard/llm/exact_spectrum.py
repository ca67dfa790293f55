"""Largest eigenvalues and eigenvectors of an integer covariance matrix.

The characteristic polynomial is computed without any rounding: modulo many
primes through the matrix's Hessenberg form, and from these remainders by the
Chinese remainder theorem. All its roots are real, so the number of roots
above a value equals the number of sign changes among the coefficients of the
polynomial shifted to that value (Descartes), repeated roots included. Halving
intervals by that count isolates each root as finely as wanted, and inverse
iteration in long decimals gives its eigenvector.
"""

from __future__ import annotations

import decimal
from math import log2, prod

import numpy as np

# Binary digits of the largest root that the search settles.
ROOT_BITS = 96
# Decimal digits while solving for eigenvectors.
_DIGITS = 70
# Matrix entries, over all primes, that are reduced at a time.
_CHUNK = 1 << 22


def _is_prime(n: int) -> bool:
    # These bases decide every n below 3,215,031,751.
    odd, twos = n - 1, 0
    while odd % 2 == 0:
        odd, twos = odd // 2, twos + 1
    for base in (2, 3, 5, 7):
        x = pow(base, odd, n)
        if x not in (1, n - 1) and all((x := x * x % n) != n - 1 for _ in range(twos - 1)):
            return False
    return True


def _primes(bits: float) -> list[int]:
    """Primes below 2**31 whose product has more than ``bits`` binary digits."""
    found: list[int] = []
    n = (1 << 31) - 1
    while 30.9 * len(found) <= bits:
        if _is_prime(n):
            found.append(n)
        n -= 2
    return found


def _polynomials_mod(matrix: np.ndarray, primes: list[int]) -> np.ndarray:
    """Coefficients of det(x - matrix), from x**d down, modulo each prime."""
    d, count = len(matrix), len(primes)
    p = np.array(primes, np.int64)
    h = np.array([[[int(v) % q for v in row] for row in matrix] for q in primes], np.int64).reshape(count, d, d)
    each = np.arange(count)
    p2, p3 = p[:, None], p[:, None, None]
    for k in range(d - 2):
        # Bring a non-zero entry below the diagonal and clear those under it.
        pivot = k + 1 + np.argmax(h[:, k + 1 :, k] != 0, axis=1)
        rows = h[each, pivot].copy()
        h[each, pivot] = h[:, k + 1]
        h[:, k + 1] = rows
        columns = h[each, :, pivot].copy()
        h[each, :, pivot] = h[:, :, k + 1]
        h[:, :, k + 1] = columns
        inverse = np.array([pow(int(v), -1, q) if v else 0 for v, q in zip(h[:, k + 1, k], primes)], np.int64)
        factors = h[:, k + 2 :, k] * inverse[:, None] % p2
        h[:, k + 2 :] = (h[:, k + 2 :] - factors[:, :, None] * h[:, None, k + 1] % p3) % p3
        h[:, :, k + 1] = (h[:, :, k + 1] + (h[:, :, k + 2 :] * factors[:, None, :] % p3).sum(axis=2)) % p2
    # Polynomials of the leading submatrices, each from the smaller ones.
    leading = np.zeros((d + 1, count, d + 1), np.int64)
    leading[0, :, 0] = 1
    for k in range(1, d + 1):
        smaller = leading[k - 1]
        leading[k, :, 1:] = smaller[:, :-1]
        leading[k] = (leading[k] - h[:, k - 1, k - 1, None] * smaller % p2) % p2
        below = np.ones(count, np.int64)
        for i in range(k - 1, 0, -1):
            below = below * h[:, i, i - 1] % p
            leading[k] = (leading[k] - (h[:, i - 1, k - 1] * below % p)[:, None] * leading[i - 1] % p2) % p2
    return leading[d, :, ::-1]


def characteristic_polynomial(matrix: np.ndarray) -> list[int]:
    """Coefficients of det(x - matrix), from x**d down, for a symmetric matrix
    of Python integers without negative eigenvalues."""
    d = len(matrix)
    # Every coefficient is at most (1 + mean eigenvalue)**d; one more digit for the sign.
    primes = _primes(d * log2(1 + int(np.trace(matrix)) / d) + 2)
    size = max(1, _CHUNK // (d * d))
    remainders = np.concatenate([_polynomials_mod(matrix, primes[i : i + size]) for i in range(0, len(primes), size)])
    modulus = prod(primes)
    weights = [(modulus // q) * pow(modulus // q, -1, q) for q in primes]
    lifted = [sum(int(r) * w for r, w in zip(column, weights)) % modulus for column in remainders.T]
    return [c - modulus if 2 * c > modulus else c for c in lifted]


def _roots_above(polynomial: list[int], value: int) -> int:
    """Number of roots greater than ``value``, for a polynomial that has only real ones."""
    shifted = list(polynomial)
    for end in range(len(shifted), 1, -1):
        for i in range(1, end):
            shifted[i] += value * shifted[i - 1]
    signs = [c > 0 for c in shifted if c]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def largest_roots(polynomial: list[int], count: int) -> tuple[list[int], int]:
    """The ``count`` largest positive roots (or all, if there are fewer) in
    falling order, each rounded up to a multiple of 2**-shift; and that shift."""
    while len(polynomial) > 1 and polynomial[-1] == 0:
        polynomial = polynomial[:-1]
    total = -polynomial[1] if len(polynomial) > 1 else 0
    shift = max(0, ROOT_BITS - total.bit_length())
    scaled = [c << (shift * i) for i, c in enumerate(polynomial)]
    roots: list[int] = []
    high = total << shift
    for k in range(min(count, len(polynomial) - 1)):
        low = 0
        while high - low > 1:
            middle = (low + high) // 2
            low, high = (middle, high) if _roots_above(scaled, middle) > k else (low, middle)
        roots.append(high)
    return roots, shift


def _solve(matrix: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Gaussian elimination with pivots, for arrays of Decimal."""
    a = np.concatenate([matrix, right[:, None]], axis=1)
    d = len(a)
    for k in range(d):
        pivot = max(range(k, d), key=lambda i: abs(a[i, k]))
        a[[k, pivot]] = a[[pivot, k]]
        a[k + 1 :, k:] -= (a[k + 1 :, k] / a[k, k])[:, None] * a[k, k:]
    x = np.zeros(d, object)
    for k in range(d - 1, -1, -1):
        x[k] = (a[k, d] - (a[k, k + 1 : d] * x[k + 1 :]).sum()) / a[k, k]
    return x


def leading_components(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest positive eigenvalues, as shares of the trace, and
    their unit eigenvectors as rows, both in falling order.

    ``matrix`` is symmetric, of Python integers and without negative
    eigenvalues. Where an eigenvalue repeats, its vectors are one orthogonal
    choice among many, the same on every run.
    """
    d = len(matrix)
    roots, shift = largest_roots(characteristic_polynomial(matrix), count)
    with decimal.localcontext(decimal.Context(prec=_DIGITS, Emax=decimal.MAX_EMAX, Emin=decimal.MIN_EMIN)):
        number, one = decimal.Decimal, decimal.Decimal(1)
        trace = number(int(np.trace(matrix)))
        exact = np.array([[number(int(v)) for v in row] for row in matrix], object).reshape(d, d)
        vectors: list[np.ndarray] = []
        for k, root in enumerate(roots):
            # A little off the root, so that the equations can be solved.
            near = exact - np.diag([number(2 * root + 1) / number(2 << shift)] * d)
            vector = np.array([one / (1 + (i * (k + 2) + k) % 101) for i in range(d)], object)
            for _ in range(3):
                vector = _solve(near, vector)
                for other in vectors:
                    vector = vector - (vector * other).sum() * other
                vector = vector / (vector * vector).sum().sqrt()
            vectors.append(vector)
        shares = [float(number(root) / number(1 << shift) / trace) for root in roots]
    return np.array(shares, float), np.array([v.astype(float) for v in vectors]).reshape(len(roots), d)
