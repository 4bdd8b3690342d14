"""Compute the leading eigenpairs of a covariance matrix by spectrum slicing.

By Sylvester's law of inertia, the positive pivots of the LDL^T factorisation of A - shift * I count
the eigenvalues of A above the shift. Bisecting on that count isolates the k-th eigenvalue, Rayleigh
quotient iteration then converges to it cubically, and two more counts verify that it is the k-th.

The matrix is first reduced to tridiagonal form. This preserves its eigenvalues and makes every
count and every iteration linear in the dimension. See Parlett, "The Symmetric Eigenvalue
Problem" (1998), chapters 3, 4 and 7.
"""

from typing import NamedTuple

import numpy as np

_EPSILON = np.finfo(float).eps
_MAX_ITERATIONS = 200


class Tridiagonal(NamedTuple):
    """A symmetric tridiagonal matrix, stored as its `diagonal` and its off-diagonal (`beside`)."""

    diagonal: np.ndarray
    beside: np.ndarray

    @classmethod
    def of(cls, matrix: np.ndarray) -> tuple["Tridiagonal", list[np.ndarray]]:
        """Return `matrix` in tridiagonal form and the Householder vectors without leading zeros."""
        reduced, reflectors = matrix.astype(float), []
        for i in range(1, len(matrix) - 1):
            reflector = reduced[i:, i - 1].copy()
            reduced[i, i - 1] = -np.copysign(np.linalg.norm(reflector), reflector[0])
            reflector[0] -= reduced[i, i - 1]
            if norm := np.linalg.norm(reflector):
                reflector /= norm
                submatrix = reduced[i:, i:]
                update = 2 * (submatrix @ reflector)
                update -= (reflector @ update) * reflector
                submatrix -= np.stack([reflector, update], axis=1) @ np.stack(
                    [update, reflector]
                )
                reflectors.append(reflector)
        return cls(np.diag(reduced).copy(), np.diag(reduced, -1).copy()), reflectors

    def count_above(self, shift: float) -> int:
        """Count the eigenvalues above `shift`, i.e. the positive entries of D in LDL^T."""
        count, pivot = 0, 1.0
        for entry, off_diagonal in zip(
            self.diagonal.tolist(), [0.0, *self.beside.tolist()]
        ):
            pivot = (entry - shift) - off_diagonal * off_diagonal / pivot or -(
                _EPSILON**2
            )
            count += pivot > 0
        return int(count)

    def times(self, vector: np.ndarray) -> np.ndarray:
        """Return the matrix-vector product."""
        product = self.diagonal * vector
        product[1:] += self.beside * vector[:-1]
        product[:-1] += self.beside * vector[1:]
        return product

    def solve(self, shift: float, rhs: np.ndarray) -> np.ndarray:
        """Solve `(A - shift * I) x = rhs`, raising ZeroDivisionError if the system is singular.

        Each row holds three entries starting at the pivot column, plus its right-hand side. Partial
        pivoting is required because shifts are deliberately close to an eigenvalue.
        """
        diagonal = (self.diagonal - shift).tolist()
        off_diagonal = [*self.beside.tolist(), 0.0]
        row, upper = (diagonal[0], off_diagonal[0], 0.0, float(rhs[0])), []
        for next_row in zip(
            off_diagonal, diagonal[1:], off_diagonal[1:], rhs[1:].tolist()
        ):
            if abs(next_row[0]) > abs(row[0]):
                row, next_row = next_row, row
            upper.append(row)
            _, first, second, value = (
                b - next_row[0] / row[0] * a for a, b in zip(row, next_row)
            )
            row = first, second, 0.0, value
        x_reversed = [0.0, 0.0]
        for pivot, first, second, value in reversed([*upper, row]):
            x_reversed.append(
                (value - first * x_reversed[-1] - second * x_reversed[-2]) / pivot
            )
        return np.array(x_reversed[:1:-1])


def leading_eigenpairs(
    covariance: np.ndarray, max_components: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the largest eigenvalues in descending order, and their unit eigenvectors as rows.

    Numerically zero eigenvalues are omitted. Repeated eigenvalues get orthogonal eigenvectors.
    Each vector's largest-magnitude entry is positive.
    """
    dim = len(covariance)
    values, vectors = [], np.empty((0, dim))
    scale = np.abs(covariance).sum(axis=1).max(initial=0)
    if not scale:
        return np.empty(0), vectors
    matrix, reflectors = Tridiagonal.of(covariance / scale)
    roundoff = 4 * _EPSILON * dim
    for k in range(1, min(max_components, matrix.count_above(roundoff)) + 1):
        value, vector = _refine_eigenpair(
            matrix, k, *_isolate_eigenvalue(matrix, k, roundoff), vectors, roundoff
        )
        values.append(value)
        vectors = np.vstack([vectors, vector])
    for reflector in reversed(reflectors):
        reflected = vectors[:, -len(reflector) :]
        reflected -= 2 * np.outer(reflected @ reflector, reflector)
    largest_entries = np.take_along_axis(
        vectors, np.abs(vectors).argmax(axis=1)[:, None], axis=1
    )
    return np.minimum.accumulate(values) * scale, vectors * np.sign(largest_entries)


def _bisect_interval(
    matrix: Tridiagonal, k: int, low: float, high: float
) -> tuple[float, float]:
    middle = (low + high) / 2
    return (middle, high) if matrix.count_above(middle) >= k else (low, middle)


def _isolate_eigenvalue(
    matrix: Tridiagonal, k: int, roundoff: float
) -> tuple[float, float]:
    """Return an interval containing the k-th largest eigenvalue and no numerically distinct one."""
    low, high = roundoff, 1 + roundoff
    while (
        high - low > roundoff and matrix.count_above(low) - matrix.count_above(high) > 1
    ):
        low, high = _bisect_interval(matrix, k, low, high)
    return low, high


def _refine_eigenpair(
    matrix: Tridiagonal,
    k: int,
    low: float,
    high: float,
    prev_vectors: np.ndarray,
    roundoff: float,
) -> tuple[float, np.ndarray]:
    """Run Rayleigh quotient iteration within the interval, staying orthogonal to `prev_vectors`."""
    vector = np.random.default_rng(k).standard_normal(len(matrix.diagonal))
    shift = (low + high) / 2
    tolerance = roundoff
    was_converged = False
    for _ in range(_MAX_ITERATIONS):
        try:
            vector = matrix.solve(shift, vector)
        except ZeroDivisionError:
            shift += _EPSILON
            continue
        # Orthogonalise twice: cancellation can leave a component of a nearly parallel earlier vector.
        for _ in range(2):
            vector -= prev_vectors.T @ (prev_vectors @ vector)
        vector /= np.linalg.norm(vector)
        product = matrix.times(vector)
        quotient = float(vector @ product)
        is_converged = np.linalg.norm(product - quotient * vector) <= tolerance
        if (
            is_converged
            and was_converged
            and _is_eigenvalue_within_margin(matrix, k, quotient, tolerance)
        ):
            return quotient, vector
        low, high = _bisect_interval(matrix, k, low, high)
        shift = quotient if low < quotient <= high else (low + high) / 2
        was_converged = is_converged
        if high - low <= roundoff:
            # These eigenvalues are numerically indistinguishable, so any of their vectors is valid.
            # A shift just outside the cluster amplifies them equally; its width limits accuracy.
            shift = high + roundoff
            tolerance = tolerance + roundoff
    raise ArithmeticError(f"eigenvalue {k} did not converge")


def _is_eigenvalue_within_margin(
    matrix: Tridiagonal, k: int, value: float, margin: float
) -> bool:
    """Check whether the k-th largest eigenvalue specifically is within `margin` of `value`."""
    return matrix.count_above(value + margin) < k <= matrix.count_above(value - margin)
