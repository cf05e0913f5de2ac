"""L2-regularized logistic regression for a sample that fits in a single task's memory."""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np

from duebook.llm.arrays import lengths_to_offsets, run_start_mask

RIDGE = 0.5
_ENTRIES_AT_ONCE = 2**16


class SparseBinaryMatrix:
    """CSR-style binary matrix: ``columns`` holds nonzero column indices in row order, ``counts`` the number per row."""

    # Make NumPy defer ``vector @ matrix`` to ``__rmatmul__``.
    __array_ufunc__ = None

    def __init__(self, columns: np.ndarray, counts: np.ndarray, width: int) -> None:
        self._columns = columns
        self._counts = counts
        self._width = width
        self._offsets = lengths_to_offsets(counts)
        self._borders = [
            *np.flatnonzero(run_start_mask(self._offsets[:-1] // _ENTRIES_AT_ONCE)),
            len(counts),
        ]

    def _stretches(self) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield row slices and their column indices in chunks to limit temporary memory during multiplication."""
        for start, stop in pairwise(self._borders):
            yield slice(start, stop), self._columns[
                self._offsets[start] : self._offsets[stop]
            ]

    def __matmul__(self, vector: np.ndarray) -> np.ndarray:
        sums = np.zeros(len(self._counts))
        for rows, columns in self._stretches():
            nonempty = rows.start + np.flatnonzero(self._counts[rows])
            sums[nonempty] = np.add.reduceat(
                vector.take(columns),
                self._offsets[nonempty] - self._offsets[rows.start],
            )
        return sums

    def __rmatmul__(self, vector: np.ndarray) -> np.ndarray:
        sums = np.zeros(self._width)
        for rows, columns in self._stretches():
            sums += np.bincount(
                columns, np.repeat(vector[rows], self._counts[rows]), self._width
            )
        return sums


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray], wanted: np.ndarray
) -> np.ndarray:
    """Solve the positive definite system ``matvec(x) = wanted`` by conjugate gradient to a relative residual of 0.1."""
    solution = np.zeros(len(wanted))
    residual = wanted
    direction = wanted
    while (residual_norm_sq := residual @ residual) > 0.01 * (wanted @ wanted):
        product = matvec(direction)
        step_size = residual_norm_sq / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        direction = residual + (residual @ residual) / residual_norm_sq * direction
    return solution


def fit_logistic(
    features: np.ndarray | SparseBinaryMatrix,
    targets: np.ndarray,
    start: np.ndarray,
    weights: np.ndarray | float = 1.0,
    expected: np.ndarray | float = 0.0,
) -> np.ndarray:
    """Fit a logistic regression using damped Newton steps and an L2 penalty centered on ``expected``.

    Return the coefficients followed by the intercept. Rows with a NaN target are ignored. ``features`` is only used in
    matrix-vector products, so time and memory scale with its stored entries rather than its width.
    """
    targets, weights, params = (
        np.nan_to_num(targets),
        weights * ~np.isnan(targets),
        start,
    )

    def compute_logits(candidate: np.ndarray) -> np.ndarray:
        return features @ candidate[:-1] + candidate[-1]

    def weighted_column_sums(row_weights: np.ndarray) -> np.ndarray:
        return np.append(row_weights @ features, row_weights.sum())

    def compute_loss(candidate: np.ndarray) -> float:
        logits = compute_logits(candidate)
        return weights @ (
            np.logaddexp(0, logits) - targets * logits
        ) + RIDGE / 2 * np.sum((candidate - expected) ** 2)

    def hessian_vector_product(
        variances: np.ndarray, direction: np.ndarray
    ) -> np.ndarray:
        return (
            weighted_column_sums(variances * compute_logits(direction))
            + RIDGE * direction
        )

    for _ in range(30):
        probs = sigmoid(compute_logits(params))
        gradient = weighted_column_sums(weights * (probs - targets)) + RIDGE * (
            params - expected
        )
        step = _solve_conjugate_gradient(
            partial(hessian_vector_product, weights * probs * (1 - probs)), gradient
        )
        params = min(
            (params - step * damping for damping in (1, 0.25, 0.06, 0.01)),
            key=compute_loss,
        )
        if gradient @ step < 0.01:
            break
    return params
