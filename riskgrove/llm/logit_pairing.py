"""Logistic regression with a counterfactual logit pairing (CLP) penalty."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_MAX_ITERATIONS = 500


@dataclass(frozen=True)
class SparseMatrix:
    """Sparse matrix in coordinate (COO) format. Duplicate entries are summed."""

    row: np.ndarray
    column: np.ndarray
    value: np.ndarray
    shape: tuple[int, int]

    @classmethod
    def from_lists(cls, vectors: pa.ChunkedArray, width: int) -> SparseMatrix:
        """From one list of (column, value) per row."""
        entries = pc.list_flatten(vectors)
        column, value = (
            pc.struct_field(entries, name).to_numpy() for name in ("column", "value")
        )
        return cls(
            pc.list_parent_indices(vectors).to_numpy(),
            column,
            value,
            (len(vectors), width),
        )

    def __sub__(self, other: SparseMatrix) -> SparseMatrix:
        parts = (
            (self.row, other.row),
            (self.column, other.column),
            (self.value, -other.value),
        )
        return SparseMatrix(*map(np.concatenate, parts), self.shape)

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.row, self.value * weights[self.column], self.shape[0])

    def transposed_times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.column, self.value * vector[self.row], self.shape[1])


def fit_paired_logistic(
    examples: SparseMatrix,
    labels: np.ndarray,
    diffs: SparseMatrix,
    clp_weight: float,
    ridge: np.ndarray,
) -> tuple[np.ndarray, float]:
    """Fit weights and a bias that minimize log loss plus CLP and L2 penalties (Garg et al., 2019).

    Each row of ``diffs`` is an example minus its counterfactual, penalized by ``clp_weight`` times
    the squared logit difference. Each weight is penalized by half its square times its ``ridge``
    coefficient. Weights are constrained to be non-negative; otherwise two could cancel out on the
    pairs and still discriminate between groups elsewhere. The solver is accelerated projected
    gradient descent, with step sizes bounded by the curvature to prevent overshooting.
    """
    ones = np.ones(examples.shape[1])
    abs_diffs = SparseMatrix(diffs.row, diffs.column, np.abs(diffs.value), diffs.shape)
    row_sums = examples.times(ones) + 1
    curvature = examples.transposed_times(row_sums) / 4 + ridge
    curvature = curvature + 2 * clp_weight * abs_diffs.transposed_times(
        abs_diffs.times(ones)
    )
    step_sizes = 1 / np.maximum(np.append(curvature, row_sums.sum() / 4), 1e-9)
    lower_bounds = np.append(0 * ones, -np.inf)

    params = lookahead = np.zeros(len(step_sizes))
    for iteration in range(_MAX_ITERATIONS):
        weights, bias = lookahead[:-1], lookahead[-1]
        errors = (1 + np.tanh((examples.times(weights) + bias) / 2)) / 2 - labels
        grad = examples.transposed_times(errors) + ridge * weights
        grad = grad + 2 * clp_weight * diffs.transposed_times(diffs.times(weights))
        updated = np.maximum(
            lookahead - step_sizes * np.append(grad, errors.sum()), lower_bounds
        )
        params, lookahead = updated, updated + iteration / (iteration + 3) * (
            updated - params
        )
    return params[:-1], float(params[-1])
