"""A factorisation machine for binary classification (Rendle, "Factorization Machines", 2010).

    margin(x) = bias + sum_i w_i x_i + sum_{i<j} <v_i, v_j> x_i x_j

The last sum equals half of |sum_i v_i x_i|^2 - sum_i |v_i|^2 x_i^2, so all pairwise interactions
can be computed in a single pass over a row's features.
"""

from dataclasses import dataclass

import numpy as np

from commitlake.llm.arrays import sizes_to_offsets, parent_indices

STEPS = 400
ROWS_PER_STEP = 128
LEARNING_RATE = 0.05


@dataclass(frozen=True)
class SparseRows:
    """A sparse COO matrix with `count` rows: entry (`row[i]`, `column[i]`) is `value[i]` and all others are 0."""

    count: int
    row: np.ndarray
    column: np.ndarray
    value: np.ndarray

    def row_sums(self, entry_values: np.ndarray) -> np.ndarray:
        return np.bincount(self.row, entry_values, self.count)


@dataclass(frozen=True)
class FactorizationMachine:
    """Model parameters: a one-element `bias`, a `linear` weight per feature, and (rank, features) `factors`."""

    bias: np.ndarray
    linear: np.ndarray
    factors: np.ndarray

    def probabilities(self, rows: SparseRows) -> np.ndarray:
        return _logistic(self._forward(rows)[0])

    def _forward(self, rows: SparseRows) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return each row's margin and its sum of v_i x_i in every latent dimension."""
        factor_sums = [
            rows.row_sums(factor[rows.column] * rows.value) for factor in self.factors
        ]
        sum_of_squares = rows.row_sums(
            np.square(self.factors).sum(axis=0)[rows.column] * np.square(rows.value)
        )
        interactions = (
            sum(np.square(total) for total in factor_sums) - sum_of_squares
        ) / 2
        return (
            self.bias
            + rows.row_sums(self.linear[rows.column] * rows.value)
            + interactions,
            factor_sums,
        )

    def gradients(self, rows: SparseRows, targets: np.ndarray) -> list[np.ndarray]:
        """Return the gradients of the mean log loss with respect to the bias, linear weights and factors."""
        margins, factor_sums = self._forward(rows)
        errors = (_logistic(margins) - targets) / rows.count
        entry_grads = errors[rows.row] * rows.value

        def sum_by_feature(entry_values: np.ndarray) -> np.ndarray:
            return np.bincount(rows.column, entry_values, len(self.linear))

        sum_term_grads = np.reshape(
            [sum_by_feature(entry_grads * total[rows.row]) for total in factor_sums],
            self.factors.shape,
        )
        return [
            errors.sum(keepdims=True),
            sum_by_feature(entry_grads),
            sum_term_grads - self.factors * sum_by_feature(entry_grads * rows.value),
        ]


def fit_machine(
    rows: SparseRows,
    num_features: int,
    targets: np.ndarray,
    sample_weights: np.ndarray,
    rank: int,
    penalty: float,
) -> FactorizationMachine:
    """Minimise the log loss on `targets` in [0, 1], plus an L2 `penalty`, using Adam.

    Each step samples a mini-batch in proportion to `sample_weights`. Training is deterministic.
    Rank 0 is logistic regression. With no training rows, every predicted probability is 0.5.
    """
    rng = np.random.default_rng(0)
    model = FactorizationMachine(
        np.zeros(1), np.zeros(num_features), rng.normal(0, 0.02, (rank, num_features))
    )
    if not rows.count:
        return model
    positive_rate = (sample_weights @ targets + 0.5) / (sample_weights.sum() + 1)
    model.bias[0] = np.log(positive_rate / (1 - positive_rate))

    entry_order = np.argsort(rows.row, kind="stable")
    row_sizes = np.bincount(rows.row, minlength=rows.count)
    row_offsets = sizes_to_offsets(row_sizes)
    params = [model.bias, model.linear, model.factors]
    first_moments, second_moments = (
        [np.zeros_like(param) for param in params] for _ in range(2)
    )
    sampled_rows = rng.choice(
        rows.count, (STEPS, ROWS_PER_STEP), p=sample_weights / sample_weights.sum()
    )
    for step, batch_rows in enumerate(sampled_rows, 1):
        batch_offsets = sizes_to_offsets(row_sizes[batch_rows])
        row = parent_indices(batch_offsets)
        entries = entry_order[
            row_offsets[batch_rows][row] + np.arange(len(row)) - batch_offsets[row]
        ]
        batch = SparseRows(
            len(batch_rows), row, rows.column[entries], rows.value[entries]
        )
        step_size = (
            LEARNING_RATE
            * min(1, 2 - 2 * step / (STEPS + 1))
            * np.sqrt(1 - 0.99**step)
            / (1 - 0.9**step)
        )
        for param, gradient, m, v in zip(
            params,
            model.gradients(batch, targets[batch_rows]),
            first_moments,
            second_moments,
        ):
            if param is not model.bias:
                gradient = gradient + penalty * param
            m += 0.1 * (gradient - m)
            v += 0.01 * (np.square(gradient) - v)
            param -= step_size * m / (np.sqrt(v) + 1e-4)
    return model


def _logistic(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))
