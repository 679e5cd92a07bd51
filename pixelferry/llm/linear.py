"""Logistic regression over hashed features, and bounded sampling of its training data."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, length, xxhash64

from pixelferry.llm.words import counts_to_offsets, apply_text_udf

FEATURE_BITS = 22
N_FEATURES = 2**FEATURE_BITS

_FEATURES_TYPE = "array<struct<column: int, value: float>>"
_LBFGS_HISTORY_SIZE = 10
_MAX_ITERATIONS = 200


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix of hashed features in coordinate (COO) format, sorted by row."""

    n_rows: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def counting(cls, n_rows: int, rows: np.ndarray, hashes: np.ndarray) -> SparseRows:
        """Build a matrix that counts the occurrences of each hashed feature in each row."""
        columns = (hashes >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)
        flat_indices, counts = np.unique(
            rows << FEATURE_BITS | columns, return_counts=True
        )
        return cls(
            n_rows,
            flat_indices >> FEATURE_BITS,
            flat_indices & (N_FEATURES - 1),
            counts,
        )

    @classmethod
    def from_arrow(cls, lists: pa.ChunkedArray) -> SparseRows:
        lengths = pc.list_value_length(lists).to_numpy()
        columns, values = (
            field.to_numpy() for field in pc.list_flatten(lists).flatten()
        )
        rows = np.repeat(np.arange(len(lists), dtype=np.int32), lengths)
        return cls(len(lists), rows, columns, values)

    def to_arrow(self) -> pa.Array:
        fields = [self.columns.astype(np.int32), self.values.astype(np.float32)]
        offsets = counts_to_offsets(np.bincount(self.rows, minlength=self.n_rows))
        entries = pa.StructArray.from_arrays(fields, ["column", "value"])
        return pa.ListArray.from_arrays(offsets, entries)

    def only(self, columns: np.ndarray) -> SparseRows:
        """Return a matrix with only the entries in the given columns."""
        column_mask = np.zeros(N_FEATURES, bool)
        column_mask[columns] = True
        indices = np.flatnonzero(column_mask[self.columns])
        return SparseRows(
            self.n_rows, self.rows[indices], self.columns[indices], self.values[indices]
        )


@dataclass(frozen=True)
class LinearModel:
    """Weights for selected hashed features (``columns``, ascending) and any dense features."""

    columns: np.ndarray
    weights: np.ndarray
    dense_weights: np.ndarray
    bias: float

    def predict(
        self, features: SparseRows, dense: Sequence[np.ndarray] = ()
    ) -> np.ndarray:
        """Return the positive-class probability for each row."""
        selected = features.only(self.columns)
        products = (
            selected.values
            * self.weights[np.searchsorted(self.columns, selected.columns)]
        )
        margins = self.bias + np.bincount(selected.rows, products, selected.n_rows)
        return sigmoid(margins + sum(map(np.multiply, self.dense_weights, dense)))


@dataclass(frozen=True)
class SampleBound:
    """Limits on the number of distinct texts and total characters in a training sample.

    The sample is held in driver memory. Texts are never truncated to fit.
    """

    texts: int = 20_000
    characters: int = 32_000_000


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))


def fit_logistic(
    features: SparseRows,
    targets: np.ndarray,
    sample_weights: np.ndarray,
    dense: Sequence[np.ndarray] = (),
    *,
    columns: np.ndarray,
    scales: np.ndarray | float = 1.0,
    penalty: float,
    fit_bias: bool = True,
) -> LinearModel:
    """Fit a logistic regression model by minimising cross-entropy plus an L2 penalty.

    Args:
        targets: Each row's positive-class probability.
        sample_weights: The number of rows each row represents; 0 excludes it.
        columns: The hashed features to use, in ascending order.
        scales: The prior scale (expected magnitude) of each hashed feature's weight.
        fit_bias: Whether to fit the intercept. If false, the prediction for a row without features
            is exactly the class prior.
    """
    scales = np.broadcast_to(scales, columns.shape)
    selected = features.only(columns)
    rows = selected.rows.astype(np.intp)
    col_indices = np.searchsorted(columns, selected.columns)
    values = selected.values * scales[col_indices]
    dense_matrix = np.column_stack([*dense, np.full(selected.n_rows, float(fit_bias))])
    # Offset by the prior log-odds, so uninformative rows get the base rate rather than 0.5.
    prior = np.log(
        (sample_weights @ targets + 0.5) / (sample_weights @ (1 - targets) + 0.5)
    )

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        sparse_coefs, dense_coefs = np.split(params, [len(columns)])
        margins = (
            prior
            + dense_matrix @ dense_coefs
            + np.bincount(rows, values * sparse_coefs[col_indices], selected.n_rows)
        )
        errors = sample_weights * (sigmoid(margins) - targets)
        loss = sample_weights @ (np.logaddexp(0, margins) - targets * margins)
        grads = [
            np.bincount(col_indices, values * errors[rows], len(columns)),
            errors @ dense_matrix,
        ]
        return (
            loss + penalty * params @ params / 2,
            np.concatenate(grads) + penalty * params,
        )

    sparse_coefs, dense_coefs = np.split(
        _minimize_lbfgs(objective, len(columns) + dense_matrix.shape[1]), [len(columns)]
    )
    return LinearModel(
        columns, sparse_coefs * scales, dense_coefs[:-1], float(prior + dense_coefs[-1])
    )


def feature_column(featurize: Callable[[pa.Array], SparseRows], text: Column) -> Column:
    """Return each text's features in the format read by :meth:`SparseRows.from_arrow`."""
    return apply_text_udf(
        lambda texts: featurize(texts).to_arrow(), _FEATURES_TYPE, text
    )


def sampling_keys(text: Column) -> list[Column]:
    """Return a text's ``draw`` (a hash used as a pseudorandom sort key) and ``length`` columns."""
    return [xxhash64(text).alias("draw"), length(text).alias("length")]


def collect_bounded_sample(candidates: DataFrame, bound: SampleBound) -> pa.Table:
    """Collect rows in ``draw`` order up to the bound. Expects one row per ``draw``."""
    eligible = candidates.where(col("length") <= bound.characters)
    sample = eligible.orderBy("draw").limit(bound.texts).toArrow()
    return sample[
        : np.count_nonzero(np.cumsum(sample["length"].to_numpy()) <= bound.characters)
    ]


def join_sampled_texts(docs: DataFrame, text: Column, sample: pa.Table) -> DataFrame:
    """Join each row selected by :func:`collect_bounded_sample` to its ``text``."""
    sample_df = docs.sparkSession.createDataFrame(sample)
    texts = docs.select(text.alias("text")).select("text", *sampling_keys(col("text")))
    return texts.join(broadcast(sample_df), ["draw", "length"]).dropDuplicates(["draw"])


def _minimize_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], n_params: int
) -> np.ndarray:
    """Minimise a strictly convex objective with L-BFGS, starting from the origin."""
    params = np.zeros(n_params)
    loss, grad = objective(params)
    history: list[tuple[np.ndarray, np.ndarray]] = []
    for _ in range(_MAX_ITERATIONS):
        step = -_lbfgs_direction(grad, history)
        while -(step @ grad) > 1e-7 * (1 + loss):
            next_loss, next_grad = objective(params + step)
            if next_loss <= loss + 1e-4 * (step @ grad):
                break
            step = step / 2
        else:
            break
        history = [*history, (step, next_grad - grad)][-_LBFGS_HISTORY_SIZE:]
        params = params + step
        loss = next_loss
        grad = next_grad
    return params


def _lbfgs_direction(
    grad: np.ndarray, history: list[tuple[np.ndarray, ...]]
) -> np.ndarray:
    """Multiply the gradient by the approximate inverse Hessian, using the two-loop recursion."""
    if not history:
        return grad / max(np.linalg.norm(grad), 1)
    alphas = []
    for step, grad_diff in reversed(history):
        alphas.append(step @ grad / (step @ grad_diff))
        grad = grad - alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    grad = grad * (step @ grad_diff) / (grad_diff @ grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        grad = grad + (alpha - grad_diff @ grad / (step @ grad_diff)) * step
    return grad
