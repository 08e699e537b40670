"""Fit small classifiers on a bounded sample of a corpus."""

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, explode, lit, struct, xxhash64

from tickerloom.llm.slabs import (
    add_text_features,
    flatten_lists,
    build_list_array,
    offsets_to_group_ids,
)
from tickerloom.llm.words import splitmix64_mix, hash_shingles
from tickerloom.sources.scratch import Scratch

SPARSE_ROW_SCHEMA = "places ARRAY<INT>, values ARRAY<FLOAT>"

_NUM_SKETCHES = 4
_SKETCH_SHINGLE_WORDS = 3


def sample_texts(
    df: DataFrame, limit: int, scratch: Scratch, handicap: Column | int = 1
) -> DataFrame:
    """Sample by text hash up to ``limit`` rows with distinct texts of at least one word.

    ``handicap`` is an inverse sampling weight: doubling it halves a row's chance of selection.
    Near-duplicates are reduced to one row so that a model cannot overfit to a heavily copied page.
    """
    hashed = df.filter(col("text").isNotNull()).withColumn(
        "draw", (xxhash64("text") / 2.0**64 + 0.5) * handicap
    )
    lowest_draws = hashed.select("draw").distinct().orderBy("draw").limit(limit)
    cutoff = lowest_draws.agg(F.max("draw")).first()[0]
    distinct = (
        hashed.filter(col("draw") <= lit(cutoff))
        .groupBy("draw")
        .agg(F.min(struct(*df.columns)).alias("row"))
        .select("draw", "row.*")
    )
    sample = scratch.table(
        add_text_features(distinct, _compute_minhash_sketches, "sketches ARRAY<BIGINT>")
    )
    deduplicated_draws = (
        sample.select("draw", explode("sketches").alias("sketch"))
        .groupBy("sketch")
        .agg(F.min("draw").alias("draw"))
        .groupBy("draw")
        .count()
        .filter(col("count") == _NUM_SKETCHES)
    )
    return sample.join(broadcast(deduplicated_draws), "draw", "left_semi").select(
        df.columns
    )


def _compute_minhash_sketches(texts: pa.Array) -> dict:
    """Compute sketches that each sum two MinHash values.

    Near-duplicates almost always share a sketch; other texts rarely do.
    """
    hashes, offsets = hash_shingles(texts, _SKETCH_SHINGLE_WORDS)
    non_empty = np.flatnonzero(np.diff(offsets))
    minhashes = np.stack(
        [
            np.minimum.reduceat(splitmix64_mix(hashes + i), offsets[non_empty])
            for i in range(2 * _NUM_SKETCHES)
        ]
    )
    sketches = (minhashes[::2] + minhashes[1::2]).T.ravel().view(np.int64)
    return {
        "sketches": build_list_array(
            np.repeat(non_empty, _NUM_SKETCHES), sketches, len(texts)
        )
    }


def bounded_labels(labels: DataFrame, column: str, limit: int) -> DataFrame:
    """Return up to ``limit`` ids with a non-conflicting 0/1 ``label``, with a broadcast hint."""
    return broadcast(
        labels.filter(col("doc_id").isNotNull() & col(column).isin(0, 1))
        .groupBy("doc_id")
        .agg(avg(column).alias("label"))
        .filter(col("label").isin(0, 1))
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(limit)
    )


@dataclass(frozen=True)
class SparseMatrix:
    """A row-sorted COO matrix that supports vector products. ``places`` holds column indices."""

    rows: np.ndarray
    places: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    dtype = np.dtype(np.float32)
    # Makes NumPy defer ``vector @ matrix`` to ``__rmatmul__``.
    __array_ufunc__ = None

    @classmethod
    def from_columns(cls, table: pa.Table, num_cols: int) -> Self:
        indices, offsets = flatten_lists(table["places"])
        return cls(
            offsets_to_group_ids(offsets),
            indices,
            flatten_lists(table["values"])[0],
            (len(table), num_cols),
        )

    def to_columns(self) -> dict:
        """Convert the matrix to columns matching ``SPARSE_ROW_SCHEMA``."""
        columns = {
            "places": self.places.astype(np.int32),
            "values": self.values.astype(self.dtype),
        }
        return {
            name: build_list_array(self.rows, columns[name], self.shape[0])
            for name in columns
        }

    def to_dense(self) -> np.ndarray:
        matrix = np.zeros(self.shape, self.dtype)
        matrix[self.rows, self.places] = self.values
        return matrix

    def __matmul__(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * vector[self.places], self.shape[0])

    def __rmatmul__(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.places, self.values * vector[self.rows], self.shape[1])


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    x0: np.ndarray,
    max_iter: int = 80,
) -> np.ndarray:
    """Find the minimizer of a convex ``objective`` returning (value, gradient), using L-BFGS."""
    point = x0.astype(float)
    history = deque(maxlen=10)
    value, gradient = objective(point)
    for _ in range(max_iter):
        step = -_apply_inverse_hessian(gradient, history)
        while True:
            predicted_change = np.vdot(gradient, step)
            if not -predicted_change > 1e-5 * max(abs(value), 1):
                return point
            new_value, new_gradient = objective(point + step)
            if new_value <= value + 1e-4 * predicted_change:
                break
            step /= 2
        history.append((step, new_gradient - gradient))
        point = point + step
        value = new_value
        gradient = new_gradient
    return point


def _apply_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Multiply the gradient by the approximate inverse Hessian (L-BFGS two-loop recursion)."""
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1)
    direction, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(np.vdot(step, direction) / np.vdot(step, grad_diff))
        direction -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction *= np.vdot(step, grad_diff) / np.vdot(grad_diff, grad_diff)
    for step, grad_diff in history:
        direction += (
            alphas.pop() - np.vdot(grad_diff, direction) / np.vdot(step, grad_diff)
        ) * step
    return direction


def fit_logistic(
    features: np.ndarray | SparseMatrix,
    targets: np.ndarray,
    penalty: float,
    sample_weight: np.ndarray | float = 1,
    prior: np.ndarray | float = 0,
) -> np.ndarray:
    """Fit a logistic regression to targets in [0, 1] and return weights for each target column.

    ``penalty`` is the strength of the L2 regularization toward ``prior``.
    """

    def loss(weights: np.ndarray) -> tuple[float, np.ndarray]:
        logits = (features @ weights.astype(features.dtype)).astype(float)
        delta = weights - prior
        value = (sample_weight * (np.logaddexp(0, logits) - targets * logits)).sum()
        errors = (sample_weight * (sigmoid(logits) - targets)).astype(features.dtype)
        return (
            value + penalty * (delta**2).sum() / 2,
            (errors.T @ features).T + penalty * delta,
        )

    return minimize(loss, np.zeros(features.shape[1:] + targets.shape[1:]) + prior)
