"""Sparse binary matrix product ``A @ B.T``, which counts the columns shared by each pair of rows."""

import numpy as np

from tickerloom.llm.slabs import (
    split_balanced_ranges,
    expand_ranges,
    counts_to_offsets,
    offsets_to_group_ids,
)
from tickerloom.llm.words import factorize

# Use dense multiplication for columns that contribute to over 1 / _DENSE_THRESHOLD of output cells.
_DENSE_THRESHOLD = 200
_DENSE_COLUMNS_PER_BATCH = 1024
_TERMS_PER_BATCH = 1 << 20


class _CscMatrix:
    """A binary matrix in compressed sparse column (CSC) format."""

    def __init__(self, columns: np.ndarray, offsets: np.ndarray, width: int):
        self.height = len(offsets) - 1
        self.counts = np.bincount(columns, minlength=width)
        self._starts = counts_to_offsets(self.counts)
        self._rows = offsets_to_group_ids(offsets)[np.argsort(columns)]

    def rows(self, columns: np.ndarray) -> np.ndarray:
        return self._rows[expand_ranges(self._starts[columns], self.counts[columns])]

    def dense(self, columns: np.ndarray) -> np.ndarray:
        matrix = np.zeros((self.height, len(columns)), np.float32)
        matrix[
            self.rows(columns),
            offsets_to_group_ids(counts_to_offsets(self.counts[columns])),
        ] = 1
        return matrix


def count_overlaps(
    left: tuple[np.ndarray, np.ndarray], right: tuple[np.ndarray, np.ndarray]
) -> np.ndarray:
    """Count the columns shared by each pair of left and right rows.

    Each matrix is in CSR form: column indices (distinct within each row) and row offsets.
    """
    columns = factorize(np.concatenate([left[0], right[0]]))
    width = columns.max(initial=-1) + 1
    a = _CscMatrix(columns[: len(left[0])], left[1], width)
    b = _CscMatrix(columns[len(left[0]) :], right[1], width)
    overlaps = np.zeros((a.height, b.height), np.int64)

    term_counts = a.counts * b.counts
    is_dense = term_counts * _DENSE_THRESHOLD > overlaps.size
    dense_cols = np.flatnonzero(is_dense)
    sparse_cols = np.flatnonzero(~is_dense & (term_counts > 0))
    for start in range(0, len(dense_cols), _DENSE_COLUMNS_PER_BATCH):
        batch_cols = dense_cols[start : start + _DENSE_COLUMNS_PER_BATCH]
        overlaps += (a.dense(batch_cols) @ b.dense(batch_cols).T).astype(np.int64)
    for start, end in split_balanced_ranges(term_counts[sparse_cols], _TERMS_PER_BATCH):
        batch_cols = sparse_cols[start:end]
        entry_cols = np.repeat(batch_cols, a.counts[batch_cols])
        flat_indices = np.repeat(
            a.rows(batch_cols), b.counts[entry_cols]
        ) * b.height + b.rows(entry_cols)
        overlaps += np.bincount(flat_indices, minlength=overlaps.size).reshape(
            overlaps.shape
        )
    return overlaps
