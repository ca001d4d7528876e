"""Compute one tile of the product of a sparse, weighted incidence matrix with its transpose."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tickerloom.llm.batches import lengths_to_offsets, concat_ranges

# Dense multiplication is cheaper for columns that add to over 1/_DENSE_THRESHOLD of a tile's cells.
_DENSE_THRESHOLD = 64
_DENSE_COLUMNS = 1024


class SparseRows(NamedTuple):
    """A binary COO matrix with `count` rows, sorted by `row`. Column indices are zero-based."""

    count: int
    row: np.ndarray
    column: np.ndarray


def weighted_overlaps(
    left: SparseRows, right: SparseRows, weights: np.ndarray
) -> np.ndarray:
    """Sum the `weights` of the columns shared by each pair of left and right rows."""
    n_left, n_right = (
        np.bincount(side.column, minlength=len(weights)) for side in (left, right)
    )
    pair_counts = n_left * n_right
    is_dense = pair_counts * _DENSE_THRESHOLD > left.count * right.count
    sums = np.zeros((left.count, right.count))

    dense_columns = np.flatnonzero(is_dense)
    for start in range(0, len(dense_columns), _DENSE_COLUMNS):
        columns = dense_columns[start : start + _DENSE_COLUMNS]
        sums += (_to_dense(left, columns) * weights[columns]) @ _to_dense(
            right, columns
        ).T

    postings = right.row[np.argsort(right.column)]
    offsets = lengths_to_offsets(n_right)
    is_sparse = ((pair_counts > 0) & ~is_dense)[left.column]
    rows, row_starts = np.unique(left.row[is_sparse], return_index=True)
    for row, columns in zip(rows, np.split(left.column[is_sparse], row_starts[1:])):
        matches = postings[concat_ranges(offsets[columns], n_right[columns])]
        sums[row] += np.bincount(
            matches, weights[columns].repeat(n_right[columns]), right.count
        )
    return sums.astype(np.int64)


def min_component_labels(tile: pa.Table, percent: int) -> np.ndarray:
    """Return the minimum `label` in each row's connected component within the tile.

    `tile` has `label`, `size`, `columns`, `weights`, `is_left` and `is_right`. A left row and a
    right row share an edge if their weighted Jaccard similarity is at least `percent` / 100.
    """
    column_lists = tile["columns"].combine_chunks()
    row_ids = pc.list_parent_indices(column_lists).to_numpy()
    encoded = column_lists.flatten().dictionary_encode()
    col_ids = encoded.indices.to_numpy()
    weights = np.zeros(len(encoded.dictionary))
    weights[col_ids] = pc.list_flatten(tile["weights"]).to_numpy()

    def select_side(flag_column: str) -> tuple[np.ndarray, SparseRows]:
        in_side = tile[flag_column].to_numpy()
        rows = np.flatnonzero(in_side)
        mask = in_side[row_ids]
        return rows, SparseRows(
            len(rows), np.cumsum(in_side)[row_ids[mask]] - 1, col_ids[mask]
        )

    (left, left_rows), (right, right_rows) = select_side("is_left"), select_side(
        "is_right"
    )
    labels = tile["label"].to_numpy().copy()
    sizes = tile["size"].to_numpy()
    thresholds = percent * np.add.outer(sizes[left], sizes[right])
    adjacency = (100 + percent) * weighted_overlaps(
        left_rows, right_rows, weights
    ) >= thresholds
    for i in np.flatnonzero(adjacency.any(axis=1)):
        connected_labels = np.append(labels[right[adjacency[i]]], labels[left[i]])
        if connected_labels.min() < connected_labels.max():
            labels[np.isin(labels, connected_labels)] = connected_labels.min()
    return labels


def _to_dense(rows: SparseRows, columns: np.ndarray) -> np.ndarray:
    """Return a dense binary matrix for the given `columns`, which must be sorted."""
    positions = np.searchsorted(columns, rows.column)
    mask = columns.take(positions, mode="clip") == rows.column
    matrix = np.zeros((rows.count, len(columns)))
    matrix[rows.row[mask], positions[mask]] = 1
    return matrix
