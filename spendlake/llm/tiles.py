"""Task-local computation of one tile of a sparse incidence matrix multiplied by its transpose."""

from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from spendlake.llm.arrays import lengths_to_offsets, concat_ranges

# Dense multiplication is cheaper for columns shared by over 1/_DENSE_THRESHOLD of a tile's pairs.
_DENSE_THRESHOLD = 256
_PANEL_COLUMNS = 2048


class _Entries(NamedTuple):
    """Nonzero entries of a binary matrix block in coordinate (COO) format, sorted by column."""

    rows: np.ndarray
    columns: np.ndarray
    n_rows: int

    def within(self, columns: np.ndarray) -> "_Entries":
        """Select the given columns and reindex them from 0."""
        starts = np.searchsorted(self.columns, columns)
        counts = np.searchsorted(self.columns, columns, "right") - starts
        new_columns = np.repeat(np.arange(len(columns)), counts)
        return _Entries(
            self.rows[concat_ranges(starts, counts)], new_columns, self.n_rows
        )

    def dense(self, n_columns: int) -> np.ndarray:
        matrix = np.zeros((self.n_rows, n_columns), np.float32)
        matrix[self.rows, self.columns] = 1
        return matrix


def _to_sparse_entries(sets: pa.Array) -> _Entries:
    columns = sets.flatten().to_numpy()
    order = np.argsort(columns)
    return _Entries(
        pc.list_parent_indices(sets).to_numpy()[order], columns[order], len(sets)
    )


def _sparse_product(left: _Entries, right: _Entries) -> np.ndarray:
    column_counts = np.bincount(right.columns)
    n_matches = column_counts[left.columns]
    matches = right.rows[
        concat_ranges(lengths_to_offsets(column_counts)[left.columns], n_matches)
    ]
    flat_idx = np.repeat(left.rows, n_matches) * right.n_rows + matches
    return np.bincount(flat_idx, minlength=left.n_rows * right.n_rows).reshape(
        left.n_rows, -1
    )


def overlap_counts(left_sets: pa.Array, right_sets: pa.Array) -> np.ndarray:
    """Return the intersection size of each left/right pair, accumulated over column panels."""
    left = _to_sparse_entries(left_sets)
    right = _to_sparse_entries(right_sets)
    columns, n_left = np.unique(left.columns, return_counts=True)
    n_right = np.subtract(
        *(np.searchsorted(right.columns, columns, s) for s in ("right", "left"))
    )
    columns, n_pairs = columns[n_right > 0], (n_left * n_right)[n_right > 0]

    overlaps = np.zeros((left.n_rows, right.n_rows), np.int64)
    for start in range(0, len(columns), _PANEL_COLUMNS):
        panel = slice(start, start + _PANEL_COLUMNS)
        is_dense = n_pairs[panel] * _DENSE_THRESHOLD > overlaps.size
        dense_cols, sparse_cols = columns[panel][is_dense], columns[panel][~is_dense]
        lhs, rhs = (
            side.within(dense_cols).dense(len(dense_cols)) for side in (left, right)
        )
        overlaps += (lhs @ rhs.T).astype(np.int64)
        overlaps += _sparse_product(left.within(sparse_cols), right.within(sparse_cols))
    return overlaps


def find_similar_pairs_in_tile(tile: pa.Table, threshold: Fraction) -> pa.Table:
    """Return the pairs in a tile with a Jaccard similarity of at least `threshold`.

    Each row has `id`, `n_shingles`, `shingles` and the flags `on_left` and `on_right`; both flags
    are set in a diagonal tile. Rows whose set size rules out every match are pruned before the
    multiplication.
    """
    left, right = tile.filter(tile["on_left"]), tile.filter(tile["on_right"])
    a = left["n_shingles"].to_numpy()[:, None]
    b = right["n_shingles"].to_numpy()[None, :]
    candidates = (
        np.minimum(a, b) * threshold.denominator
        >= np.maximum(a, b) * threshold.numerator
    )
    if len(left) + len(right) > len(tile):
        candidates = np.triu(candidates, 1)
    i = np.flatnonzero(candidates.any(axis=1))
    j = np.flatnonzero(candidates.any(axis=0))
    left, right = left.take(i), right.take(j)

    overlaps = overlap_counts(
        *(side["shingles"].combine_chunks() for side in (left, right))
    )
    unions = a[i] + b[:, j] - overlaps
    is_similar = overlaps * threshold.denominator >= unions * threshold.numerator
    i, j = np.nonzero(is_similar & candidates[np.ix_(i, j)])
    pair_ids = np.sort([left["id"].to_numpy()[i], right["id"].to_numpy()[j]], axis=0)
    return pa.table(
        [*pair_ids, overlaps[i, j], unions[i, j]], ["a", "b", "n_common", "n_union"]
    )


def spanning_forest_edges(edges: pa.Table) -> pa.Table:
    """Return an edge linking each non-root node to the minimum id in its connected component."""
    endpoints = np.stack([edges["a"].to_numpy(), edges["b"].to_numpy()])
    ids, endpoints = np.unique(endpoints, return_inverse=True)
    roots = np.arange(len(ids))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
        endpoints = roots[endpoints]
    is_child = roots != np.arange(len(ids))
    return pa.table({"a": ids[roots[is_child]], "b": ids[is_child]})
