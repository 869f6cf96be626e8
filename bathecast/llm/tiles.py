"""Compute one tile (a pair of row blocks) of a sparse matrix's product with its transpose in a single task."""

from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from bathecast.llm.arrays import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    slice_by_size,
)
from bathecast.llm.batches import get_list_lengths

PAIR_SCHEMA = "row long, other_row long, overlap long, similarity double"
FOREST_SCHEMA = "row long, root long, links long"

# Accumulating one pair of sparse entries costs about as much as this many cells of a dense product.
_CELLS_PER_PAIR = 256
_PAIRS_PER_BATCH = 1 << 20
_DENSE_COLUMNS_PER_BATCH = 512


class _SparseBlock(NamedTuple):
    """A block in compressed sparse column (CSC) format, with column ``offsets`` and nonzero counts in ``heights``."""

    n_rows: int
    rows: np.ndarray
    offsets: np.ndarray
    heights: np.ndarray

    def rows_of(self, columns: np.ndarray) -> np.ndarray:
        return self.rows[concat_ranges(self.offsets[columns], self.heights[columns])]

    def dense(self, columns: np.ndarray) -> np.ndarray:
        matrix = np.zeros((self.n_rows, len(columns)))
        matrix[self.rows_of(columns), lengths_to_segment_ids(self.heights[columns])] = 1
        return matrix


class Tile:
    """The row pairs that meet a Jaccard similarity threshold, across two blocks or within one.

    Each row has a ``block``, a set ``size``, a duplicate count (``copies``), and ``columns`` with ``weights``.
    """

    def __init__(self, rows: pa.Table, threshold: Fraction) -> None:
        self._rows = rows = rows.sort_by(
            [("block", "ascending"), ("row", "ascending")]
        ).combine_chunks()
        self._ids = rows["row"].to_numpy()
        self._sizes = rows["size"].to_numpy()
        block_ids = rows["block"].to_numpy()
        left = np.flatnonzero(block_ids == rows["low_block"][0].as_py())
        right = np.flatnonzero(block_ids == rows["high_block"][0].as_py())

        overlaps = self._overlaps(left, right)
        left_idx, right_idx = np.nonzero(overlaps)
        src = left[left_idx]
        dst = right[right_idx]
        overlap = overlaps[left_idx, right_idx].astype(np.int64)
        union = self._sizes[src] + self._sizes[dst] - overlap
        is_match = (src < dst) & (
            overlap * threshold.denominator >= union * threshold.numerator
        )
        self._one = src[is_match]
        self._other = dst[is_match]
        self._overlap = overlap[is_match]
        self._union = union[is_match]

    def pairs(self) -> pa.Table:
        """Return all matching pairs, with the smaller row ID first."""
        src_ids = self._ids[self._one]
        dst_ids = self._ids[self._other]
        endpoints = {
            "row": np.minimum(src_ids, dst_ids),
            "other_row": np.maximum(src_ids, dst_ids),
        }
        return pa.table(
            {
                **endpoints,
                "overlap": self._overlap,
                "similarity": self._overlap / self._union,
            }
        )

    def forest(self) -> pa.Table:
        """Return each matched row with its tile-local component root (smallest row ID) and matching document count."""
        copies = self._rows["copies"].to_numpy()
        n_rows = len(self._ids)
        degrees = np.bincount(self._one, copies[self._other], n_rows)
        degrees += np.bincount(self._other, copies[self._one], n_rows)
        ids, inverse = np.unique(self._ids, return_inverse=True)
        roots = ids[
            _find_component_roots(n_rows, inverse[self._one], inverse[self._other])[
                inverse
            ]
        ]
        return pa.table(
            {"row": self._ids, "root": roots, "links": degrees.astype(np.int64)}
        ).filter(degrees > 0)

    def _overlaps(self, left_rows: np.ndarray, right_rows: np.ndarray) -> np.ndarray:
        """Return the total weight of the columns that each left row shares with each right row."""
        column_lists = self._rows["columns"].chunk(0)
        _, first_idx, col_idx = np.unique(
            column_lists.flatten().to_numpy(), return_index=True, return_inverse=True
        )
        weights = (
            self._rows["weights"]
            .chunk(0)
            .flatten()
            .to_numpy()[first_idx]
            .astype(np.float64)
        )
        order = np.argsort(col_idx)
        col_idx, row_idx = (
            col_idx[order],
            lengths_to_segment_ids(get_list_lengths(column_lists))[order],
        )

        def build_block(rows: np.ndarray) -> _SparseBlock:
            in_block = np.isin(row_idx, rows)
            col_nnz = np.bincount(col_idx[in_block], minlength=len(weights))
            return _SparseBlock(
                len(rows),
                np.searchsorted(rows, row_idx[in_block]),
                lengths_to_offsets(col_nnz),
                col_nnz,
            )

        return _multiply_blocks(
            build_block(left_rows), build_block(right_rows), weights
        )


def _multiply_blocks(
    left: _SparseBlock, right: _SparseBlock, weights: np.ndarray
) -> np.ndarray:
    """Compute weighted overlaps, accumulating sparse columns entry by entry and multiplying dense ones as matrices."""
    overlaps = np.zeros((left.n_rows, right.n_rows))
    pair_counts = left.heights * right.heights
    is_dense = pair_counts * _CELLS_PER_PAIR > overlaps.size

    dense_cols = np.flatnonzero(is_dense)
    for start in range(0, len(dense_cols), _DENSE_COLUMNS_PER_BATCH):
        columns = dense_cols[start : start + _DENSE_COLUMNS_PER_BATCH]
        overlaps += (left.dense(columns) * weights[columns]) @ right.dense(columns).T

    sparse_cols = np.flatnonzero(~is_dense & (pair_counts > 0))
    for batch in slice_by_size(pair_counts[sparse_cols], _PAIRS_PER_BATCH):
        columns = np.repeat(sparse_cols[batch], left.heights[sparse_cols[batch]])
        right_nnz = right.heights[columns]
        cells = np.repeat(
            left.rows_of(sparse_cols[batch]), right_nnz
        ) * right.n_rows + right.rows_of(columns)
        overlaps += np.bincount(
            cells, np.repeat(weights[columns], right_nnz), overlaps.size
        ).reshape(overlaps.shape)
    return overlaps


def _find_component_roots(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest node in each node's connected component, using hooking and pointer jumping."""
    root = np.arange(n_nodes)
    while len(src):
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(root, root[root]):
            root = root[root]
        is_unmerged = root[src] != root[dst]
        src = root[src[is_unmerged]]
        dst = root[dst[is_unmerged]]
    return root
