"""Multiply two row blocks of the incidence matrix and reduce the product to similarity links within the task."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

LINKS_SCHEMA = "key long, root long, partners long"

# Dense multiplication is cheaper for a column that contributes to more than 1 / _DENSE_THRESHOLD of the output cells.
_DENSE_THRESHOLD = 200
_COLUMNS_PER_PRODUCT = 2048
_ENTRIES_PER_SCATTER = 4096


@dataclass(frozen=True)
class _Entries:
    """A sparse block of `height` rows in coordinate (COO) format, sorted by column."""

    height: int
    row: np.ndarray
    column: np.ndarray

    def where(self, column_mask: np.ndarray) -> "_Entries":
        """Select the columns in `column_mask` and reindex them from zero."""
        entry_mask = column_mask[self.column]
        return _Entries(
            self.height,
            self.row[entry_mask],
            (column_mask.cumsum() - 1)[self.column[entry_mask]],
        )

    def dense(self, start: int, width: int) -> np.ndarray:
        """Return a range of columns as a dense binary matrix."""
        entry_slice = slice(*self.column.searchsorted([start, start + width]))
        matrix = np.zeros((self.height, width))
        matrix[self.row[entry_slice], self.column[entry_slice] - start] = 1
        return matrix


def find_tile_links(rows: pa.Table, threshold_pct: int) -> pa.Table:
    """Find similar rows by multiplying a tile's two blocks, or a diagonal tile's single block with itself.

    For each linked row, return its `key`, the smallest key in its connected component within the tile, and the number
    of documents it links to. This is enough to compute components and counts without emitting one row per pair.
    """
    rows = rows.sort_by("key")
    keys, sizes, copies, blocks = (
        rows[name].to_numpy() for name in ("key", "size", "copies", "block")
    )
    low_block = rows["low"][0].as_py()
    high_block = rows["high"][0].as_py()
    left = np.flatnonzero(blocks == low_block)
    right = np.flatnonzero(blocks == high_block)

    overlap = _compute_overlaps(rows, blocks == low_block, blocks == high_block)
    # Express the Jaccard threshold as the minimum overlap required for two sets of these sizes.
    is_linked = (100 + threshold_pct) * overlap >= threshold_pct * np.add.outer(
        sizes[left], sizes[right]
    )
    i, j = np.nonzero(np.triu(is_linked, 1) if low_block == high_block else is_linked)
    src = np.concatenate([left[i], right[j]])
    dst = np.concatenate([right[j], left[i]])

    neighbor_counts = np.bincount(src, copies[dst], len(keys)).astype(np.int64)
    roots = _find_component_roots(len(keys), src, dst)
    return pa.table(
        {"key": keys, "root": keys[roots], "partners": neighbor_counts}
    ).filter(neighbor_counts > 0)


def _compute_overlaps(
    rows: pa.Table, left_mask: np.ndarray, right_mask: np.ndarray
) -> np.ndarray:
    col_lists = rows["columns"].combine_chunks()
    order = col_lists.flatten().to_numpy().argsort()
    _, starts, col_indices = np.unique(
        col_lists.flatten().to_numpy()[order], return_index=True, return_inverse=True
    )
    weights = pc.list_flatten(rows["weights"]).to_numpy()[order[starts]]
    row_indices = pc.list_parent_indices(col_lists).to_numpy()[order]

    def build_block(row_mask: np.ndarray) -> _Entries:
        entry_mask = row_mask[row_indices]
        return _Entries(
            int(row_mask.sum()),
            (row_mask.cumsum() - 1)[row_indices[entry_mask]],
            col_indices[entry_mask],
        )

    left = build_block(left_mask)
    right = build_block(right_mask)
    cell_counts = np.bincount(left.column, minlength=len(starts)) * np.bincount(
        right.column, minlength=len(starts)
    )
    is_dense = cell_counts * _DENSE_THRESHOLD > left.height * right.height
    dense_overlap = _dense_product(
        left.where(is_dense), right.where(is_dense), weights[is_dense]
    )
    return dense_overlap + _sparse_product(
        left.where(~is_dense), right.where(~is_dense), weights[~is_dense]
    )


def _dense_product(left: _Entries, right: _Entries, weights: np.ndarray) -> np.ndarray:
    product = np.zeros((left.height, right.height))
    for start in range(0, len(weights), _COLUMNS_PER_PRODUCT):
        chunk_weights = weights[start : start + _COLUMNS_PER_PRODUCT]
        product += (
            left.dense(start, len(chunk_weights)) * chunk_weights
        ) @ right.dense(start, len(chunk_weights)).T
    return product


def _sparse_product(left: _Entries, right: _Entries, weights: np.ndarray) -> np.ndarray:
    """Multiply sparse blocks by scatter-adding each column's weight for every left/right entry pair in that column."""
    product = np.zeros(left.height * right.height)
    for start in range(0, len(left.row), _ENTRIES_PER_SCATTER):
        rows, cols = (
            values[start : start + _ENTRIES_PER_SCATTER]
            for values in (left.row, left.column)
        )
        ends = right.column.searchsorted(cols, side="right")
        counts = ends - right.column.searchsorted(cols)
        matches = right.row[
            np.arange(counts.sum()) + (ends - counts.cumsum()).repeat(counts)
        ]
        product += np.bincount(
            rows.repeat(counts) * right.height + matches,
            weights[cols].repeat(counts),
            len(product),
        )
    return product.reshape(left.height, right.height)


def _find_component_roots(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return each node's component root by repeatedly hooking roots to their smallest neighbor and compressing paths."""
    roots = np.arange(num_nodes)
    while (is_cross_edge := roots[src] != roots[dst]).any():
        src, dst = src[is_cross_edge], dst[is_cross_edge]
        np.minimum.at(roots, roots[src], roots[dst])
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
