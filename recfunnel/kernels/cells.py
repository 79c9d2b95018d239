"""Geometry of inverted file (IVF) index cells: assigning vectors to cells and choosing the cells a query must probe."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from recfunnel.kernels.arrays import ceil_div, iter_row_chunks, unit_rows

# Allows for floating-point error in angles and cosines, so that a bound never prunes a true neighbor.
BOUND_TOLERANCE = 1e-6


def nearest_centroid(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return the index of each vector's nearest centroid by Euclidean distance."""
    half_squared_norms = (centroids * centroids).sum(axis=1) / 2
    assignments = np.empty(len(vectors), np.int32)
    for chunk in iter_row_chunks(len(vectors), 4 * len(centroids)):
        assignments[chunk] = (vectors[chunk] @ centroids.T - half_squared_norms).argmax(
            axis=1
        )
    return assignments


def sort_by_locality(centroids: np.ndarray) -> np.ndarray:
    """Order centroids so that nearby ones tend to be adjacent, by recursively bisecting along the principal axis."""
    if len(centroids) <= 2:
        return centroids
    centered = centroids - centroids.mean(axis=0)
    projection = centered @ centered[0]
    for _ in range(8):
        projection = centered @ (projection @ centered)
        projection /= np.abs(projection).max() or 1
    halves = np.array_split(centroids[np.argsort(projection, kind="stable")], 2)
    return np.concatenate([sort_by_locality(half) for half in halves])


def count_closer_entries(cosines: np.ndarray, cell_sizes: np.ndarray) -> np.ndarray:
    """For each query and cell, count the entries in all cells that are closer to the query."""
    order = np.argsort(-cosines, axis=1)
    sorted_sizes = cell_sizes[order]
    closer_counts = np.empty_like(sorted_sizes)
    np.put_along_axis(
        closer_counts, order, np.cumsum(sorted_sizes, axis=1) - sorted_sizes, axis=1
    )
    return closer_counts


def may_reach_threshold(
    cosines: np.ndarray, radii: np.ndarray, thresholds: np.ndarray
) -> np.ndarray:
    """For each query and cell, check if the triangle inequality lets an entry reach the query's cosine threshold."""
    return (
        _angle(cosines) - radii
        <= _angle(thresholds - BOUND_TOLERANCE)[:, None] + BOUND_TOLERANCE
    )


def cosine_bounds(
    cosines: np.ndarray, radii: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """For each query and cell, return lower and upper bounds on the cosine similarity of the cell's entries."""
    angles = _angle(cosines)
    return (
        np.cos(np.minimum(angles + radii, np.pi)) - BOUND_TOLERANCE,
        np.cos(np.maximum(angles - radii, 0)) + BOUND_TOLERANCE,
    )


class RingIndex:
    """A cell's unit ``vectors`` and ``tags``, split into rings by angle to the centroid. Sorts ``vectors`` in place.

    A few outliers determine a cell's radius, so most distant queries only need to scan the small outer rings.
    """

    def __init__(self, vectors: np.ndarray, tags: np.ndarray):
        self.middle = unit_rows(vectors.mean(axis=0, keepdims=True)).T
        angles = _angle(vectors @ self.middle).ravel()
        order = np.argsort(-angles)
        self.edges = np.unique([0, len(vectors) // 8, len(vectors) // 2, len(vectors)])
        vectors[:] = vectors[order]
        self.vectors, self.tags, self.radii = (
            vectors,
            tags[order],
            angles[order[self.edges[:-1]]],
        )

    def reached(
        self, queries: np.ndarray, thresholds: np.ndarray
    ) -> Iterator[tuple[np.ndarray, slice]]:
        """For each ring, yield a mask of the queries that must scan it and its slice of ``vectors``."""
        return zip(
            may_reach_threshold(queries @ self.middle, self.radii, thresholds).T,
            map(slice, self.edges, self.edges[1:]),
        )


class BlockLayout(NamedTuple):
    """Cell-to-block mapping: each cell's ``first`` block and the number of blocks it spans (``counts``)."""

    first: np.ndarray
    counts: np.ndarray

    @property
    def total(self) -> int:
        """The total number of blocks."""
        return int(self.first[-1] + self.counts[-1])

    def holding(self, cells: np.ndarray) -> np.ndarray:
        """Return the ids of the blocks that contain entries of the given ``cells``."""
        block_counts = self.counts[cells]
        offsets = np.arange(block_counts.sum()) - np.repeat(
            np.cumsum(block_counts) - block_counts, block_counts
        )
        return np.unique(np.repeat(self.first[cells], block_counts) + offsets)


def pack_cells(cell_sizes: np.ndarray, rows_per_block: int) -> BlockLayout:
    """Bin-pack consecutive small cells into shared blocks and split large cells across multiple blocks."""
    block_counts = np.maximum(1, ceil_div(cell_sizes, rows_per_block))
    first_block = np.empty_like(cell_sizes)
    num_blocks = 0
    remaining = -1
    for cell, size in enumerate(cell_sizes):
        if size > remaining:
            num_blocks = num_blocks + block_counts[cell]
            remaining = rows_per_block
        first_block[cell], remaining = num_blocks - block_counts[cell], remaining - size
    return BlockLayout(first_block, block_counts)


def _angle(cosine: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(cosine, -1, 1))
