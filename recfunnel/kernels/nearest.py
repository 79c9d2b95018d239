"""Top-k nearest neighbor search for a batch of queries: selection within a block and merging across blocks."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from recfunnel.kernels.arrays import iter_row_chunks, unit_rows

# Scores are compared at this many decimal places, with ties broken by the lower tag.
SCORE_DECIMALS = 9
MAX_TAGS = 1 << 20


class Metric(NamedTuple):
    """A metric computed as the dot product of a preprocessed query and entry. A lower signed score means closer."""

    column: str
    sign: int
    prepare_queries: Callable[[np.ndarray], np.ndarray]
    prepare_entries: Callable[[np.ndarray], np.ndarray]


def _prepare_l2_queries(queries: np.ndarray) -> np.ndarray:
    return np.column_stack([-2 * unit_rows(queries), np.ones(len(queries))])


def _prepare_l2_entries(entries: np.ndarray) -> np.ndarray:
    return np.column_stack([entries, 1 + (entries * entries).sum(axis=1)])


COSINE = Metric("similarity", -1, unit_rows, unit_rows)

# These two metrics require the stored entries to be L2-normalized already. DOT requires the same of the queries.
DOT = Metric("similarity", -1, np.asarray, np.asarray)
SQUARED_L2 = Metric("squared_l2", 1, _prepare_l2_queries, _prepare_l2_entries)


def quantize_scores(signed_scores: np.ndarray) -> np.ndarray:
    """Scale and round signed scores to whole numbers for comparison."""
    return np.rint(signed_scores * 10**SCORE_DECIMALS)


class TopKAccumulator:
    """Tracks the ``width`` entries with the smallest dot product per query, using ``worst`` as the per-query cutoff.

    Each sort key is the quantized product plus the entry's tag encoded as a fraction, so a single comparison also
    breaks ties.
    """

    def __init__(self, queries: np.ndarray, width: int, worst: np.ndarray):
        self.queries = queries
        self.worst = quantize_scores(worst)[:, None]
        self.keys = np.repeat(self.worst, width, axis=1)

    def offer(
        self, query_idx: np.ndarray, entries: np.ndarray, tags: np.ndarray
    ) -> None:
        """Score ``entries`` against the queries at ``query_idx`` and update their top-k keys."""
        width = self.keys.shape[1]
        for chunk in iter_row_chunks(len(query_idx), 8 * (width + sum(entries.shape))):
            scaled_scores = (
                self.queries[query_idx[chunk]] * 10**SCORE_DECIMALS
            ) @ entries.T
            may_improve = (
                scaled_scores.min(axis=1) < self.keys[query_idx[chunk], -1] + 1
            )
            update_idx = query_idx[chunk][may_improve]
            keys = np.hstack(
                [
                    self.keys[update_idx],
                    np.rint(scaled_scores[may_improve]) + tags / MAX_TAGS,
                ]
            )
            keys.partition(width - 1, axis=1)
            self.keys[update_idx] = keys[:, :width]

    def winners(self, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Sort the keys in place and return the query index, rank and tag of each query's top ``wanted`` entries."""
        self.keys.sort(axis=1)
        query_idx, ranks = np.nonzero(
            (np.arange(self.keys.shape[1]) < wanted[:, None]) & (self.keys < self.worst)
        )
        tags = np.empty(len(query_idx), np.int32)
        for chunk in iter_row_chunks(len(query_idx), 16):
            tags[chunk] = self.keys[query_idx[chunk], ranks[chunk]] % 1 * MAX_TAGS
        return query_idx, ranks, tags


class HitLists:
    """The running top-k hits of each query, stored in rank order as signed ``scores`` and ``tags`` (-1 if empty).

    A tag is a row index into ``listed``, which holds the ``entry`` and ``cell`` of only those entries that appear in
    at least one list.
    """

    def __init__(self, hits: pa.ChunkedArray, wanted: np.ndarray, keep: bool):
        self.wanted = wanted
        shape = (len(wanted), wanted.max())
        self.scores = np.full(shape, np.inf)
        self.tags = np.full(shape, -1, np.int32)
        batches = [
            pa.RecordBatch.from_struct_array(chunk.flatten()[: None if keep else 0])
            for chunk in hits.chunks
        ]
        previous_hits = pa.Table.from_batches(batches)
        is_filled = (
            np.arange(shape[1]) < pc.list_value_length(hits).to_numpy()[:, None] * keep
        )
        self.scores[is_filled], self.tags[is_filled] = previous_hits[
            "score"
        ].to_numpy(), np.arange(len(previous_hits))
        self.listed = previous_hits.drop_columns("score")

    def last_scores(self) -> np.ndarray:
        """Return each query's k-th best score, the cutoff for new entries. It is infinite until the list is full."""
        return self.scores[np.arange(len(self.wanted)), self.wanted - 1]

    def merge(
        self,
        block: pa.Table,
        query_idx: np.ndarray,
        ranks: np.ndarray,
        entry_idx: np.ndarray,
        scores: np.ndarray,
    ) -> None:
        """Merge the top-k results of a ``block`` into the hit lists."""
        if not len(query_idx):
            return
        block_entries = block.select(self.listed.column_names).cast(self.listed.schema)
        all_entries = pa.concat_tables([self.listed, block_entries])
        width = self.scores.shape[1]
        tiebreakers = pc.rank(
            all_entries["entry"].combine_chunks(), tiebreaker="first"
        ).to_numpy()
        for chunk in iter_row_chunks(len(self.wanted), 16 * width):
            span = slice(*np.searchsorted(query_idx, [chunk.start, chunk.stop]))
            rows, inverse = np.unique(query_idx[span], return_inverse=True)
            merged_scores = np.pad(
                self.scores[rows], [(0, 0), (0, width)], constant_values=np.inf
            )
            tags = np.pad(self.tags[rows], [(0, 0), (0, width)], constant_values=-1)
            (
                merged_scores[inverse, width + ranks[span]],
                tags[inverse, width + ranks[span]],
            ) = (scores[span], len(self.listed) + entry_idx[span])
            # Complex numbers sort by real part, then imaginary part, so this orders by score and breaks ties by entry.
            order = np.argsort(
                quantize_scores(merged_scores) + 1j * tiebreakers[tags],
                axis=1,
                kind="stable",
            )[:, :width]
            self.scores[rows], self.tags[rows] = np.take_along_axis(
                merged_scores, order, 1
            ), np.take_along_axis(tags, order, 1)
        is_referenced = np.zeros(len(all_entries) + 1, bool)
        is_referenced[self.tags] = True
        self.listed = all_entries.filter(is_referenced[:-1]).combine_chunks()
        self.tags = np.append(
            np.cumsum(is_referenced[:-1], dtype=np.int32) - 1, np.int32(-1)
        )[self.tags]

    def hits(self) -> pa.ListArray:
        """Return the hits as an Arrow list array with one list per query."""
        is_filled = (self.tags >= 0) & (
            np.arange(self.tags.shape[1]) < self.wanted[:, None]
        )
        hits = self.listed.take(self.tags[is_filled]).append_column(
            "score", pa.array(self.scores[is_filled])
        )
        structs = pa.StructArray.from_arrays(
            [column.combine_chunks() for column in hits.columns], hits.column_names
        )
        return pa.ListArray.from_arrays(
            np.append(0, is_filled.sum(axis=1).cumsum()).astype(np.int32), structs
        )


def paired_dot_products(
    queries: np.ndarray,
    query_idx: np.ndarray,
    entries: np.ndarray,
    entry_idx: np.ndarray,
) -> np.ndarray:
    """Return the unquantized dot product for each (``query_idx``, ``entry_idx``) pair."""
    products = np.empty(len(query_idx))
    for chunk in iter_row_chunks(len(query_idx), 32 * queries.shape[1]):
        products[chunk] = np.einsum(
            "ij,ij->i", queries[query_idx[chunk]], entries[entry_idx[chunk]]
        )
    return products
