"""Distributed scan used by all vector searches: score slices of queries against the cells that they probe.

Similar queries are partitioned into bounded slices, and entries of nearby cells into bounded blocks. Each task holds
one slice in memory and streams the blocks that it probes, keeping a running top-k per query. Neither side is
replicated for the other, and each query emits one hit list regardless of how many blocks it probes.
"""

from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Accumulator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    first,
    flatten,
    floor,
    greatest,
    lit,
    pmod,
    rint,
    sort_array,
    struct,
    transform,
    xxhash64,
)
from pyspark.sql.types import ArrayType, FloatType, StructType

from recfunnel.functions.literals import int_array_literal, is_in_values
from recfunnel.kernels.arrays import (
    ceil_div,
    from_binary_array,
    rebatch,
    map_rows,
    iter_row_chunks,
    to_binary_array,
    to_list_array,
    to_matrix,
    replace_columns,
)
from recfunnel.kernels.cells import BOUND_TOLERANCE, BlockLayout, RingIndex, pack_cells
from recfunnel.kernels.nearest import (
    SCORE_DECIMALS,
    TopKAccumulator,
    HitLists,
    Metric,
    paired_dot_products,
)
from recfunnel.operators.paired_reads import map_partition_pairs
from recfunnel.workspace import get_core_count, pin, checkpoint_partitioned_by

# Maps a batch of queries to a boolean matrix that marks the cells each query probes.
CellRouter = Callable[[pa.RecordBatch], np.ndarray]

# A table of entries with their cells, and their embedding matrix in the stored precision.
EntryBlock = tuple[pa.Table, np.ndarray]

BLOCK_ROWS = 1 << 14

# Slices are capped by query count and hit count. Below the minimum, reading an entry would cost more than scoring it.
MAX_SLICE_QUERIES = 1 << 13
MAX_SLICE_HITS = 1 << 21
MIN_SLICE_QUERIES = 512

# Longer hit lists are not stored between the two scans of an exact search. The second scan recomputes them.
MAX_STORED_HITS = 128


class StoredBlocks(NamedTuple):
    """Entries partitioned by block, so that each of the ``blocks`` can be read independently.

    Blocks are read many times, so each row packs all of a cell's entries in a block, with their embeddings serialized
    as raw ``dtype`` bytes.
    """

    rows: DataFrame
    blocks: BlockLayout
    block_rows: int
    dtype: type

    @classmethod
    def write(
        cls,
        entries: DataFrame,
        cell_sizes: np.ndarray,
        block_rows: int,
        metadata: DataFrame | None = None,
    ) -> "StoredBlocks":
        """Checkpoint ``entries`` (``entry``, ``embedding``, ``cell``) by block, given ``cell_sizes`` rows per cell.

        ``metadata`` has one row per ``entry`` with its ``cell``, plus extra columns to carry along with the entry.
        """
        blocks = pack_cells(cell_sizes, block_rows)
        dtype = (
            np.float32
            if entries.schema["embedding"].dataType.elementType == FloatType()
            else np.float64
        )
        entries = entries.select("entry", "cell", "embedding")
        if has_metadata := metadata is not None:
            # Match metadata to vectors within each block, because a join would shuffle the vectors again.
            entries = entries.unionByName(metadata, allowMissingColumns=True)
        entry_schema = entries.drop("cell", "embedding").schema.toNullable()

        def pack_block(block: pa.Table) -> pa.Table:
            order = pc.sort_indices(
                block, [("cell", "ascending"), ("entry", "ascending")]
            ).to_numpy()
            is_vector = block["embedding"].is_valid().to_numpy()
            # Gather vectors one cell at a time in NumPy. Sorting them in Arrow would copy the block several times.
            matrix, vector_indices = (
                to_matrix(block["embedding"].drop_null(), dtype),
                is_vector.cumsum() - 1,
            )
            vector_indices = vector_indices[order[is_vector[order]]]
            block = block.drop_columns("embedding").take(
                order[~is_vector[order]] if has_metadata else order
            )
            cells, starts = np.unique(block["cell"].to_numpy(), return_index=True)
            structs = (
                block.select(entry_schema.names).to_struct_array().combine_chunks()
            )
            lists = pa.ListArray.from_arrays(np.int32([*starts, len(block)]), structs)
            values = [
                matrix[indices].tobytes()
                for indices in np.split(vector_indices, starts[1:])
            ]
            return pa.table(
                {
                    "block": block["block"].take(starts),
                    "cell": cells,
                    "values": values,
                    "entries": lists,
                }
            )

        block_offset = pmod(
            xxhash64("entry"), int_array_literal(blocks.counts)[col("cell")]
        )
        block_id = (int_array_literal(blocks.first)[col("cell")] + block_offset).cast(
            "int"
        )
        partitioned = entries.withColumn("block", block_id).repartitionById(
            blocks.total, "block"
        )
        schema = StructType.fromDDL("block int, cell int, values binary")
        packed = partitioned.groupBy("block").applyInArrow(
            pack_block, schema.add("entries", ArrayType(entry_schema))
        )
        return cls(
            checkpoint_partitioned_by(packed, "block"), blocks, block_rows, dtype
        )

    def lanes(self, cells: np.ndarray, max_lanes: int) -> list[DataFrame]:
        """Split the entries of ``cells`` on block boundaries into between one and ``max_lanes`` DataFrames."""
        blocks = self.blocks.holding(cells)
        block_groups = np.array_split(blocks, max(1, min(max_lanes, len(blocks))))
        return [
            self.rows.filter(is_in_values("block", group) & is_in_values("cell", cells))
            for group in block_groups
        ]


class Slices(NamedTuple):
    """Queries partitioned by ``slice``, each with a bitmap of probed ``cells``, and the cells probed by each slice."""

    rows: DataFrame
    visited: dict[int, np.ndarray]

    @classmethod
    def cut(cls, queries: DataFrame, router: CellRouter) -> "Slices":
        """Partition ``queries``, weighted by ``k``, into slices whose queries mostly probe the same cells."""
        routed = pin(
            queries.mapInArrow(
                partial(_route_queries, router), _with_routing_fields(queries.schema)
            )
        )
        min_load = ceil_div(MAX_SLICE_HITS, MAX_SLICE_QUERIES)
        load_by_home = (
            routed.groupBy("home").agg(F.sum(greatest("k", lit(min_load)))).toArrow()
        )
        loads = np.bincount(
            *(column.to_numpy() for column in load_by_home.columns), minlength=1
        ).astype(np.int64)
        total = max(int(loads.sum()), 1)
        cores = get_core_count(queries.sparkSession)
        num_slices = min(
            ceil_div(total, MAX_SLICE_HITS * cores) * cores,
            ceil_div(total, MIN_SLICE_QUERIES * min_load),
        )
        start, load = (
            int_array_literal(values)[col("home")]
            for values in (np.cumsum(loads) - loads, loads)
        )
        slice_id = floor(
            (start + pmod(xxhash64("query"), load)) / ceil_div(total, num_slices)
        ).cast("int")
        return cls.write(
            routed.withColumn("slice", slice_id).repartitionById(num_slices, "slice")
        )

    @classmethod
    def write(cls, routed: DataFrame) -> "Slices":
        """Checkpoint queries that already have ``slice`` and ``cells`` columns."""

        def merge_bitmaps(rows: pa.Table) -> pa.Table:
            return pa.table(
                {
                    "slice": rows["slice"][:1],
                    "cells": [np.bitwise_or.reduce(get_cell_bitmaps(rows)).tobytes()],
                }
            )

        stored = checkpoint_partitioned_by(routed.drop("home"), "slice")
        merged = (
            stored.select("slice", "cells")
            .groupBy("slice")
            .applyInArrow(merge_bitmaps, "slice int, cells binary")
        )
        bitmaps = {
            slice_id: np.frombuffer(cells, np.uint8)
            for slice_id, cells in merged.collect()
        }
        return cls(
            stored,
            {
                slice_id: np.flatnonzero(np.unpackbits(bitmaps[slice_id]))
                for slice_id in sorted(bitmaps)
            },
        )

    @property
    def cells(self) -> np.ndarray:
        """The cells probed by at least one query."""
        return np.unique(
            np.concatenate([np.zeros(0, np.int64), *self.visited.values()])
        )

    def lane_count(self, entries: StoredBlocks) -> int:
        """Return the number of parallel tasks (lanes) per slice, which exceeds one only if cores would be idle."""
        return int(
            np.clip(
                get_core_count(self.rows.sparkSession) // max(len(self.visited), 1),
                1,
                entries.blocks.total,
            )
        )


def scan_cells(
    slices: Slices,
    entries: StoredBlocks,
    metric: Metric,
    scored: Accumulator | None = None,
    onward: CellRouter | None = None,
) -> DataFrame:
    """Return the queries with their top ``k`` ``hits``, drawn from their existing hits and the cells that they probe.

    Queries have ``query``, ``embedding``, ``k``, ``hits`` and ``worst``, a signed score threshold that may only be set
    for cosine metrics. Each hit is an ``entry`` with its ``cell``, metadata and signed ``score``, sorted best first.

    If ``onward`` is given, it reroutes the output for ``Slices.write``. A query whose ``k`` exceeds ``MAX_STORED_HITS``
    then keeps only its ``worst`` score, so it must probe its original cells again.
    """
    schema = StructType(
        [*slices.rows.drop("cells").schema, *StructType.fromDDL("position bigint")]
    )
    score_fn = partial(_score_slice, metric, scored)
    is_single_lane = slices.lane_count(entries) == 1
    if is_single_lane and onward:
        # Reroute in the same step. A separate one would need a second Python worker per core, and each worker would
        # eventually grow to the memory footprint of a scan.
        routed = map_cell_slices(
            slices,
            entries,
            lambda *args: _reroute_queries(onward, score_fn(*args)),
            _with_routing_fields(schema),
        )
        return routed.drop("position")
    results = map_cell_slices(slices, entries, score_fn, schema)
    if is_single_lane:
        return results.drop("position")
    keyed_hits = transform(
        flatten(collect_list("hits")),
        lambda hit: struct(
            rint(hit["score"] * 10**SCORE_DECIMALS).alias("steps"), hit.alias("hit")
        ),
    )
    aggs = {
        name: first(name) for name in schema.names if name not in ("slice", "position")
    }
    aggs["hits"] = F.slice(sort_array(keyed_hits), 1, first("k"))["hit"]
    results = (
        results.groupBy("slice", "position")
        .agg(*[aggs[name].alias(name) for name in aggs])
        .drop("position")
    )
    return (
        results.mapInArrow(
            partial(_reroute_queries, onward), _with_routing_fields(results.schema)
        )
        if onward
        else results
    )


def map_cell_slices(
    slices: Slices,
    entries: StoredBlocks,
    func: Callable[[pa.Table, Iterator[EntryBlock]], Iterator[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    """Call ``func`` for each slice and ``lane`` with its queries and an iterator over the entry blocks they probe."""
    num_lanes = slices.lane_count(entries)
    block_rows = entries.block_rows
    dtype = entries.dtype

    def unpack_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for cell, entry_list, values in zip(
                batch["cell"], batch["entries"], batch["values"]
            ):
                rows = pa.RecordBatch.from_struct_array(entry_list.values)
                embeddings = to_list_array(
                    np.frombuffer(values.as_buffer(), dtype).reshape(len(rows), -1)
                )
                yield rows.append_column(
                    "cell", pa.repeat(cell, len(rows))
                ).append_column("embedding", embeddings)

    def iter_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[EntryBlock]:
        for block in rebatch(unpack_cells(batches), block_rows):
            # Sort by entry id so that an entry's position can serve as the tiebreaker.
            order = pc.sort_indices(block["entry"].combine_chunks()).to_numpy()
            yield block.drop_columns("embedding").take(order), to_matrix(
                block["embedding"], dtype
            )[order]

    pairs = [
        (
            slices.rows.filter(f"slice = {slice_id}").withColumn("lane", lit(lane)),
            lane_entries,
        )
        for slice_id, cells in (slices.visited or {0: slices.cells}).items()
        for lane, lane_entries in enumerate(entries.lanes(cells, num_lanes))
    ]
    return map_partition_pairs(
        pairs, lambda queries, batches: func(queries, iter_blocks(batches)), schema
    )


def get_cell_bitmaps(queries: pa.Table) -> np.ndarray:
    """Return the queries' ``cells`` bitmaps as a byte matrix."""
    return from_binary_array(queries["cells"], np.uint8)


def iter_cell_matches(
    bitmaps: np.ndarray, block: pa.Table
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the query indices and entry indices for each probed cell in ``block``."""
    return _iter_queries_by_cell(bitmaps, _group_entries_by_cell(block))


def _group_entries_by_cell(block: pa.Table) -> dict[int, np.ndarray]:
    entry_cells = block["cell"].to_numpy()
    return {
        cell: np.flatnonzero(entry_cells == cell)
        for cell in np.unique(entry_cells).tolist()
    }


def _iter_queries_by_cell(
    bitmaps: np.ndarray, entries_by_cell: dict
) -> Iterator[tuple]:
    for cell, cell_entries in entries_by_cell.items():
        if len(
            query_indices := np.flatnonzero(bitmaps[:, cell // 8] & (128 >> cell % 8))
        ):
            yield query_indices, cell_entries


def _with_routing_fields(schema: StructType) -> StructType:
    return StructType([*schema, *StructType.fromDDL("cells binary, home int")])


def _route_queries(
    router: CellRouter, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Add a ``cells`` bitmap of the cells that each query probes, and the median probed cell as ``home``."""
    for batch in filter(len, batches):
        for rows in iter_row_chunks(len(batch), 4 * router(batch[:1]).size):
            probe_mask = router(batch[rows])
            running_counts = probe_mask.cumsum(axis=1, dtype=np.int32)
            home_cells = (
                (2 * running_counts >= running_counts[:, -1:])
                .argmax(axis=1)
                .astype(np.int32)
            )
            bitmaps = to_binary_array(np.packbits(probe_mask, axis=1))
            yield batch[rows].append_column("cells", bitmaps).append_column(
                "home", pa.array(home_cells)
            )


def _reroute_queries(
    router: CellRouter, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Set each query's ``worst`` to its last hit's score and reroute it. Drop its hits if ``k > MAX_STORED_HITS``."""

    def tighten_thresholds(batch: pa.RecordBatch) -> pa.RecordBatch:
        lengths = batch["hits"].value_lengths().to_numpy()
        hits = batch["hits"].flatten()
        query_idx = np.repeat(np.arange(len(batch)), lengths)
        keep_hits = batch["k"].to_numpy() <= MAX_STORED_HITS
        worst = np.where(lengths > 0, -np.inf, batch["worst"].to_numpy())
        np.maximum.at(worst, query_idx, hits.field("score").to_numpy())
        offsets = np.append(0, (lengths * keep_hits).cumsum()).astype(np.int32)
        return replace_columns(
            batch,
            worst=worst,
            hits=pa.ListArray.from_arrays(offsets, hits.filter(keep_hits[query_idx])),
        )

    return _route_queries(router, map(tighten_thresholds, batches))


def _score_slice(
    metric: Metric,
    scored: Accumulator | None,
    queries: pa.Table,
    blocks: Iterator[EntryBlock],
) -> Iterator[pa.RecordBatch]:
    searches = [
        _QueryChunkSearch(chunk, metric, scored)
        for chunk in _iter_query_chunks(queries)
    ]
    # The searches now own the queries' existing hits, so the input table can be released.
    del queries
    for block, embeddings in blocks:
        # Arrow's memory pool would otherwise retain memory freed before this block, which NumPy cannot reuse.
        pa.default_memory_pool().release_unused()
        entries = _PreparedBlock(block, embeddings, metric)
        del embeddings
        for search in searches:
            search.scan(block, entries)
        del entries
    while searches:
        yield from searches.pop(0).results()


def _iter_query_chunks(queries: pa.Table) -> Iterator[pa.Table]:
    """Add each query's ``position`` and yield the queries in chunks, to bound matrix sizes even for a full slice."""
    queries = queries.append_column("position", pa.array(np.arange(len(queries))))
    # Bucket queries by hit list length, so that a few long lists don't force padding on all the others.
    lengths = 2 ** np.ceil(np.log2(np.maximum(queries["k"].to_numpy(), 128))).astype(
        int
    )
    for length in np.unique(lengths).tolist():
        bucket = (
            queries
            if (in_bucket := lengths == length).all()
            else queries.filter(in_bucket)
        )
        yield from (bucket[rows] for rows in iter_row_chunks(len(bucket), 16 * length))


class _PreparedBlock:
    """A block's ``vectors``, preprocessed once and shared by all searches.

    ``cells`` maps each cell to its ring index, and ``row`` maps each entry to its row in ``vectors``.
    """

    def __init__(self, block: pa.Table, embeddings: np.ndarray, metric: Metric):
        self.vectors = np.empty(
            (len(block), metric.prepare_entries(embeddings[:1]).shape[1])
        )
        self.cells = {}
        self.row = np.empty(len(block), np.int32)
        start = 0
        for cell, entry_indices in _group_entries_by_cell(block).items():
            cell_vectors = self.vectors[start : start + len(entry_indices)]
            cell_vectors[:] = map_rows(
                metric.prepare_entries, embeddings[entry_indices]
            )
            self.cells[cell] = RingIndex(cell_vectors, entry_indices)
            self.row[self.cells[cell].tags] = start + np.arange(len(entry_indices))
            start += len(entry_indices)


class _QueryChunkSearch:
    """Running top-k search for one chunk of a slice's queries. Only the first lane keeps their existing hits.

    Between blocks, it holds only the queries in their stored form and their hit lists.
    """

    def __init__(self, queries: pa.Table, metric: Metric, scored: Accumulator | None):
        self.asking = queries.drop_columns(["cells", "lane", "hits"])
        self.metric = metric
        self.scored = scored
        self.columns = queries.drop_columns(["cells", "lane"]).column_names
        self.bits = get_cell_bitmaps(queries)
        self.wanted = queries["k"].to_numpy()
        self.worst = queries["worst"].to_numpy()
        self.lists = HitLists(
            queries["hits"], self.wanted, keep=queries["lane"][0].as_py() == 0
        )

    def scan(self, block: pa.Table, entries: _PreparedBlock) -> None:
        """Score a block and merge its best entries into the hit lists."""
        if matches := list(_iter_queries_by_cell(self.bits, entries.cells)):
            self.lists.merge(block, *self._winners(matches, entries))

    def _winners(
        self, matches: list[tuple[np.ndarray, RingIndex]], entries: _PreparedBlock
    ) -> tuple[np.ndarray, ...]:
        """Return the query index, rank, entry index and score of the block's top-k pairs.

        The intermediate matrices are freed on return, before the merge.
        """
        queries = self.metric.sign * self.metric.prepare_queries(
            to_matrix(self.asking["embedding"])
        )
        thresholds = np.minimum(self.worst, self.lists.last_scores()) + BOUND_TOLERANCE
        top_k = TopKAccumulator(
            queries, min(self.wanted.max(), len(entries.vectors)), thresholds
        )
        for rows, rings in matches:
            has_threshold = np.isfinite(self.worst[rows]).any()
            for in_range, ring in (
                rings.reached(-queries[rows], -thresholds[rows])
                if has_threshold
                else [(..., ...)]
            ):
                top_k.offer(rows[in_range], rings.vectors[ring], rings.tags[ring])
                if self.scored is not None:
                    self.scored.add(len(rows[in_range]) * len(rings.tags[ring]))
        query_idx, rank, entry_idx = top_k.winners(self.wanted)
        return (
            query_idx,
            rank,
            entry_idx,
            paired_dot_products(
                queries, query_idx, entries.vectors, entries.row[entry_idx]
            ),
        )

    def results(self) -> list[pa.RecordBatch]:
        """Return the queries with their hits."""
        return (
            self.asking.append_column("hits", self.lists.hits())
            .select(self.columns)
            .to_batches()
        )
