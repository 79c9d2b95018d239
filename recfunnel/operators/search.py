"""Batch nearest-neighbor search over an inverted-file (IVF) index (Jégou et al., 2011)."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Accumulator
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_position,
    col,
    collect_list,
    greatest,
    inline,
    lit,
    posexplode,
    raise_error,
    size,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StructField, StructType

from recfunnel.functions.literals import is_in_values
from recfunnel.kernels.arrays import (
    iter_row_chunks,
    to_list_array,
    to_matrix,
    unit_rows,
)
from recfunnel.kernels.cells import (
    count_closer_entries,
    sort_by_locality,
    may_reach_threshold,
)
from recfunnel.kernels.nearest import COSINE, Metric
from recfunnel.operators.cell_scan import (
    BLOCK_ROWS,
    MAX_STORED_HITS,
    Slices,
    StoredBlocks,
    CellRouter,
    scan_cells,
)
from recfunnel.operators.clustering import (
    MAX_CELLS,
    assign_cells,
    fit_approximate_centroids,
)
from recfunnel.operators.joins import lookup_join
from recfunnel.operators.ordering import top_k
from recfunnel.operators.partial_sums import Matrices, sum_over_partitions
from recfunnel.workspace import passing_pins, pin, run_concurrently, get_task_count

# Default mean recall that an index is tuned to reach.
TARGET_RECALL = 0.99

# The effort needed for a given recall grows with the index, so an untuned index probes every cell.
FULL_EFFORT = float("inf")

# Effort values at which the recall curve is evaluated: eight steps per doubling.
MEASURED_EFFORTS = np.array([0, *2 ** np.arange(-4, 16, 1 / 8), np.inf])


class RecallCurve(NamedTuple):
    """Mean recall at increasing levels of search effort."""

    efforts: np.ndarray
    recalls: np.ndarray

    def effort_for(self, recall: float) -> float:
        """Return the minimum effort that reaches ``recall``."""
        if not 0 < recall <= 1:
            raise ValueError(f"Recall must be above 0 and at most 1, not {recall}")
        return float(self.efforts[np.searchsorted(self.recalls, recall)])


@dataclass(frozen=True)
class CellIndex:
    """IVF index of valid vectors clustered into cells, supporting searches for up to ``max_k`` neighbors.

    Each cell has a direction (its unit centroid), a size and a radius, which is an upper bound on the angle between
    the centroid and any of its entries. Searches return the query id, a 1-based ``rank``, the entry id and the metric
    column. Scores of the returned pairs are computed in double precision; ties at 9 decimals are broken by ascending
    id. Ids may be of any orderable type. Each query's results are independent of the other queries.
    """

    entries: DataFrame
    id_column: str
    max_k: int
    directions: np.ndarray
    sizes: np.ndarray
    radii: np.ndarray
    effort: float = FULL_EFFORT
    block_rows: int = BLOCK_ROWS

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        id_column: str,
        max_k: int,
        carried: Sequence[str] = (),
        iterations: int = 2,
        max_cells: int = MAX_CELLS,
    ) -> "CellIndex":
        """Index the ``embedding`` column using ``iterations`` rounds of k-means, retaining the ``carried`` columns."""
        vectors = pin(vectors.select(id_column, *carried, "embedding"))
        if not (row_count := vectors.count()):
            geometry = np.zeros((1, 0)), np.zeros(1, np.int64), np.array([np.pi])
            return cls(vectors.withColumn("cell", lit(0)), id_column, max_k, *geometry)
        directions = sort_by_locality(
            unit_rows(
                fit_approximate_centroids(vectors, row_count, iterations, max_cells)
            )
        )
        entries, sizes, radii = place_in_cells(vectors, directions)
        return cls(entries, id_column, max_k, directions, sizes, radii)

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, entries: DataFrame | None = None
    ) -> "CellIndex":
        """Load an index written by ``save``, or combine the metadata written by ``save_cells`` with ``entries``."""
        cells = spark.read.parquet(f"{path}/cells").toArrow().sort_by("cell")
        id_column, max_k, effort = (
            cells[name][0].as_py() for name in ("id_column", "max_k", "effort")
        )
        geometry = (
            to_matrix(cells["direction"]),
            cells["cell_size"].to_numpy(),
            cells["radius"].to_numpy(),
        )
        entries = spark.read.parquet(f"{path}/entries") if entries is None else entries
        return cls(entries, id_column, max_k, *geometry, effort)

    def save(self, path: str) -> None:
        """Write the index to a new directory, partitioning entries by cell so searches read only the probed cells."""
        writer = self.entries.repartitionById(
            get_task_count(self.entries.sparkSession), "cell"
        ).write
        (writer if self.is_empty else writer.partitionBy("cell")).parquet(
            f"{path}/entries"
        )
        self.save_cells(path)

    def save_cells(self, path: str) -> None:
        """Write only the cell metadata and the index settings."""
        settings = {
            name: lit(getattr(self, name)) for name in ("id_column", "max_k", "effort")
        }
        self.cell_table().withColumns(settings).coalesce(1).write.parquet(
            f"{path}/cells"
        )

    def cell_table(self) -> DataFrame:
        """Return one row per cell with its size, radius and direction."""
        cells = np.arange(len(self.sizes), dtype=np.int32)
        columns = {
            "cell": cells,
            "cell_size": self.sizes,
            "radius": self.radii,
            "direction": to_list_array(self.directions),
        }
        return self.entries.sparkSession.createDataFrame(pa.table(columns))

    @property
    def is_empty(self) -> bool:
        """Whether the index has no entries."""
        return not self.sizes.any()

    @cached_property
    def searched(self) -> tuple[DataFrame, np.ndarray]:
        """The entries to scan and their count per cell, after pruning excess duplicates from oversized cells.

        Duplicate vectors tie in every search, so only the ``max_k`` lowest ids among them can be returned. Pruning
        the rest leaves results unchanged and saves every nearby query from scanning a large number of duplicates.
        """
        oversized_cells = np.flatnonzero(
            self.sizes > self.max_k + 8 * self.sizes.mean()
        )
        if not len(oversized_cells):
            return self.entries, self.sizes
        dedup_keys = [xxhash64("embedding"), F.hash("embedding")]
        pruned = top_k(
            self.entries.filter(is_in_values("cell", oversized_cells)),
            dedup_keys,
            [self.id_column],
            self.max_k,
        )
        pruned = pin(pruned.drop("place"), lasting=True)
        sizes = self.sizes.copy()
        for cell, count in pruned.groupBy("cell").count().collect():
            sizes[cell] = count
        return (
            self.entries.filter(~is_in_values("cell", oversized_cells)).unionByName(
                pruned
            ),
            sizes,
        )

    def nearest(
        self,
        queries: DataFrame,
        query_id: str,
        k: Column | int | None = None,
        *,
        effort: Column | float | None = None,
        metric: Metric = COSINE,
        others_only: bool = False,
    ) -> DataFrame:
        """Return the approximate ``k`` nearest neighbors of each query.

        ``k`` and ``effort`` may be columns, and default to the index's ``max_k`` and ``effort``. Each query probes
        its nearest cells until they cover ``effort * (k + mean cell size)`` entries, and always at least ``k``, so low
        effort never shortens the results. With ``others_only``, self-matches are excluded and the first ``k - 1``
        remaining hits are returned.
        """
        results = self._nearest_lists(queries, query_id, k, effort, metric)
        if others_only:
            non_self_hits = F.filter("hits", lambda hit: hit["entry"] != col("query"))
            results = results.withColumn(
                "hits", F.slice(non_self_hits, 1, col("k") - 1)
            )
        return self._listed(results, query_id, metric)

    def nearest_lists(
        self,
        queries: DataFrame,
        query_id: str,
        k: Column | int | None = None,
        *,
        effort: Column | float | None = None,
        enrich: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Run a cosine ``nearest`` search, returning a ``hits`` array of entry ids and ``similarity`` per query.

        ``enrich`` adds columns to a DataFrame of entry ids and must preserve its rows. The added columns are included
        in each hit, so they are joined once per entry instead of once per hit.
        """
        results = self._nearest_lists(queries, query_id, k, effort, COSINE, enrich)

        def format_hit(hit: Column) -> Column:
            renamed = hit.withField(self.id_column, hit["entry"]).withField(
                COSINE.column, 0 - hit["score"]
            )
            return renamed.dropFields(*{"entry", "cell", "score"} - {self.id_column})

        return results.select(
            col("query").alias(query_id), transform("hits", format_hit).alias("hits")
        )

    def exact(
        self,
        queries: DataFrame,
        query_id: str,
        k: Column | int | None = None,
        scored: Accumulator | None = None,
    ) -> DataFrame:
        """Return the exact top ``k`` entries by cosine similarity per query. ``scored`` counts the pairs scored.

        A cheap first pass finds ``k`` candidates. The second pass probes the other cells that could contain a better
        match, scanning only the rings of entries far enough from the centroid to qualify.
        """
        return self._listed(
            self._exact_lists(queries, query_id, k, scored), query_id, COSINE
        )

    def exact_ranks(
        self, queries: DataFrame, query_id: str, targets_column: str
    ) -> DataFrame:
        """Return the query id, entry id and ``rank`` of each ``exact`` hit in the query's ``targets_column`` array."""
        results = self._exact_lists(
            queries.withColumn("query", struct(query_id, targets_column)), "query", None
        )
        results = results.select("query.*", col("hits.entry").alias("listed"))

        def with_rank(entry: Column) -> Column:
            return struct(
                entry.alias(self.id_column),
                array_position("listed", entry).cast("int").alias("rank"),
            )

        return results.select(
            query_id,
            inline(transform(array_intersect("listed", targets_column), with_rank)),
        )

    def recall_curve(
        self, queries: DataFrame, query_id: str, ground_truth: DataFrame
    ) -> RecallCurve:
        """Compute mean recall by effort over all ``queries`` from their ``exact`` results, without running a search."""
        true_cells = lookup_join(
            ground_truth, self.entries.select(self.id_column, "cell"), self.id_column
        )
        true_cells = true_cells.groupBy(query_id).agg(
            collect_list("cell").alias("cells"), F.count("*").alias("k")
        )
        return self._curve(
            queries.select(query_id, "embedding").join(true_cells, query_id)
        )

    @passing_pins()
    def tuned(
        self,
        queries: DataFrame,
        query_id: str,
        recall: float = TARGET_RECALL,
        k: int | None = None,
    ) -> "CellIndex":
        """Return a copy of the index with the minimum effort that reaches the mean ``recall`` at ``k`` on ``queries``.

        This runs an exact search. If there are no queries or no entries, recall cannot be measured and
        ``FULL_EFFORT`` is used.
        """
        queries = pin(queries.select(query_id, "embedding"))
        if self.is_empty or queries.isEmpty():
            return replace(self, effort=FULL_EFFORT)
        results = self._exact_lists(queries, query_id, k)
        curve = self._curve(
            results.select(
                "embedding", col("hits.cell").alias("cells"), size("hits").alias("k")
            )
        )
        return replace(self, effort=curve.effort_for(recall))

    def _nearest_lists(
        self,
        queries: DataFrame,
        query_id: str,
        k: Column | int | None,
        effort: Column | float | None,
        metric: Metric,
        enrich: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        metadata, metadata_fields = None, []
        if enrich is not None:
            metadata = enrich(
                self.searched[0].select(self.id_column, "cell")
            ).withColumnRenamed(self.id_column, "entry")
            metadata_fields = metadata.drop("entry", "cell").schema.toNullable().fields
        prepared = self._asked(
            queries,
            query_id,
            k,
            self.effort if effort is None else effort,
            metadata_fields,
        )
        slices = Slices.cut(prepared, self._nearest_cells())
        return scan_cells(slices, self._blocks(slices.cells, metadata), metric)

    def _exact_lists(
        self,
        queries: DataFrame,
        query_id: str,
        k: Column | int | None,
        scored: Accumulator | None = None,
    ) -> DataFrame:
        prepared = self._asked(queries, query_id, k, effort=2.0)
        router = self._nearest_cells()
        slices, blocks = run_concurrently(
            prepared.sparkSession, lambda: Slices.cut(prepared, router), self._blocks
        )
        directions, radii = self.directions, self.radii

        def select_remaining_cells(batch: pa.RecordBatch) -> np.ndarray:
            probed = router(batch) & (batch["k"].to_numpy() <= MAX_STORED_HITS)[:, None]
            return (
                may_reach_threshold(
                    compute_cell_similarities(batch, directions),
                    radii,
                    -batch["worst"].to_numpy(),
                )
                & ~probed
            )

        rerouted = Slices.write(
            scan_cells(slices, blocks, COSINE, scored, onward=select_remaining_cells)
        )
        return scan_cells(rerouted, blocks, COSINE, scored)

    def _curve(self, queries: DataFrame) -> RecallCurve:
        """Compute the recall curve from each query's ``embedding`` and the ``cells`` of its ``k`` true neighbors."""
        directions = self.directions
        sizes = self.searched[1]

        def compute_recall_histogram(batches: Iterator[pa.RecordBatch]) -> Matrices:
            histogram = np.zeros((1, len(MEASURED_EFFORTS)))
            for chunk in (
                batch[rows]
                for batch in batches
                for rows in iter_row_chunks(len(batch), 8 * len(sizes))
            ):
                query_idx = pc.list_parent_indices(chunk["cells"]).to_numpy()
                cell_idx = chunk["cells"].flatten().to_numpy()
                bins = np.searchsorted(
                    MEASURED_EFFORTS,
                    _compute_probe_thresholds(chunk, directions, sizes)[
                        query_idx, cell_idx
                    ],
                )
                histogram += np.bincount(
                    bins, 1 / chunk["k"].to_numpy()[query_idx], len(MEASURED_EFFORTS)
                )
            return {"found": histogram}

        recall_sums = sum_over_partitions(
            pin(queries),
            compute_recall_histogram,
            {"found": (1, len(MEASURED_EFFORTS))},
        )["found"].cumsum()
        return RecallCurve(
            MEASURED_EFFORTS,
            recall_sums / recall_sums[-1] if recall_sums[-1] else recall_sums + 1,
        )

    def _asked(
        self,
        queries: DataFrame,
        query_id: str,
        k: Column | int | None,
        effort: Column | float,
        metadata_fields: Sequence[StructField] = (),
    ) -> DataFrame:
        k = lit(self.max_k if k is None else k)
        validated_k = when(k.between(1, self.max_k), k).otherwise(
            raise_error(f"k must be 1 to {self.max_k}")
        )
        hit_schema = (
            StructType()
            .add("entry", self.entries.schema[self.id_column].dataType)
            .add("cell", "integer")
        )
        return queries.select(
            col(query_id).alias("query"),
            "embedding",
            validated_k.cast("int").alias("k"),
            lit(effort).alias("effort"),
            lit(float("inf")).alias("worst"),
            array()
            .cast(
                ArrayType(
                    StructType([*hit_schema, *metadata_fields]).add("score", "double")
                )
            )
            .alias("hits"),
        )

    def _nearest_cells(self) -> CellRouter:
        directions = self.directions
        sizes = self.searched[1]
        return (
            lambda batch: _compute_probe_thresholds(batch, directions, sizes)
            <= batch["effort"].to_numpy()[:, None]
        )

    def _blocks(
        self, cells: np.ndarray | None = None, metadata: DataFrame | None = None
    ) -> StoredBlocks:
        entries, sizes = self.searched
        if cells is not None:
            entries = entries.filter(is_in_values("cell", cells))
            sizes = sizes * np.isin(np.arange(len(sizes)), cells)
            metadata = (
                None
                if metadata is None
                else metadata.filter(is_in_values("cell", cells))
            )
        entries = entries.select(
            col(self.id_column).alias("entry"), "embedding", "cell"
        )
        return StoredBlocks.write(entries, sizes, self.block_rows, metadata)

    def _listed(self, results: DataFrame, query_id: str, metric: Metric) -> DataFrame:
        """Explode to one row per hit with its output score. Distances are clamped at zero to absorb rounding errors."""
        hits = results.select("query", posexplode("hits").alias("place", "hit"))
        signed_score = col("hit.score")
        score = (
            greatest(signed_score, lit(0.0)) if metric.sign > 0 else 0 - signed_score
        )
        ranked = hits.select("query", col("place") + 1, "hit.entry", score)
        return ranked.toDF(query_id, "rank", self.id_column, metric.column)


def place_in_cells(
    vectors: DataFrame, directions: np.ndarray
) -> tuple[DataFrame, np.ndarray, np.ndarray]:
    """Assign each vector to its nearest ``cell``, returning the materialized entries and the cell sizes and radii."""
    entries = pin(assign_cells(vectors, directions, directions))
    cell_stats = (
        entries.groupBy("cell").agg(F.count("*"), F.max("squared_distance")).toArrow()
    )
    cells, counts, max_squared_distances = (
        column.to_numpy() for column in cell_stats.columns
    )
    sizes = np.zeros(len(directions), np.int64)
    radii = np.zeros(len(directions))
    sizes[cells], radii[cells] = counts, 2 * np.arcsin(
        np.minimum(np.sqrt(max_squared_distances) / 2, 1)
    )
    radii[~directions.any(axis=1)] = np.pi
    return entries.drop("squared_distance"), sizes, radii


def compute_cell_similarities(
    queries: pa.RecordBatch | pa.Table, directions: np.ndarray
) -> np.ndarray:
    """Return the query-by-cell cosine similarity matrix, or ones for an empty index, whose cell has no direction."""
    if not directions.size:
        return np.ones((len(queries), 1))
    return unit_rows(to_matrix(queries["embedding"])) @ directions.T


def find_exact_neighbors(
    queries: DataFrame, query_id: str, vectors: DataFrame, id_column: str, k: int
) -> DataFrame:
    """Build a temporary index over ``vectors`` and run ``CellIndex.exact``."""
    return CellIndex.build(vectors, id_column, k).exact(queries, query_id)


def find_approximate_neighbors(
    queries: DataFrame,
    query_id: str,
    vectors: DataFrame,
    id_column: str,
    k: int,
    effort: float | None = None,
    metric: Metric = COSINE,
    others_only: bool = False,
) -> DataFrame:
    """Build a temporary index over ``vectors`` and run ``CellIndex.nearest``.

    If ``effort`` is not given, it is tuned on all ``queries``. Recall is measured by cosine similarity, which gives
    the same ranking as the other metrics when ``vectors`` are L2-normalized.
    """
    index = CellIndex.build(vectors, id_column, k)
    if effort is None:
        effort = index.tuned(queries, query_id).effort
    return index.nearest(
        queries, query_id, effort=effort, metric=metric, others_only=others_only
    )


def build_neighbor_graph(
    vectors: DataFrame, id_column: str, degree: int = 32, effort: float | None = None
) -> DataFrame:
    """Build an approximate k-NN graph without self-loops. Duplicate vectors with different ids count as neighbors."""
    vectors = pin(vectors.select(id_column, "embedding"))
    entries = vectors.withColumnRenamed(id_column, "neighbor_id")
    edges = find_approximate_neighbors(
        vectors, id_column, entries, "neighbor_id", degree + 1, effort, others_only=True
    )
    return edges.withColumnRenamed("rank", "neighbor_rank")


def _compute_probe_thresholds(
    queries: pa.RecordBatch, directions: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Return the minimum effort at which each query probes each cell."""
    closer_counts = count_closer_entries(
        compute_cell_similarities(queries, directions), sizes
    )
    k = queries["k"].to_numpy()[:, None]
    return np.where(closer_counts < k, 0, closer_counts / (k + sizes.mean()))
