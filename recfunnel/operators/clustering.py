"""k-means clustering of the L2-normalized vectors in an ``embedding`` column.

Each iteration assigns vectors within their partition using matrix products, so a task emits only one sum per cell.
"""

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, lit, log1p, min_by, pmod

from recfunnel.functions.hashing import hash_fraction
from recfunnel.functions.literals import int_array_literal
from recfunnel.kernels.arrays import (
    sum_by_row,
    to_list_array,
    to_matrix,
    unit_rows,
    replace_columns,
)
from recfunnel.kernels.cells import nearest_centroid
from recfunnel.operators.partial_sums import Matrices, sum_over_partitions

# Every task receives all centroids, and this default caps them at 32 MB. It is about sqrt(n) for a billion vectors.
MAX_CELLS = 1 << 15

# Number of initialization passes. Each one favours vectors that are far from the centroids chosen so far.
SEEDING_PASSES = 4


class Clustering(NamedTuple):
    """A k-means model: ``anchors`` are the centroids used for assignment, and ``centres`` the resulting cell means."""

    anchors: np.ndarray
    centres: np.ndarray
    sizes: np.ndarray

    def assign(self, vectors: DataFrame) -> DataFrame:
        """Add ``cell``, ``cell_size`` and the ``squared_distance`` from each normalized vector to its cell's centre."""
        assigned = assign_cells(vectors, self.anchors, self.centres)
        return assigned.withColumn(
            "cell_size", int_array_literal(self.sizes)[col("cell")]
        )

    def centre_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per non-empty cell, with its size and centre."""
        cells = np.flatnonzero(self.sizes).astype(np.int32)
        columns = {
            "cell": cells,
            "cell_size": self.sizes[cells],
            "centre": to_list_array(self.centres[cells]),
        }
        return spark.createDataFrame(pa.table(columns))


def fit_kmeans(
    vectors: DataFrame,
    num_rows: int,
    settled: float = 0.95,
    max_passes: int = 100,
    max_cells: int = MAX_CELLS,
) -> Clustering:
    """Run k-means until at least the fraction ``settled`` of the vectors keep their cell between iterations.

    ``vectors`` must be materialized with ``pin`` and have ``num_rows`` rows. There are up to sqrt(num_rows) cells,
    which balances a search's cost of selecting cells against its cost of scanning them.
    """
    if num_rows == 0:
        return Clustering(np.zeros((0, 0)), np.zeros((0, 0)), np.zeros(0, np.int64))
    embeddings = vectors.select("embedding")
    model, _ = _run_kmeans_iteration(
        embeddings, _init_centroids(embeddings, num_rows, max_cells), None
    )
    for _ in range(max_passes - 1):
        next_model, num_unchanged = _run_kmeans_iteration(
            embeddings, model.centres, model.anchors
        )
        if num_unchanged >= settled * num_rows:
            return model
        model = next_model
    raise RuntimeError(
        f"Less than {settled:.0%} of the vectors have settled in a cell after {max_passes} passes"
    )


def fit_approximate_centroids(
    vectors: DataFrame, num_rows: int, num_passes: int, max_cells: int = MAX_CELLS
) -> np.ndarray:
    """Return the centroids after ``num_passes`` iterations. More than two barely change how much a search scans."""
    embeddings = vectors.select("embedding")
    centroids = _init_centroids(embeddings, num_rows, max_cells)
    for _ in range(num_passes):
        centroids = _run_kmeans_iteration(embeddings, centroids, None)[0].centres
    return centroids


def assign_cells(
    vectors: DataFrame, anchors: np.ndarray, centres: np.ndarray
) -> DataFrame:
    """Add the ``cell`` of each vector's nearest anchor, and its ``squared_distance`` to that cell's centre."""

    @arrow_udf("cell int, squared_distance double")
    def assign_batch(embeddings: pa.Array) -> pa.Array:
        unit_vectors = unit_rows(to_matrix(embeddings))
        cells = nearest_centroid(unit_vectors, anchors)
        diffs = unit_vectors - centres[cells]
        return pa.StructArray.from_arrays(
            [cells, np.einsum("ij,ij->i", diffs, diffs)], ["cell", "squared_distance"]
        )

    return vectors.withColumn("_place", assign_batch("embedding")).select(
        *vectors.columns, "_place.*"
    )


def _init_centroids(vectors: DataFrame, num_rows: int, max_cells: int) -> np.ndarray:
    """Choose distinct, well-separated unit vectors as initial centroids, similar to k-means|| (Bahmani et al., 2012).

    Each pass hashes the vectors into one bucket (``race``) per new seed and samples the vector with the smallest
    exponential key (``time``) from each, weighted by distance from the existing seeds. Buckets and keys are derived
    from the vector's hash, so duplicates count once and the result is deterministic.
    """
    num_seeds = min(math.ceil(math.sqrt(num_rows)), max_cells)
    seeds = []
    for remaining_passes in range(SEEDING_PASSES, 0, -1):
        if len(seeds) == num_seeds:
            break
        bucket = pmod(
            F.hash("embedding", lit(remaining_passes)),
            math.ceil((num_seeds - len(seeds)) / remaining_passes),
        )
        sampling_key = -log1p(-hash_fraction("embedding", lit(remaining_passes)))
        bucketed = vectors.select(
            bucket.alias("race"), sampling_key.alias("time"), "embedding"
        )
        candidates = bucketed.mapInArrow(
            partial(_select_seed_candidates, np.array(seeds)), bucketed.schema
        )
        sampled = (
            candidates.groupBy("race")
            .agg(min_by("embedding", "time").alias("embedding"))
            .toArrow()
        )
        seeds.extend(unit_rows(to_matrix(sampled.sort_by("race")["embedding"])))
    return np.array(seeds)


def _select_seed_candidates(
    seeds: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the partition's vector with the smallest distance-weighted sampling key in each bucket.

    A Spark aggregate over array columns would sort all the partition's vectors to find them.
    """
    candidates = []
    for batch in batches:
        if len(seeds):
            unit_vectors = unit_rows(to_matrix(batch["embedding"]))
            squared_distances = (
                (unit_vectors - seeds[nearest_centroid(unit_vectors, seeds)]) ** 2
            ).sum(axis=1)
            is_distinct = squared_distances > 1e-9
            weighted_keys = (
                batch["time"].to_numpy()[is_distinct]
                / squared_distances[is_distinct] ** 3
            )
            batch = replace_columns(batch.filter(is_distinct), time=weighted_keys)
        combined = pa.concat_batches([*candidates, batch])
        order = combined["time"].to_numpy().argsort()
        candidates = [
            combined.take(
                order[
                    np.unique(combined["race"].to_numpy()[order], return_index=True)[1]
                ]
            )
        ]
    yield from candidates


def _run_kmeans_iteration(
    vectors: DataFrame, anchors: np.ndarray, prev_anchors: np.ndarray | None
) -> tuple[Clustering, int]:
    """Return the clustering for ``anchors``, and the number of vectors with the same cell under ``prev_anchors``."""
    shapes = {"sums": anchors.shape, "sizes": (len(anchors), 1), "unmoved": (1, 1)}

    def compute_partial_sums(batches: Iterator[pa.RecordBatch]) -> Matrices:
        totals = {name: np.zeros(shape) for name, shape in shapes.items()}
        for batch in batches:
            unit_vectors = unit_rows(to_matrix(batch["embedding"]))
            cells = nearest_centroid(unit_vectors, anchors)
            unique_cells, sums = sum_by_row(cells, unit_vectors)
            totals["sums"][unique_cells] += sums
            totals["sizes"][:, 0] += np.bincount(cells, minlength=len(anchors))
            if prev_anchors is not None:
                totals["unmoved"] += np.count_nonzero(
                    cells == nearest_centroid(unit_vectors, prev_anchors)
                )
        return totals

    totals = sum_over_partitions(vectors, compute_partial_sums, shapes)
    centres = np.where(
        totals["sizes"] > 0, totals["sums"] / np.maximum(totals["sizes"], 1), anchors
    )
    return Clustering(anchors, centres, totals["sizes"][:, 0].astype(np.int64)), int(
        totals["unmoved"][0, 0]
    )
