"""Tree aggregation of fixed-size matrices across DataFrame partitions, the reduce step of every model fit."""

import gc
import math
from collections.abc import Callable, Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.types import BinaryType, StringType, StructType

Matrices = dict[str, np.ndarray]
Shapes = Mapping[str, tuple[int, int]]

PACKED_MATRIX_SCHEMA = (
    StructType()
    .add("name", StringType())
    .add("rows", BinaryType())
    .add("values", BinaryType())
)

# Executors merge partial sums FAN_IN at a time until at most FAN_IN remain and they fit in MAX_COLLECT_BYTES.
FAN_IN = 16
MAX_COLLECT_BYTES = 64 << 20


def sum_over_partitions(
    materialized_df: DataFrame,
    partial_sum: Callable[[Iterator[pa.RecordBatch]], Matrices],
    shapes: Shapes,
    dtype: type = np.float64,
    collect_bytes: int = MAX_COLLECT_BYTES,
) -> Matrices:
    """Apply ``partial_sum`` to each partition of a materialized DataFrame and sum the resulting matrices.

    The matrices have the given ``shapes`` regardless of data volume, and only their non-zero rows are serialized.
    """

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        _freeze_worker_gc()
        yield _serialize_matrices(partial_sum(batches), dtype)

    def merge_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield _serialize_matrices(_sum_matrix_batches(batches, shapes, dtype), dtype)

    size_bytes = (
        sum(num_rows * num_cols for num_rows, num_cols in shapes.values())
        * np.dtype(dtype).itemsize
    )
    num_partitions = materialized_df.rdd.getNumPartitions()
    sums_df = materialized_df.mapInArrow(aggregate_partition, PACKED_MATRIX_SCHEMA)
    while num_partitions > FAN_IN or (
        num_partitions > 2 and num_partitions * size_bytes > collect_bytes
    ):
        num_partitions = max(math.ceil(num_partitions / FAN_IN), 2)
        sums_df = sums_df.withColumn("origin", spark_partition_id()).repartitionById(
            num_partitions, "origin"
        )
        sums_df = sums_df.mapInArrow(merge_partial_sums, PACKED_MATRIX_SCHEMA)
    return _sum_matrix_batches(sums_df.toArrow().to_batches(), shapes, dtype)


def _freeze_worker_gc() -> None:
    """Exclude imported modules from the GC that a reused worker runs after each task, saving 60 ms per pass."""
    if not gc.get_freeze_count():
        gc.freeze()


def _serialize_matrices(matrices: Matrices, dtype: type) -> pa.RecordBatch:
    records = []
    for name, matrix in matrices.items():
        row_indices = np.flatnonzero(matrix.any(axis=1)).astype(np.int32)
        records.append(
            {
                "name": name,
                "rows": row_indices.tobytes(),
                "values": matrix[row_indices].astype(dtype).tobytes(),
            }
        )
    schema = pa.schema(
        {"name": pa.string(), "rows": pa.binary(), "values": pa.binary()}
    )
    return pa.RecordBatch.from_pylist(records, schema)


def _sum_matrix_batches(
    batches: Iterable[pa.RecordBatch], shapes: Shapes, dtype: type
) -> Matrices:
    totals = {name: np.zeros(shape, dtype) for name, shape in shapes.items()}
    for batch in batches:
        for name, row_indices, values in zip(
            batch["name"].to_pylist(), batch["rows"], batch["values"]
        ):
            row_values = np.frombuffer(values.as_buffer(), dtype).reshape(
                -1, shapes[name][1]
            )
            totals[name][np.frombuffer(row_indices.as_buffer(), np.int32)] += row_values
    return totals
