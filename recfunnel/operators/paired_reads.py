"""Buffer one bounded table and stream another in each task, avoiding a shuffle that would copy both per task."""

from collections.abc import Callable, Iterator, Sequence
from itertools import batched, groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from recfunnel.workspace import get_core_count, pin, use_small_arrow_batches

# Each pair adds a branch to the query plan, so limit a job to this many pairs per core.
PAIRS_PER_CORE = 16


def map_partition_pairs(
    pairs: Sequence[tuple[DataFrame, DataFrame]],
    func: Callable[[pa.Table, Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    """Run one task per pair of stored DataFrames, passing ``func`` the first as a table and the second as batches.

    A pair whose first DataFrame is empty produces no rows. ``func`` holds the only reference to the buffered table,
    so it can release memory as it goes.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        side_groups = groupby(
            (chunk for batch in batches for chunk in _split_batch_by_side(batch)),
            lambda chunk: chunk[0],
        )
        side, chunks = next(side_groups, (None, ()))
        if side == "held":
            buffered_table = pa.Table.from_batches([batch for _, batch in chunks])
            results = func(
                buffered_table, (batch for _, batch in next(side_groups, (None, ()))[1])
            )
            del buffered_table
            yield from results
        if any(side == "held" for side, _ in side_groups):
            raise RuntimeError(
                "A task got rows of its second table before all of its first"
            )

    spark = pairs[0][0].sparkSession
    use_small_arrow_batches(spark)
    # A union of only single-partition inputs collapses to one partition. This empty branch keeps one task per pair.
    empty_df = spark.range(0, 2, numPartitions=2).filter("id < 0")
    job_dfs = []
    for job_pairs in batched(pairs, PAIRS_PER_CORE * get_core_count(spark)):
        task_dfs = [_union_single_partition(*pair) for pair in job_pairs]
        placeholder_df = empty_df.select(
            *[
                lit(None).cast(field.dataType).alias(field.name)
                for field in task_dfs[0].schema
            ]
        )
        job_dfs.append(
            _balanced_union([*task_dfs, placeholder_df]).mapInArrow(
                process_partition, schema
            )
        )
    return _balanced_union([*map(pin, job_dfs[:-1]), job_dfs[-1]])


def _union_single_partition(
    buffered_df: DataFrame, streamed_df: DataFrame
) -> DataFrame:
    left_df = buffered_df.selectExpr("struct(*) AS held")
    right_df = streamed_df.selectExpr("struct(*) AS read")
    return (
        left_df.coalesce(1)
        .unionByName(right_df.coalesce(1), allowMissingColumns=True)
        .coalesce(1)
    )


def _split_batch_by_side(batch: pa.RecordBatch) -> Iterator[tuple[str, pa.RecordBatch]]:
    """Yield contiguous buffered and streamed chunks. Only buffered rows are copied, so they don't retain the batch."""
    is_buffered = batch["held"].is_valid().to_numpy(zero_copy_only=False)
    for start, end in pairwise(
        np.flatnonzero(np.diff(is_buffered, prepend=-1, append=-1))
    ):
        if is_buffered[start]:
            yield "held", pa.RecordBatch.from_struct_array(
                batch["held"].take(np.arange(start, end))
            )
        else:
            yield "read", pa.RecordBatch.from_struct_array(batch["read"][start:end])


def _balanced_union(dfs: Sequence[DataFrame]) -> DataFrame:
    mid = len(dfs) // 2
    return (
        _balanced_union(dfs[:mid]).union(_balanced_union(dfs[mid:])) if mid else dfs[0]
    )
