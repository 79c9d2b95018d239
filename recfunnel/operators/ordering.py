"""Ranking and running aggregates that stay parallel on skewed data."""

from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    greatest,
    isnotnull,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from recfunnel.functions.literals import int_array_literal
from recfunnel.workspace import pin, get_shuffle_partitions

SortOrder = Sequence[Column | str]

# Groups up to this size are never worth splitting.
SMALL_GROUP_ROWS = 5_000

# Number of low bits in which monotonically_increasing_id stores a row's position within its partition.
POSITION_BITS = 33


def top_k(
    df: DataFrame,
    keys: Sequence[Column | str],
    order_by: SortOrder,
    k: int,
    output_col: str = "place",
) -> DataFrame:
    """Return the first ``k`` rows of each group, numbered from 1 in ``output_col``.

    For ``k`` up to ``spark.sql.optimizer.windowGroupLimitThreshold`` (1000), each task limits its groups to ``k`` rows
    before the shuffle, so skewed groups shuffle little data.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(output_col, row_number).filter(col(output_col) <= k)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Keep the entire row with the highest ``version_cols`` for each key, partially deduplicating before the shuffle."""
    return top_k(df, keys, [desc(name) for name in version_cols], 1, "_place").drop(
        "_place"
    )


def add_row_numbers(
    df: DataFrame, order_by: SortOrder, output_col: str, start: int = 0
) -> DataFrame:
    """Add consecutive global row numbers beginning at ``start``. ``order_by`` must not have ties."""
    partitioned_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    position = monotonically_increasing_id() % (1 << POSITION_BITS)
    partitioned_df = pin(
        partitioned_df.withColumns(
            {"_range": spark_partition_id(), output_col: position}
        )
    )
    return partitioned_df.withColumn(
        output_col, col(output_col) + _range_prefix_sum(partitioned_df, lit(1)) + start
    ).drop("_range")


def add_running_sum(
    df: DataFrame, order_by: SortOrder, value: str, output_col: str
) -> DataFrame:
    """Add a global running sum of the integer column ``value``, including the current row."""
    partitioned_df = _assign_range_partitions(df, order_by)
    local_sum = F.sum(value).over(_cumulative_window(["_range"], order_by))
    return (
        _repartition_by_range_id(partitioned_df)
        .withColumn(
            output_col, local_sum + _range_prefix_sum(partitioned_df, col(value))
        )
        .drop("_range")
    )


def rank_in_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: SortOrder,
    output_col: str,
    small_group_rows: int = SMALL_GROUP_ROWS,
) -> DataFrame:
    """Add a 1-based bigint row number within each group. See ``add_running_aggregates`` for skew handling."""
    return add_running_aggregates(
        df, keys, order_by, sums={output_col: lit(1)}, small_group_rows=small_group_rows
    )


def add_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: SortOrder,
    sums: Mapping[str, Column],
    maxima: Mapping[str, Column] | None = None,
    small_group_rows: int = SMALL_GROUP_ROWS,
) -> DataFrame:
    """Add running sums and maxima within each group, including the current row. Summed values must not be null.

    A window function sorts an entire group in one task, so only non-skewed groups use one directly. Skewed groups
    are range-partitioned; each range is aggregated independently, then combined with the preceding ranges' totals.
    """
    aggregates = {name: (F.sum, _add_offset) for name in sums} | {
        name: (F.max, greatest) for name in maxima or {}
    }
    df = df.withColumns({**sums, **(maxima or {})})
    regular_df, skewed_df = split_skewed_groups(df, keys, small_group_rows)
    regular_df = _apply_running_aggregates(regular_df, keys, order_by, aggregates)
    if skewed_df is None:
        return regular_df

    partitioned_df = _assign_range_partitions(skewed_df, [*keys, *order_by]).withColumn(
        "_group", struct(*keys)
    )
    totals_df = partitioned_df.groupBy("_group", "_range").agg(
        *[agg_func(name).alias(name) for name, (agg_func, _) in aggregates.items()]
    )
    preceding_window = (
        Window.partitionBy("_group")
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets_df = totals_df.select(
        "_group",
        "_range",
        *[
            agg_func(name).over(preceding_window).alias(f"_{name}")
            for name, (agg_func, _) in aggregates.items()
        ],
    )
    running_df = _apply_running_aggregates(
        _repartition_by_range_id(partitioned_df),
        ["_range", *keys],
        order_by,
        aggregates,
    )
    # Safe to broadcast: at most one range and one skewed group per shuffle partition means under two rows for each.
    running_df = running_df.join(broadcast(offsets_df), ["_group", "_range"])
    running_df = running_df.withColumns(
        {name: combine(name, f"_{name}") for name, (_, combine) in aggregates.items()}
    )
    return regular_df.unionByName(running_df.select(df.columns))


def split_skewed_groups(
    df: DataFrame, keys: Sequence[str], small_group_rows: int = SMALL_GROUP_ROWS
) -> tuple[DataFrame, DataFrame | None]:
    """Split rows into non-skewed and skewed groups (None if there are none). Skew detection reads only the keys.

    A group is skewed if it exceeds both ``small_group_rows`` and the average row count per shuffle partition, so
    there is at most one skewed group per partition.
    """
    group_hash = xxhash64(*keys)
    num_partitions = get_shuffle_partitions(df.sparkSession)
    large_group = when(col("count") > small_group_rows, col("group")).alias("group")
    sizes_df = (
        df.groupBy(group_hash.alias("group"))
        .count()
        .groupBy(large_group)
        .agg(F.sum("count").alias("rows"))
    )
    largest_groups = (
        sizes_df.orderBy(isnotnull("group"), desc("rows"))
        .limit(num_partitions + 1)
        .collect()
    )
    avg_partition_rows = sum(row.rows for row in largest_groups) / num_partitions
    skewed_hashes = [
        row.group
        for row in largest_groups
        if row.group is not None and row.rows > avg_partition_rows
    ]
    return (
        (
            df.filter(~group_hash.isin(skewed_hashes)),
            df.filter(group_hash.isin(skewed_hashes)),
        )
        if skewed_hashes
        else (df, None)
    )


def _apply_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: SortOrder,
    aggregates: Mapping[str, tuple[Callable, Callable]],
) -> DataFrame:
    window = _cumulative_window(keys, order_by)
    return df.withColumns(
        {
            name: agg_func(name).over(window)
            for name, (agg_func, _) in aggregates.items()
        }
    )


def _cumulative_window(keys: Sequence[str], order_by: SortOrder):
    return (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def _add_offset(value: str, carried: str) -> Column:
    return col(value) + coalesce(carried, lit(0))


def _assign_range_partitions(df: DataFrame, order_by: SortOrder) -> DataFrame:
    """Tag rows with their range partition ID. Range bounds are sampled, so materialize the result to keep them stable."""
    return pin(
        df.repartitionByRange(*order_by).withColumn("_range", spark_partition_id())
    )


def _repartition_by_range_id(partitioned_df: DataFrame) -> DataFrame:
    """Put each range in its own partition. A window's hash partitioning would send several ranges to one task."""
    return partitioned_df.repartitionById(
        max(partitioned_df.rdd.getNumPartitions(), 1), "_range"
    )


def _range_prefix_sum(partitioned_df: DataFrame, value: Column) -> Column:
    """Return the sum of ``value`` over all ranges preceding a row's range, collecting one total per range."""
    totals = dict(partitioned_df.groupBy("_range").agg(F.sum(value)).collect())
    offsets = accumulate(
        (totals.get(range_id, 0) for range_id in range(max(totals, default=0))),
        initial=0,
    )
    return int_array_literal(offsets)[col("_range")]
