"""Many-to-one joins for large tables whose join keys may be heavily skewed."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    greatest,
    lead,
    least,
    unix_micros,
)

from recfunnel.functions.clock import EPOCH, to_microseconds, period_index


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: str | Sequence[str],
    how: str = "left",
    where: Column | None = None,
) -> DataFrame:
    """Equi-join ``lookup_df`` to ``df`` on ``keys`` and an optional ``where`` condition. Null keys never match.

    Spark broadcasts ``lookup_df`` if it is small enough, and otherwise splits the skewed partitions of ``df`` across
    tasks. That skew join optimization requires both sides to come directly from a shuffle, which is not the case for
    a table just grouped by the same key. Also joining on the key's hash forces that shuffle on both sides.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    lookup_keys = [f"_lookup_{key}" for key in keys]
    conditions = [
        col(key) == col(lookup_key) for key, lookup_key in zip(keys, lookup_keys)
    ]
    conditions.append(_hash_join_key(keys[0]) == _hash_join_key(lookup_keys[0]))
    if where is not None:
        conditions.append(where)
    return df.join(
        lookup_df.withColumnsRenamed(dict(zip(keys, lookup_keys))), conditions, how
    ).drop(*lookup_keys)


def _hash_join_key(key: str) -> Column:
    # Cast to string so that a 32-bit ID from a message and a 64-bit ID from a table hash to the same value.
    return F.hash(col(key).cast("string"))


def as_of_join(
    df: DataFrame,
    history_df: DataFrame,
    key: str,
    time_col: str,
    history_time_col: str,
    ttl: timedelta,
) -> DataFrame:
    """Join each row to the latest ``history_df`` row for its key within ``ttl`` before ``time_col``.

    Both bounds are inclusive. Unmatched rows are kept with nulls. ``history_df`` must be unique by key and time.

    Time is bucketed into periods of length ``ttl``, and each history row gets a validity interval in its own period
    and the next. This turns the lookup into an equi-join that compares each row with only one period's windows and
    that Spark can split for a skewed key. ``df`` is never sorted by time.
    """
    ttl_micros = to_microseconds(ttl)
    start_micros = unix_micros(history_time_col)
    history_period = period_index(history_time_col, ttl)
    period = col("_period")
    superseded_at = lead(start_micros).over(
        Window.partitionBy(key, "_period").orderBy(history_time_col)
    )
    intervals_df = (
        history_df.withColumn(
            "_period", explode(array(history_period, history_period + 1))
        )
        .withColumns(
            {
                "_first": greatest(start_micros, period * ttl_micros),
                "_last": least(
                    superseded_at - 1,
                    start_micros + ttl_micros,
                    (period + 1) * ttl_micros - 1,
                ),
            }
        )
        .filter(col("_first") <= col("_last"))
    )
    is_in_interval = unix_micros(time_col).between(col("_first"), col("_last"))
    joined_df = lookup_join(
        df.withColumn("_period", period_index(time_col, ttl)),
        intervals_df,
        [key, "_period"],
        where=is_in_interval,
    )
    return joined_df.drop("_period", "_first", "_last")


def get_time_range(df: DataFrame, time_col: str) -> tuple[datetime, datetime] | None:
    """Return the min and max of ``time_col`` for pruning the other side of a join, or None if it has no values."""
    min_micros, max_micros = df.agg(
        F.min(unix_micros(time_col)), F.max(unix_micros(time_col))
    ).first()
    if min_micros is None:
        return None
    return EPOCH + timedelta(microseconds=min_micros), EPOCH + timedelta(
        microseconds=max_micros
    )
