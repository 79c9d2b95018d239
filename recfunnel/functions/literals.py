"""Helpers for inlining small lookup tables in a query plan as literals."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import array, expr, lit, split


def int_array_literal(values: Iterable[int]) -> Column:
    """Return an integer array literal. It is sent to the JVM as a single string to avoid one call per value."""
    values_csv = ",".join(map(str, values))
    return (split(lit(values_csv), ",") if values_csv else array()).cast(
        "array<bigint>"
    )


def is_in_values(column: str, values: Iterable[int]) -> Column:
    """Return an ``IN`` predicate on an integer column that can be pushed down to the scan."""
    values_csv = ",".join(map(str, values))
    return expr(f"{column} IN ({values_csv})") if values_csv else lit(False)
