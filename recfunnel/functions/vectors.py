"""Validation and double-precision vector arithmetic on array columns."""

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_max,
    array_min,
    array_repeat,
    coalesce,
    greatest,
    isnull,
    lit,
    sqrt,
    when,
    zip_with,
)

from recfunnel.schemas import EMBEDDING_SIZE


def all_finite(vector: Column | str) -> Column:
    """Return whether the vector is non-empty and contains no null, NaN or infinite values."""
    # array_contains returns null instead of false when the array contains a null, so one check covers NaN and null.
    no_nan_or_null = ~array_contains(vector, lit(float("nan")).cast("float"))
    no_infinity = (array_min(vector) > float("-inf")) & (
        array_max(vector) < float("inf")
    )
    return coalesce(no_nan_or_null & no_infinity, lit(False))


def all_zero(vector: Column | str) -> Column:
    """Return whether every value is zero."""
    return (array_max(vector) == 0) & (array_min(vector) == 0)


def vector_status(vector: Column | str, size: int = EMBEDDING_SIZE) -> Column:
    """Return ``ok`` for a valid vector, otherwise the reason for its first validation failure."""
    return (
        when(isnull(vector), "missing")
        .when(F.size(vector) != size, "wrong_size")
        .when(~all_finite(vector), "not_finite")
        .when(all_zero(vector), "zero")
        .otherwise("ok")
    )


def is_valid_vector(vector: Column | str, size: int = EMBEDDING_SIZE) -> Column:
    """Return whether the vector has exactly ``size`` finite values, not all zero. Never null."""
    return all_finite(vector) & (F.size(vector) == size) & ~all_zero(vector)


def _add_square(total: Column, value: Column) -> Column:
    return total + value.cast("double") * value


def norm(vector: Column | str) -> Column:
    """Return the L2 norm."""
    return aggregate(vector, lit(0.0), _add_square, sqrt)


def unit_vector(vector: Column | str, element_type: str = "double") -> Column:
    """L2-normalize the vector. A zero vector stays zero."""
    # array_repeat evaluates the norm once; referencing it inside the lambda would recompute it for every element.
    norms = array_repeat(
        greatest(norm(vector), lit(sys.float_info.min)), F.size(vector)
    )
    return zip_with(
        vector, norms, lambda value, l2_norm: (value / l2_norm).cast(element_type)
    )


def dot(left: Column | str, right: Column | str) -> Column:
    """Return the dot product."""
    products = zip_with(left, right, lambda a, b: a.cast("double") * b)
    return aggregate(products, lit(0.0), lambda total, product: total + product)


def squared_unit_distance(cosine: Column) -> Column:
    """Convert the cosine similarity of two unit vectors to their squared Euclidean distance."""
    return F.abs(2 - 2 * cosine)


def zeros(size: int) -> Column:
    """Return a vector of ``size`` zeros."""
    return array_repeat(lit(0.0), size)
