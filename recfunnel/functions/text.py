"""Feature hashing of free text (Weinberger et al., 2009)."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    array_repeat,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    sequence,
    size,
    transform,
    trim,
)

from recfunnel.functions.hashing import hash_bucket

TOKEN_PATTERN = r"[\p{L}\p{N}]+"


def hash_tokens(text: Column | str, num_buckets: int) -> Column:
    """Split the lowercased text into Unicode alphanumeric tokens and return the hash bucket of each."""
    return transform(
        regexp_extract_all(lower(text), lit(TOKEN_PATTERN), 0),
        lambda token: hash_bucket(token, num_buckets),
    )


def count_buckets(bucket_ids: Column | str, num_buckets: int) -> Column:
    """Count the occurrences of each bucket from 0 to ``num_buckets`` - 1 in the ``bucket_ids`` array."""
    return transform(
        sequence(lit(0), lit(num_buckets - 1)),
        lambda bucket: size(bucket_ids) - size(array_remove(bucket_ids, bucket)),
    )


def one_hot_encode(category: Column | str, num_buckets: int) -> Column:
    """One-hot encode the hash bucket of the trimmed, lowercased category; all zeros if it is null or empty."""
    bucket = hash_bucket(nullif(lower(trim(category)), lit("")), num_buckets)
    return transform(
        array_repeat(bucket, num_buckets),
        lambda hot_index, i: hot_index.eqNullSafe(i).cast("double"),
    )
