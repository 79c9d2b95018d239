"""Hash functions that are deterministic across runs and machines."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    conv,
    md5,
    shiftrightunsigned,
    substring,
    typeof,
    when,
    xxhash64,
)


def hash_bucket(text: Column | str, num_buckets: int) -> Column:
    """Return the first eight hex digits of the text's MD5, modulo ``num_buckets``. Portable to any serving stack."""
    return (conv(substring(md5(text), 1, 8), 16, 10).cast("bigint") % num_buckets).cast(
        "int"
    )


def id_bucket(entity: str, entity_id: Column | str, num_buckets: int) -> Column:
    """Hash an id, including an unseen one, to a row of a tower's id embedding table.

    String ids are hashed as is; other ids are prefixed with the entity, so user 42 is hashed as ``user_42``.
    """
    prefix = when(typeof(entity_id) == "string", "").otherwise(f"{entity}_")
    return hash_bucket(concat(prefix, entity_id), num_buckets)


def hash_fraction(*columns: Column | str) -> Column:
    """Hash the given columns to a deterministic, uniformly distributed value in [0, 1)."""
    return shiftrightunsigned(xxhash64(*columns), 11) / float(2**53)
