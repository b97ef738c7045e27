"""Partitioning helpers: per-partition row indexes and salts that spread a key across tasks."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def row_index_in_partition() -> Column:
    """Return the 0-based index in the partition (low 33 bits of ``monotonically_increasing_id``)."""
    return F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)


def salt_for_key(key_cols: Sequence[Column | str], n_salts: int | Column) -> Column:
    """Derive a salt from the key alone, so a retried task partitions its rows identically."""
    return F.pmod(F.xxhash64(*key_cols), F.lit(n_salts)).cast("int")


def explode_salts(n_salts: int | Column) -> Column:
    """Replicate each row once per salt value."""
    return F.explode(F.sequence(F.lit(0), F.lit(n_salts) - 1))
