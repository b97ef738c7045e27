"""Deterministic, hash-based train/test split.

A row's split depends only on its key. Unlike ``randomSplit``, the result is reproducible under any
partitioning, after executor loss and in any other tool that supports MD5.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

SPLIT_SEED = 100
TRAIN_PERCENT = 70


def split_bucket(key_cols: Sequence[str], seed: int = SPLIT_SEED) -> Column:
    """Return a bucket from 0 to 99: the first 32 bits of the MD5 of ``seed:key``, modulo 100."""
    hash_input = F.concat_ws(
        ":", F.lit(str(seed)), *[F.col(c).cast("string") for c in key_cols]
    )
    return (
        F.conv(F.substring(F.md5(hash_input), 1, 8), 16, 10).cast("bigint") % 100
    ).cast("int")


def split_side(bucket: Column, train_percent: int = TRAIN_PERCENT) -> Column:
    """Return ``train`` for buckets below ``train_percent`` and ``test`` otherwise."""
    return F.when(bucket < train_percent, "train").otherwise("test")
