"""Projections and joins shared by the other operators and the jobs."""

import sys
from collections.abc import Collection, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions.placement import explode_salts, salt_for_key
from blotter.operators.ranking import Order, with_rank
from blotter.session import run_concurrently
from blotter.storage import materialize

# Maximum number of fixed-width rows to broadcast.
BROADCAST_ROWS = 50_000
# Target rows per salt bucket, and so per task, for each key in a salted join.
LANE_ROWS = 1_000_000
# Target number of values packed into one row when zero-filling a crosstab.
GRID_CHUNK = 1_000


def project(
    rows: DataFrame, keep: Collection[str] | None = None, drop: Collection[str] = ()
) -> DataFrame:
    """Keep or drop the listed columns, preserving column order. Unknown names are ignored."""
    keep_cols = [name for name in rows.columns if keep is None or name in keep]
    return rows.select(*[name for name in keep_cols if name not in drop])


def take_ordered(rows: DataFrame, order_by: Order, n: int = 5) -> DataFrame:
    """Return the first ``n`` rows in an explicit order, since DataFrames are unordered."""
    return rows.orderBy(*order_by).limit(n)


def repartition_small_scan(df: DataFrame, most: int = sys.maxsize) -> DataFrame:
    """Repartition a scan of a few files across the cores ahead of expensive per-row work.

    A large table already has more partitions than there are cores and is returned unchanged.
    """
    n_partitions = min(df.sparkSession.sparkContext.defaultParallelism, most)
    return (
        df.repartition(n_partitions)
        if 0 < 2 * df.rdd.getNumPartitions() <= n_partitions
        else df
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns, matching columns by name."""
    return reduce(DataFrame.unionByName, dfs)


def zip_rows(
    left: DataFrame, right: DataFrame, left_order: Order, right_order: Order
) -> DataFrame:
    """Join two DataFrames by row number, dropping unmatched rows from the longer one."""
    numbered_left, numbered_right = run_concurrently(
        left.sparkSession,
        lambda: with_rank(left, left_order, "_position"),
        lambda: with_rank(right, right_order, "_position"),
    )
    return numbered_left.join(numbered_right, "_position").drop("_position")


def join_summary(
    rows: DataFrame, summary_df: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Left-join ``rows`` to ``summary_df``, which has at most one row per group.

    The summary is counted and broadcast if it is small. Otherwise the join is salted.
    """
    join_key = F.struct(*by).alias("_group")
    keyed_df = rows.select("*", join_key)
    summary_df = materialize(summary_df.select("*", join_key).drop(*by))
    if summary_df.count() <= BROADCAST_ROWS:
        return keyed_df.join(F.broadcast(summary_df), "_group", "left").drop("_group")
    return salted_join(
        keyed_df, summary_df, keyed_df.select("_group"), rows.columns
    ).drop("_group")


def salted_join(
    rows: DataFrame, lookup_df: DataFrame, keys_df: DataFrame, salt_cols: Sequence[str]
) -> DataFrame:
    """Left-join with salting on the single column of ``keys_df``, which holds every row's join key.

    Keys are counted first, and each hot key gets salt buckets in proportion to its row count. Its
    rows are distributed across them by ``salt_cols``, and its lookup row is replicated to each.
    """
    (join_key,) = keys_df.columns
    # This minimum bucket size keeps the set of hot keys small enough to broadcast.
    rows_per_salt = max(LANE_ROWS, keys_df.count() // (BROADCAST_ROWS + 1))
    key_hash = F.xxhash64(join_key).alias("_hash")
    n_salts = F.ceil(F.count("*") / rows_per_salt).cast("int")
    hot_keys_df = materialize(
        keys_df.groupBy(key_hash).agg(n_salts.alias("_lanes")).filter("_lanes > 1")
    )

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined_df = df.select("*", key_hash).join(
            F.broadcast(hot_keys_df), "_hash", "left"
        )
        return (
            joined_df.fillna(1, "_lanes")
            .withColumn("_lane", salt)
            .drop("_hash", "_lanes")
        )

    salted_df = add_salt(rows, salt_for_key(salt_cols, F.col("_lanes")))
    replicated_df = add_salt(lookup_df, explode_salts(F.col("_lanes")))
    return salted_df.join(
        replicated_df.hint("merge"), [join_key, "_lane"], "left"
    ).drop("_lane")


def with_aggregates(
    rows: DataFrame, by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add group aggregates to every row without moving each group to one task as a window would."""
    summary_df = rows.groupBy(*by).agg(
        *[expr.alias(name) for name, expr in aggregates.items()]
    )
    if by:
        return join_summary(rows, summary_df, by)
    summary_row = summary_df.first()
    literals = {
        name: F.lit(summary_row[name]).cast(dtype) for name, dtype in summary_df.dtypes
    }
    return rows.withColumns(literals)


def fill_missing_cells(counts: DataFrame, index_col: str, pivot_col: str) -> DataFrame:
    """Add a row with ``n`` = 0 for every missing combination of ``index_col`` and ``pivot_col``.

    Pivot values are joined in chunks of bounded size, so both columns can have high cardinality.
    """
    counts = materialize(counts)
    pivot_values_df = counts.select(pivot_col).distinct()
    n_chunks = pivot_values_df.count() // GRID_CHUNK + 1
    chunks_df = pivot_values_df.groupBy(
        salt_for_key([pivot_col], n_chunks).alias("_chunk")
    ).agg(F.collect_list(pivot_col).alias("_values"))
    index_df = (
        counts.select(index_col)
        .distinct()
        .withColumn("_chunk", explode_salts(n_chunks))
    )
    grid_df = index_df.join(chunks_df, "_chunk").select(
        index_col, F.explode("_values").alias(pivot_col)
    )
    return grid_df.join(counts, [index_col, pivot_col], "left").fillna(0, "n")
