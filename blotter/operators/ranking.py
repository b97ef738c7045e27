"""Row numbers, running totals and top-k without shuffling a whole table or group to one task.

A window function sorts each window partition in a single task. Here the rows are range-partitioned
on the sort key instead. Each task numbers its own partition, offset by the total size of the
preceding partitions.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions.placement import row_index_in_partition
from blotter.storage import materialize

type Order = Sequence[Column | str]


def with_rank(
    df: DataFrame,
    order_by: Order,
    output_col: str,
    by: Sequence[str] = (),
    start: int = 1,
    n_ranges: int | None = None,
    bounds: bool = False,
) -> DataFrame:
    """Add consecutive row numbers within each group. ``order_by`` should leave no ties.

    Spark sizes the range partitions by bytes unless ``n_ranges`` is given. Without groups, each
    range is one sorted partition of the result. ``bounds`` adds ``range_start`` (inclusive) and
    ``range_stop`` (exclusive): the row numbers that the row's group spans within its partition.
    """
    sorted_df = _range_partition_and_sort(df, order_by, by, n_ranges)
    rank_exprs = {output_col: "_offset + _row - _first_row"}
    if bounds:
        rank_exprs |= {"range_start": "_offset", "range_stop": "_next_offset"}
    rank_cols = [
        F.expr(f"{expr} + {start}").alias(name) for name, expr in rank_exprs.items()
    ]
    return _with_partition_offsets(sorted_df, by, F.count("*")).select(
        *df.columns, *rank_cols
    )


def with_running_total(
    df: DataFrame,
    order_by: Order,
    count_col: str,
    output_col: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add the cumulative sum of ``count_col`` within each group, including the current row."""
    sorted_df = _range_partition_and_sort(df, order_by, by)
    window = Window.partitionBy("_range", *by).orderBy("_row")
    with_offsets_df = _with_partition_offsets(sorted_df, by, F.sum(count_col))
    return with_offsets_df.select(
        *df.columns,
        (F.col("_offset") + F.sum(count_col).over(window)).alias(output_col),
    )


def top_ranked(
    df: DataFrame, order_by: Order, k: int, output_col: str = "rank_no", start: int = 1
) -> DataFrame:
    """Return the top ``k`` rows with their ranks. Each task emits only its local top ``k``."""
    top_df = df.orderBy(*order_by).limit(k).coalesce(1).sortWithinPartitions(*order_by)
    return top_df.withColumn(output_col, (row_index_in_partition() + start).cast("int"))


def top_ranked_per_group(
    df: DataFrame,
    order_by: Order,
    k: int,
    by: Sequence[str],
    output_col: str = "rank_no",
) -> DataFrame:
    """Return each group's top ``k`` distinct rows, ranked. Only duplicates may tie in ``order_by``.

    For ``k`` below ``spark.sql.optimizer.windowGroupLimitThreshold`` (1,000), each task keeps only
    its local top ``k`` rows per group, plus their duplicates, before the single shuffle.
    """
    rank = F.dense_rank().over(Window.partitionBy(*by).orderBy(*order_by))
    return df.withColumn(output_col, rank).filter(F.col(output_col) <= k).distinct()


def _range_partition_and_sort(
    df: DataFrame, order_by: Order, by: Sequence[str], n_ranges: int | None = None
) -> DataFrame:
    """Range-partition and sort the rows, adding each row's partition ID and index within it.

    Range boundaries are sampled, so the result must be materialized to keep them stable.
    """
    keys = [*by, *order_by]
    partitioned_df = (
        df.repartitionByRange(n_ranges, *keys)
        if n_ranges
        else df.repartitionByRange(*keys)
    )
    position_cols = {"_range": F.spark_partition_id(), "_row": row_index_in_partition()}
    return materialize(
        partitioned_df.sortWithinPartitions(*keys).withColumns(position_cols)
    )


def _with_partition_offsets(
    sorted_df: DataFrame, by: Sequence[str], size_agg: Column
) -> DataFrame:
    """Add each group's cumulative start and end offsets and first row index per partition."""
    if not by:
        # Without groups there is only one size per partition, few enough to collect.
        sizes = dict(sorted_df.groupBy("_range").agg(size_agg).collect())
        ordered_sizes = (
            sizes.get(index, 0) for index in range(max(sizes, default=0) + 1)
        )
        offsets = ", ".join(
            f"{offset}L" for offset in accumulate(ordered_sizes, initial=0)
        )
        return sorted_df.selectExpr(
            "*",
            f"array({offsets})[_range] AS _offset",
            f"array({offsets})[_range + 1] AS _next_offset",
            "0 AS _first_row",
        )
    sizes_df = sorted_df.groupBy("_range", *by).agg(
        size_agg.alias("_size"), F.min("_row").alias("_first_row")
    )
    start_offset = F.sum("_size").over(
        Window.partitionBy(*by).orderBy("_range")
    ) - F.col("_size")
    # A struct key makes the join null-safe.
    join_key = F.struct("_range", *by).alias("_span")
    offsets = sizes_df.select(
        join_key, start_offset.alias("_offset"), "_size", "_first_row"
    )
    joined_df = sorted_df.select("*", join_key).join(offsets, "_span")
    return joined_df.withColumn("_next_offset", F.col("_offset") + F.col("_size"))
