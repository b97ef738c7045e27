"""Summary statistics: table shape, missing values, quartiles and sketch-based estimates."""

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, GroupedData, Row
from pyspark.sql import functions as F

from blotter.functions.parsing import finite
from blotter.operators.ranking import with_running_total
from blotter.operators.relational import union_all
from blotter.session import map_concurrently
from blotter.storage import create_small_df

QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}
# At this accuracy, a quantile sketch has a rank error of at most n / 10,000.
SKETCH_ACCURACY = 10_000
# Evenly spaced quantiles taken from each sketch for merging. Adds at most n / 2,000 rank error.
GRID_STEPS = 2_000
# A HyperLogLog sketch with 2^14 registers has a standard error of 0.8%.
DISTINCT_SKETCH_BITS = 14
# Sketches are merged in two levels. The first combines this many adjacent partitions.
MAX_SKETCHES = 10_000

_DESCRIPTION_SCHEMA = (
    "column_name string, n bigint, mean double, std double, min_value double, "
    "q25 double, q50 double, q75 double, max_value double"
)


class _Summary(NamedTuple):
    """Statistics of one column's finite values. Quantiles are approximate; the rest are exact."""

    column_name: str
    n: int
    mean: float | None
    std: float | None
    min_value: float | None
    max_value: float | None
    quantiles: list[float | None]


def shape(rows: DataFrame) -> DataFrame:
    """Return a single row with the row and column counts."""
    return rows.agg(
        F.count("*").alias("n_rows"), F.lit(len(rows.columns)).alias("n_columns")
    )


def missing_counts(rows: DataFrame) -> DataFrame:
    """Count the null or NaN values in each column."""
    aggs_by_col = {}
    for name, dtype in rows.dtypes:
        is_missing = (
            F.isnull(name) | F.isnan(name)
            if dtype in ("float", "double")
            else F.isnull(name)
        )
        aggs_by_col[name] = [
            F.count_if(is_missing).alias("n_missing"),
            F.count("*").alias("n_rows"),
        ]
    return _aggregate_per_column(rows, aggs_by_col)


def describe(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each column's count, mean, sample standard deviation, min, max and exact quartiles.

    Only finite values are included. Spark's exact ``percentile`` gathers every distinct value in
    one task. To avoid that, a first pass brackets each quartile with a sketch, and a second sorts
    only the values inside the brackets.
    """
    numeric_df = _finite_values(rows, columns)
    margin = 1 / GRID_STEPS + 3 / SKETCH_ACCURACY
    bracket_probs = [
        prob + delta for prob in QUARTILES.values() for delta in (-margin, margin)
    ]
    summaries = _summarise(numeric_df, bracket_probs)
    quartiles = _exact_quartiles(
        numeric_df, [summary for summary in summaries if summary.n]
    )
    records = [
        (
            name,
            n,
            mean,
            std,
            min_value,
            *quartiles.get(name, [None] * len(QUARTILES)),
            max_value,
        )
        for name, n, mean, std, min_value, max_value, _ in summaries
    ]
    return create_small_df(rows.sparkSession, records, _DESCRIPTION_SCHEMA)


def describe_approx(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each column's count, min, max and approximate quartiles in a single pass.

    Only finite values are included.
    """
    summaries = _summarise(_finite_values(rows, columns), list(QUARTILES.values()))
    records = [
        (*stats, *quartiles, max_value) for *stats, max_value, quartiles in summaries
    ]
    return create_small_df(rows.sparkSession, records, _DESCRIPTION_SCHEMA).drop(
        "mean", "std"
    )


def distinct_counts_approx(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the exact non-null count and approximate distinct count of each column."""
    partial_aggs, final_aggs = [], {}
    for name in columns:
        # Hash the values first, because the sketch would otherwise skip empty strings.
        value_hash = F.when(F.col(name).isNotNull(), F.xxhash64(name))
        sketch = F.hll_sketch_agg(value_hash, DISTINCT_SKETCH_BITS)
        partial_aggs.append(
            F.struct(F.count(name).alias("n"), sketch.alias("sketch")).alias(name)
        )
        estimate = F.hll_sketch_estimate(F.hll_union_agg(F.col(name)["sketch"]))
        n = F.coalesce(F.sum(F.col(name)["n"]), F.lit(0))
        final_aggs[name] = [n.alias("n"), estimate.alias("n_distinct")]
    return _aggregate_per_column(
        _group_adjacent_partitions(rows).agg(*partial_aggs), final_aggs
    )


def frequent_values(
    rows: DataFrame, columns: Sequence[str], support: float = 0.005
) -> DataFrame:
    """Find the values that make up more than ``support`` of a column's non-null values.

    Any such value also exceeds ``support`` in at least one partition group, so per-group sketches
    identify the candidates. A second pass counts only those, so rare values are never shuffled.
    """
    # Tracking 10 / support values keeps the sketch's error below a third of the support.
    n_candidates = math.ceil(2 / support)
    top_hashes = F.expr(
        f"approx_top_k(_hash, {n_candidates}, {5 * n_candidates}).item AS hashes"
    )

    def count_candidates(name: str) -> DataFrame:
        hashed_df = rows.filter(F.col(name).isNotNull()).select(
            name, F.xxhash64(name).alias("_hash")
        )
        partials = _group_adjacent_partitions(hashed_df).agg(top_hashes).collect()
        hashes_sql = (
            ", ".join({str(h) for partial in partials for h in partial.hashes})
            or "NULL"
        )
        item = F.when(F.expr(f"_hash IN ({hashes_sql})"), F.col(name))
        return hashed_df.groupBy(item.alias("item")).agg(
            F.lit(name).alias("column_name"), F.count("*").alias("n_estimate")
        )

    counts_df = union_all(
        map_concurrently(rows.sparkSession, count_candidates, columns)
    ).selectExpr(
        "column_name",
        "item",
        "n_estimate",
        "sum(n_estimate) OVER (PARTITION BY column_name) AS n_values",
    )
    is_frequent = F.col("n_estimate") > support * F.col("n_values")
    return counts_df.filter(F.col("item").isNotNull() & is_frequent)


def _finite_values(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    return rows.select(
        *[finite(F.col(name).cast("double")).alias(name) for name in columns]
    )


def _aggregate_per_column(
    rows: DataFrame, aggs_by_col: dict[str, list[Column]]
) -> DataFrame:
    """Compute the aggregates of all columns in a single scan, with one row per ``column_name``."""
    entries = [
        F.struct(F.lit(name).alias("column_name"), *aggs)
        for name, aggs in aggs_by_col.items()
    ]
    aggregated_df = rows.agg(F.array(*entries).alias("entries"))
    return aggregated_df.select(F.inline("entries"))


def _group_adjacent_partitions(rows: DataFrame) -> GroupedData:
    return rows.withColumn(
        "_part", F.floor(F.spark_partition_id() / MAX_SKETCHES)
    ).groupBy("_part")


def _summarise(numeric_df: DataFrame, probs: Sequence[float]) -> list[_Summary]:
    """Summarise all columns in one scan, collecting one row per ``MAX_SKETCHES`` partitions."""
    grid_sql = ", ".join(f"{step / GRID_STEPS}D" for step in range(1, GRID_STEPS + 1))
    grid = F.expr(f"array({grid_sql})")
    exact_aggs = (F.count, F.avg, F.var_pop, F.min, F.max)
    agg_exprs = [
        F.struct(
            *[fn(name) for fn in exact_aggs],
            F.percentile_approx(name, grid, SKETCH_ACCURACY),
        )
        for name in numeric_df.columns
    ]
    partials = (
        _group_adjacent_partitions(numeric_df).agg(*agg_exprs).drop("_part").collect()
    )
    return [
        _merge_summaries(
            name, [partial[index] for partial in partials if partial[index][0]], probs
        )
        for index, name in enumerate(numeric_df.columns)
    ]


def _merge_summaries(
    name: str, partials: Sequence[Row], probs: Sequence[float]
) -> _Summary:
    if not partials:
        return _Summary(name, 0, None, None, None, None, [None] * len(probs))
    counts, means, variances, mins, maxes, grids = zip(*partials, strict=True)
    n = sum(counts)
    mean = float(np.dot(np.divide(counts, n), means))
    sum_of_squares = np.dot(counts, np.subtract(means, mean) ** 2 + variances)
    std = math.sqrt(sum_of_squares / (n - 1)) if n > 1 else None
    values = np.ravel(grids)
    sort_indices = values.argsort()
    cdf = np.repeat(counts, GRID_STEPS)[sort_indices].cumsum() / (n * GRID_STEPS)
    quantiles = values[sort_indices[np.searchsorted(cdf, probs)]].tolist()
    return _Summary(name, n, mean, std, min(mins), max(maxes), quantiles)


def _exact_quartiles(
    numeric_df: DataFrame, summaries: Sequence[_Summary]
) -> dict[str, list[float]]:
    """Interpolate each quartile between the two sorted values around position ``p * (n - 1)``."""
    if not summaries:
        return {}
    positions_by_col = {
        summary.column_name: [prob * (summary.n - 1) for prob in QUARTILES.values()]
        for summary in summaries
    }
    clamped_df = numeric_df.select(
        *[_clamp_to_brackets(summary) for summary in summaries]
    )
    counts_df = (
        clamped_df.unpivot([], list(positions_by_col), "column_name", "value")
        .dropna()
        .groupBy("column_name", "value")
        .agg(F.count("*").alias("n"))
    )
    cumulative_df = with_running_total(
        counts_df, ["value"], "n", "stop", by=["column_name"]
    )
    quartile_filter = " OR ".join(
        f"(stop - n <= {math.ceil(position)} AND {math.floor(position)} < stop)"
        for positions in positions_by_col.values()
        for position in positions
    )
    quartile_rows = cumulative_df.filter(quartile_filter).collect()

    def value_at(name: str, index: int) -> float:
        column_rows = (row for row in quartile_rows if row.column_name == name)
        return next(
            row.value for row in column_rows if row.stop - row.n <= index < row.stop
        )

    def interpolate(name: str, position: float) -> float:
        lower = value_at(name, math.floor(position))
        upper = value_at(name, math.ceil(position))
        return lower + (upper - lower) * (position % 1)

    return {
        name: [interpolate(name, pos) for pos in positions]
        for name, positions in positions_by_col.items()
    }


def _clamp_to_brackets(summary: _Summary) -> Column:
    """Clamp values outside the brackets to a bracket boundary, leaving the quartiles unchanged."""
    value = F.col(summary.column_name)
    if summary.n < SKETCH_ACCURACY:
        # The brackets would be too narrow to contain both values needed for interpolation.
        return value
    brackets = list(zip(summary.quantiles[::2], summary.quantiles[1::2], strict=True))
    clamp_exprs = [
        F.when(value <= high, F.greatest(value, F.lit(low))) for low, high in brackets
    ]
    upper_bound = F.when(value.isNotNull(), summary.quantiles[-1])
    return F.coalesce(*clamp_exprs, upper_bound).alias(summary.column_name)
