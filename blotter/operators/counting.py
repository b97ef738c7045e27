"""Frequency tables, shares and crosstabs. All counts use map-side partial aggregation."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.operators.ranking import top_ranked, with_rank
from blotter.operators.relational import fill_missing_cells


def frequency_order(column: str) -> list[Column]:
    """Return the frequency table sort order: ``n`` descending, then code points, nulls first."""
    return [F.desc("n"), F.asc_nulls_first(column)]


def count_by(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Return the row count ``n`` for each combination of keys, including null keys."""
    return df.groupBy(*keys).agg(F.count("*").alias("n"))


def value_counts(df: DataFrame, *columns: str) -> DataFrame:
    """Return the row count ``n`` for each combination of values, excluding any with a null."""
    # Filter on the count rather than the columns so Spark doesn't evaluate derived columns twice.
    all_not_null = reduce(and_, (F.col(name).isNotNull() for name in columns))
    return df.groupBy(*columns).agg(F.count_if(all_not_null).alias("n")).filter("n > 0")


def ranked_counts(df: DataFrame, column: str, by: Sequence[str] = ()) -> DataFrame:
    """Count each value of a column, including null, and rank by frequency within each group."""
    return with_rank(count_by(df, *by, column), frequency_order(column), "rank_no", by)


def top_values(df: DataFrame, column: str, k: int) -> DataFrame:
    """Return the ``k`` most frequent values of a column, with their counts and ranks."""
    return top_ranked(value_counts(df, column), frequency_order(column), k)


def distinct_values(df: DataFrame, *columns: str) -> DataFrame:
    """Return the distinct combinations of values, excluding any with a null."""
    return df.select(*columns).dropna().distinct()


def group_total(counts_df: DataFrame, by: Sequence[str] = ()) -> Column:
    """Sum ``n`` over each row's group. Meant for counts by class, district or cluster."""
    return (
        F.sum("n").over(Window.partitionBy(*by))
        if by
        else counts_df.agg(F.sum("n")).scalar()
    )


def with_share(
    counts_df: DataFrame, by: Sequence[str] = (), output_col: str = "share"
) -> DataFrame:
    """Add a column with ``n`` divided by its ``group_total``."""
    return counts_df.withColumn(
        output_col, F.try_divide("n", group_total(counts_df, by))
    )


def pivot_counts(
    df: DataFrame,
    index_col: str,
    pivot_col: str,
    pivot_values: Mapping[str, str],
    other_col: str,
) -> DataFrame:
    """Pivot to a wide table of counts, with the row total in ``n``.

    ``pivot_values`` maps output columns to the values they count; ``other_col`` counts the rest.
    The schema therefore doesn't depend on the data, and a single pass is enough.
    """
    value = F.col(pivot_col)
    return (
        df.filter(F.col(index_col).isNotNull() & value.isNotNull())
        .groupBy(index_col)
        .agg(
            *[
                F.count_if(value == target).alias(name)
                for name, target in pivot_values.items()
            ],
            F.count_if(~value.isin(*pivot_values.values())).alias(other_col),
            F.count("*").alias("n"),
        )
    )


def crosstab_shares(counts_df: DataFrame, index_col: str, pivot_col: str) -> DataFrame:
    """Zero-fill a long-format crosstab and add each cell's share of its row total."""
    return with_share(fill_missing_cells(counts_df, index_col, pivot_col), [index_col])
