"""Tests for ranking, running totals and joins on skewed data across many partitions."""

import random
from collections import Counter
from itertools import accumulate, groupby

import pytest
from pyspark.sql import functions as F

from blotter.operators import relational
from blotter.operators.ranking import (
    top_ranked_per_group,
    with_rank,
    with_running_total,
)
from blotter.operators.relational import (
    fill_missing_cells,
    project,
    repartition_small_scan,
    with_aggregates,
    zip_rows,
)
from tests.support import collect_sorted_tuples

pytestmark = pytest.mark.usefixtures("many_partitions")

rng = random.Random(3)
ROWS = [
    (n, rng.choice(["hot", "hot", None, f"g{rng.randrange(40)}"]), rng.randrange(9))
    for n in range(3_000)
]


@pytest.fixture
def rows(spark):
    return spark.createDataFrame(ROWS, "id bigint, name string, amount bigint")


def sorted_groups(by_name):
    sorted_rows = sorted(
        ROWS, key=lambda row: (str(row[1]) if by_name else "", -row[2], row[0])
    )
    return [
        list(group)
        for _, group in groupby(sorted_rows, key=lambda row: by_name and row[1])
    ]


@pytest.mark.parametrize("by", [[], ["name"]])
def test_rank(rows, by):
    ranked = with_rank(rows, [F.desc("amount"), "id"], "rank", by)
    expected = [
        (*row, n) for group in sorted_groups(bool(by)) for n, row in enumerate(group, 1)
    ]
    assert collect_sorted_tuples(ranked) == sorted(expected)


@pytest.mark.parametrize("by", [[], ["name"]])
def test_rank_returns_range_bounds(rows, by):
    ranked = with_rank(rows, ["id"], "rank", by, n_ranges=5, bounds=True)
    by_range = ranked.groupBy(*by, "range_start", "range_stop")
    bounds = by_range.agg(
        F.min("rank").alias("first"), F.max("rank").alias("last")
    ).collect()
    assert by or len(bounds) == 5
    assert all(
        (row.range_start, row.range_stop) == (row.first, row.last + 1) for row in bounds
    )


@pytest.mark.parametrize("by", [[], ["name"]])
def test_running_total(rows, by):
    totals = with_running_total(rows, [F.desc("amount"), "id"], "amount", "total", by)
    expected = [
        (*row, total)
        for group in sorted_groups(bool(by))
        for row, total in zip(
            group, accumulate(amount for *_, amount in group), strict=True
        )
    ]
    assert collect_sorted_tuples(totals) == sorted(expected)


def test_rank_avoids_partition_skew(rows):
    ranked = with_rank(rows, ["name", "id"], "rank")
    partition_sizes = Counter(
        partition_id
        for (partition_id,) in ranked.select(F.spark_partition_id()).collect()
    )
    assert max(partition_sizes.values()) < len(ROWS) / 4


def test_top_ranked_per_group_deduplicates_rows(rows):
    actual = top_ranked_per_group(
        rows.union(rows), [F.desc("amount"), "id"], 3, ["name"]
    )
    expected = [
        (*row, n) for group in sorted_groups(True) for n, row in enumerate(group[:3], 1)
    ]
    assert collect_sorted_tuples(actual) == sorted(expected)


def test_zip_rows_truncates_to_shorter_input(spark):
    left = spark.range(500).toDF("a")
    right = spark.range(300).toDF("b")
    assert collect_sorted_tuples(zip_rows(left, right, ["a"], [F.desc("b")])) == [
        (n, 299 - n) for n in range(300)
    ]


@pytest.mark.parametrize("broadcast_rows", [0, 1_000])
def test_group_aggregates_with_and_without_broadcast(rows, monkeypatch, broadcast_rows):
    monkeypatch.setattr(relational, "BROADCAST_ROWS", broadcast_rows)
    group_sizes = Counter(name for _, name, _ in ROWS)
    actual = with_aggregates(rows, ["name"], size=F.count("*"))
    assert collect_sorted_tuples(actual) == [
        (*row, group_sizes[row[1]]) for row in ROWS
    ]


def test_fill_missing_cells_across_multiple_chunks(spark, monkeypatch):
    monkeypatch.setattr(relational, "GRID_CHUNK", 2)
    counts = spark.createDataFrame(
        [(n % 3, n, n + 1) for n in range(7)], "a int, b int, n bigint"
    )
    expected = [(a, b, b + 1 if a == b % 3 else 0) for a in range(3) for b in range(7)]
    assert collect_sorted_tuples(fill_missing_cells(counts, "a", "b")) == expected


def test_project_preserves_column_order_and_ignores_unknown_columns(rows):
    assert project(rows, keep=["amount", "absent", "id"]).columns == ["id", "amount"]
    assert project(rows, drop=["id", "absent"]).columns == ["name", "amount"]


def test_repartition_small_scan_is_noop_with_enough_partitions(spark):
    df = spark.range(100, numPartitions=spark.sparkContext.defaultParallelism)
    assert repartition_small_scan(df) is df
