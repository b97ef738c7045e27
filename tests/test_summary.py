"""Tests for exact quartiles and sketch accuracy guarantees."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from blotter.operators import summary
from blotter.operators.summary import (
    QUARTILES,
    describe,
    describe_approx,
    frequent_values,
)
from blotter.plans import profiling
from blotter.schema import TEXT_COLUMNS
from tests.support import (
    add_parquet_file,
    collect_dicts,
    read_rows,
    collect_sorted_tuples,
)

random = np.random.default_rng(4)
SAMPLES = {
    "smooth": random.normal(size=120_002),
    "a third on one value": random.permutation(
        [*[0.1] * 30_000, *random.normal(size=60_000)]
    ),
    "steps at the quartiles": np.repeat([1.0, 2.0, 3.0, 4.0], 5_000),
    "sorted, just large enough to sketch": np.arange(10_000.0) ** 2,
    "four values": np.array([1.0, 2.0, 3.0, 4.0]),
}
DATA_DIR_FIXTURES = ["small_dir", "awkward_dir", "bare_dir", "empty_dir"]


@pytest.mark.parametrize("name", SAMPLES)
def test_describe_matches_numpy(spark, many_partitions, name):
    values = SAMPLES[name]
    table = pa.table({"v": [*values, None, math.nan, math.inf]})
    ((_, *stats),) = collect_sorted_tuples(
        describe(spark.createDataFrame(table), ["v"])
    )
    quantiles = np.quantile(values, [0, 0.25, 0.5, 0.75, 1])
    assert stats == pytest.approx(
        [len(values), values.mean(), values.std(ddof=1), *quantiles], 1e-9
    )


@pytest.mark.parametrize("tables", DATA_DIR_FIXTURES)
def test_approx_quartiles_are_within_rank_error_bound(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    incidents = read_rows(data_dir, "incidents")
    actual = collect_dicts(profiling.describe_numeric_approx(spark, data_dir))
    assert [row["column_name"] for row in actual] == ["x", "y"]
    for row in actual:
        values = np.array(
            [incident[row["column_name"]] for incident in incidents], float
        )
        values = np.sort(values[np.isfinite(values)])
        assert row["n"] == len(values)
        assert row["min_value"] == min(values, default=None)
        assert row["max_value"] == max(values, default=None)
        for name, probability in QUARTILES.items():
            ranks = np.arange(1, len(values) + 1)
            allowed_values = values[
                abs(ranks - probability * len(values)) <= 0.001 * len(values) + 1
            ]
            assert row[name] in (allowed_values.tolist() or [None])


@pytest.mark.parametrize("tables", DATA_DIR_FIXTURES)
def test_distinct_counts_are_within_five_percent(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    incidents = read_rows(data_dir, "incidents")
    actual = collect_sorted_tuples(profiling.distinct_counts_approx(spark, data_dir))
    assert [name for name, *_ in actual] == sorted(TEXT_COLUMNS)
    for name, n, n_distinct in actual:
        values = [
            incident[name] for incident in incidents if incident[name] is not None
        ]
        assert n == len(values)
        assert n_distinct == pytest.approx(len(set(values)), rel=0.05)


@pytest.mark.parametrize("tables", DATA_DIR_FIXTURES)
def test_frequent_values_match_exact_counts_above_support_threshold(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    incidents = read_rows(data_dir, "incidents")
    expected = []
    for name in ("address", "descript"):
        counts = Counter(
            incident[name] for incident in incidents if incident[name] is not None
        )
        total = counts.total()
        expected += [
            (name, item, n, total) for item, n in counts.items() if n > 0.005 * total
        ]
    assert collect_sorted_tuples(
        profiling.frequent_values_approx(spark, data_dir)
    ) == sorted(expected)


def test_frequent_values_finds_items_just_above_support_threshold(spark):
    df = spark.range(100_000, numPartitions=16).selectExpr(
        "if(id % 199 = 0, 'everywhere', if(id < 505, 'early', string(id))) AS v"
    )
    assert collect_sorted_tuples(
        frequent_values(df, ["v"]).select("item", "n_estimate")
    ) == [
        ("early", 502),
        ("everywhere", 503),
    ]


def test_sketches_merge_across_partitions_with_different_distributions(
    spark, monkeypatch
):
    monkeypatch.setattr(summary, "MAX_SKETCHES", 3)
    # v increases across partitions and is all null in the first few. The frequent word
    # appears only in the last partition.
    df = spark.range(160_000, numPartitions=16).selectExpr(
        "if(id < 35000, NULL, pow(id, 2)) AS v",
        "if(id >= 159000, 'late', string(id)) AS word",
    )
    values = np.arange(35_000.0, 160_000) ** 2
    quantiles = np.quantile(values, [0, 0.25, 0.5, 0.75, 1])
    ((_, *stats),) = collect_sorted_tuples(describe(df, ["v"]))
    assert stats == pytest.approx(
        [len(values), values.mean(), values.std(ddof=1), *quantiles], 1e-9
    )
    (approx_stats,) = collect_dicts(describe_approx(df, ["v"]))
    for name, probability in QUARTILES.items():
        assert (values <= approx_stats[name]).mean() == pytest.approx(
            probability, abs=0.001
        )
    assert collect_sorted_tuples(frequent_values(df, ["word"])) == [
        ("word", "late", 1_000, 160_000)
    ]


def test_category_district_crosstab_matches_expected_counts(spark, tmp_path):
    pairs = [("A", "ASHQUAY")] * 2 + [
        ("A", "ashquay"),
        ("A", None),
        ("", "JETTYMOOR"),
        (None, ""),
    ]
    rows = [
        {"incident_id": n, "category": c, "pd_district": d}
        for n, (c, d) in enumerate(pairs)
    ]
    add_parquet_file(tmp_path, "incidents", rows)
    assert collect_sorted_tuples(
        profiling.category_district_crosstab(spark, str(tmp_path))
    ) == [
        ("", 0, 0, 0, 0, 0, 0, 0, 0, 0, 1, 0, 1),
        ("A", 2, 0, 0, 0, 0, 0, 0, 0, 0, 0, 1, 3),
    ]
