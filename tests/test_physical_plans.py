"""Tests for physical plan properties that determine whether queries scale to large tables."""

import re

import pytest

from blotter.plans import clustering, evaluation, features, ingestion, profiling
from blotter.sources.tables import read_table

ROW_LEVEL_QUERIES = [
    profiling.time_parts,
    profiling.row_index,
    features.train_test_split,
    features.min_max_scale,
    clustering.kmeans_assign,
    ingestion.metrics_unpivot,
]
MULTI_TASK_QUERIES = [
    profiling.descript_counts,
    profiling.category_district_shares,
    features.categorical_index,
    features.chi2_categorical,
    features.tf_idf,
    features.hashed_tf_idf,
    evaluation.zip_rows,
    evaluation.metrics_by_batch,
    clustering.sweep_kmeans_k,
    ingestion.feed_field_quality,
]


@pytest.fixture
def plan_of(spark, tiny_dir, capsys):
    def explain(query):
        df = query(spark, tiny_dir)
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("query", ROW_LEVEL_QUERIES, ids=lambda query: query.__name__)
def test_final_plan_has_no_shuffle(plan_of, query):
    assert "Exchange" not in plan_of(query)


@pytest.mark.parametrize("query", MULTI_TASK_QUERIES, ids=lambda query: query.__name__)
def test_plan_has_no_single_partition_cross_join_or_python_udf(plan_of, query):
    assert not re.search(
        "SinglePartition|Cartesian|NestedLoop|BatchEvalPython", plan_of(query)
    )


@pytest.mark.parametrize(
    "query", [ingestion.decode_envelopes, ingestion.decode_envelopes_by_position]
)
def test_json_is_parsed_once(plan_of, query):
    assert plan_of(query).count("from_json") == 1


def test_timestamp_is_parsed_once(plan_of):
    assert plan_of(profiling.time_of_day_top).count("RLIKE") == 1


def test_top_predictions_pushes_down_filter_and_limits_before_single_shuffle(plan_of):
    plan = plan_of(evaluation.top_predictions)
    assert "EqualTo(predicted_code,0)" in plan
    (shuffle,) = re.finditer(r"^\(\d+\) Exchange", plan, re.MULTILINE)
    assert re.search(r"dense_rank\(.*\), 10, Partial", plan).start() < shuffle.start()


@pytest.mark.parametrize(
    "query",
    [
        ingestion.decode_envelopes,
        ingestion.decode_envelopes_by_position,
        ingestion.feed_field_quality,
    ],
)
def test_payload_is_not_shuffled(plan_of, query):
    exchanges = re.findall(r"^\(\d+\) Exchange\nInput.*", plan_of(query), re.MULTILINE)
    assert exchanges and not any("payload" in exchange for exchange in exchanges)


def test_top_addresses_prunes_unused_columns(plan_of):
    plan = plan_of(profiling.top_addresses)
    assert "ReadSchema: struct<address:string>" in plan
    assert "partial_count" in plan
    assert "TakeOrderedAndProject" in plan
