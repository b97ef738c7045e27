"""Test classification metrics against hand-computed values and Spark's evaluator."""

import pytest
from pyspark.ml.evaluation import MulticlassClassificationEvaluator

from blotter.operators.evaluation import (
    class_scores,
    confusion,
    compute_model_metrics,
    top_k_by_confidence,
    compute_pair_metrics,
)
from blotter.plans import evaluation
from tests.support import add_parquet_file, collect_sorted_tuples

CONFUSION_COUNTS = {
    (0, 0): 3,
    (0, 1): 1,
    (1, 0): 2,
    (1, 1): 2,
    (1, 2): 1,
    (2, 1): 2,
    (2, 2): 1,
}


@pytest.fixture
def predictions(spark):
    rows = [cell for cell, n in CONFUSION_COUNTS.items() for _ in range(n)] + [
        (None, 1),
        (1, None),
    ]
    return spark.createDataFrame(rows, "label_code int, predicted_code int")


def test_model_metrics_match_hand_computed_values(predictions):
    metrics = compute_model_metrics(confusion(predictions)).first()
    assert (metrics.n, metrics.accuracy, metrics.weighted_f1) == pytest.approx(
        (12, 1 / 2, 22 / 45)
    )
    pair_metrics = (metrics.pair_precision, metrics.pair_recall, metrics.pair_f1)
    assert pair_metrics == pytest.approx((2 / 3, 1 / 2, 4 / 7))


def test_weighted_f1_matches_spark_evaluator(predictions):
    non_null_df = predictions.dropna().selectExpr(
        "label_code label", "double(predicted_code) prediction"
    )
    expected = MulticlassClassificationEvaluator().evaluate(non_null_df)
    assert compute_model_metrics(
        confusion(predictions)
    ).first().weighted_f1 == pytest.approx(expected)


def test_one_vs_rest_metrics(predictions):
    metrics_df = class_scores(confusion(predictions)).filter("class_code = 1")
    assert collect_sorted_tuples(metrics_df) == [(1, 5, 5, 2, 0.4, 0.4, 0.4)]


def test_pair_metrics_support_any_two_classes(predictions):
    confusion_df = confusion(predictions)
    assert collect_sorted_tuples(
        compute_pair_metrics(confusion_df, positive=2, negative=1)
    ) == [(1, 2, 1, 2, 1 / 2, 1 / 3, 0.4)]
    assert collect_sorted_tuples(
        compute_pair_metrics(confusion_df, positive=8, negative=9)
    ) == [(0, 0, 0, 0, None, None, None)]


def test_top_k_ranks_by_target_class_probability(spark):
    rows = [(1, 1, [0.4, 0.6]), (2, 1, [0.1, 0.9]), (3, 0, [0.99, 0.01]), (4, 1, [1.0])]
    predictions_df = spark.createDataFrame(
        rows, "id int, predicted_code int, probability array<double>"
    )
    top_df = top_k_by_confidence(predictions_df, ["id"], ["predicted_code"], code=1)
    assert collect_sorted_tuples(top_df.select("rank_no", "id", "confidence")) == [
        (1, 2, 0.9),
        (2, 1, 0.6),
    ]


@pytest.fixture
def logged_dir(tmp_path):
    """Write six predictions plus a duplicate for one model, and one prediction for another."""
    records = [
        ("lr", 0, 0),
        ("lr", 0, 1),
        ("lr", 1, 1),
        ("lr", 1, 0),
        ("lr", 1, 0),
        ("lr", 2, 2),
    ]
    rows = [
        {
            "prediction_id": n,
            "batch_id": 7,
            "model_name": model,
            "label_code": label,
            "predicted_code": predicted,
        }
        for n, (model, label, predicted) in enumerate([*records, ("nb", 0, 0)])
    ]
    add_parquet_file(tmp_path, "past_predictions", [*rows, rows[1]])
    return str(tmp_path)


def test_batch_metrics_are_pivoted_by_model(spark, logged_dir):
    actual_df = evaluation.metrics_by_batch(spark, logged_dir).filter(
        "metric != 'weighted_f1'"
    )
    assert collect_sorted_tuples(
        actual_df.select("batch_id", "metric", "n_test", "lr", "nb", "rf")
    ) == [
        (7, "accuracy", 6, 3 / 6, 1, None),
        (7, "precision", 6, 1 / 2, None, None),
        (7, "recall", 6, 1 / 3, None, None),
    ]


def test_filter_predictions_labels_binary_outcomes(spark, logged_dir):
    actual_df = evaluation.filter_predictions(spark, logged_dir).select(
        "prediction_id", "outcome"
    )
    assert collect_sorted_tuples(actual_df) == [
        (0, "tn"),
        (1, "fp"),
        (2, "tp"),
        (3, "fn"),
        (4, "fn"),
        (6, "tn"),
    ]
