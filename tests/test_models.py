"""Tests for classifier training, persistence and hyperparameter tuning."""

import math
from dataclasses import replace
from statistics import fmean

import numpy as np
import pytest
from pyspark.sql import functions as F

from blotter.learning import forest
from blotter.learning.batches import accuracy_by_batch_size
from blotter.learning.classifiers import Bayes, Forest, Logistic
from blotter.learning.corpus import MAX_CLASSES, TEST_FOLD, build_corpus, split_reports
from blotter.learning.inspection import bayes_parameters, build_feature_table
from blotter.learning.models import (
    load_model,
    model_path,
    predict,
    save_model,
    train_model,
    evaluate_on_fold,
)
from blotter.plans import classification
from blotter.schema import INCIDENT_KEY
from blotter.sources.tables import read_incidents
from tests.support import assert_same_rows, collect_dicts, collect_sorted_tuples

CLASSIFIERS = [Logistic(max_iter=5), Bayes(), Bayes(0), Forest(10, 2)]


def to_arrays(vectors):
    rows = vectors.collect()
    weights = [row.weight for row in rows]
    features = np.array([row.features.toArray() for row in rows])
    return features.repeat(weights, axis=0), np.repeat(
        [row.label_code for row in rows], weights
    )


def softmax(logits):
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def fit_reference_logistic(corpus, reg_param):
    """Fit to convergence on unaggregated reports and return a probability prediction function."""
    features, labels = to_arrays(corpus.training.rows)
    mean = features.mean(axis=0)
    std = features.std(axis=0, ddof=1)
    scaled = (features - mean) / std
    one_hot = np.eye(len(corpus.labels))[labels]
    weights, priors = np.zeros((scaled.shape[1], one_hot.shape[1])), one_hot.mean(
        axis=0
    )
    intercepts = np.log(priors)
    for _ in range(1_000):
        probabilities = softmax(scaled @ weights + intercepts)
        gradient = (
            scaled.T @ (probabilities - one_hot) / len(labels) + reg_param * weights
        )
        if abs(gradient).max() < 1e-8:
            return lambda x: softmax((x - mean) / std @ weights + intercepts)
        weights -= 0.3 * gradient
        intercepts += np.log(priors / probabilities.mean(axis=0))
    raise AssertionError("the optimum was not reached")


def reference_accuracy(corpus, reg_param):
    features, labels = to_arrays(corpus.vectors.filter(F.col("fold") == TEST_FOLD))
    return np.mean(
        fit_reference_logistic(corpus, reg_param)(features).argmax(axis=1) == labels
    )


def majority_class_share(corpus):
    return (
        corpus.held_out.filter(F.col("category") == corpus.labels[0]).count()
        / corpus.n_test
    )


def test_logistic_on_weighted_examples_matches_unaggregated_reference(corpus):
    rows = (
        Logistic(max_iter=300).fit(corpus.training).transform(corpus.vectors).collect()
    )
    expected = fit_reference_logistic(corpus, 0.3)(
        np.array([row.features.toArray() for row in rows])
    )
    np.testing.assert_allclose(
        [row.probability.toArray() for row in rows], expected, atol=3e-4
    )


@pytest.mark.parametrize(
    ("name", "weighting"), [("lr_counts", "counts"), ("lr_tfidf", "tfidf")]
)
def test_logistic_accuracy_matches_reference(spark, tiny_dir, name, weighting):
    corpus = build_corpus(read_incidents(spark, tiny_dir), INCIDENT_KEY, weighting)
    rows = getattr(classification, name)(spark, tiny_dir).collect()
    held_out_keys = collect_sorted_tuples(corpus.held_out.select(*INCIDENT_KEY))
    assert sorted((row.incident_id,) for row in rows) == held_out_keys
    accuracy = fmean(row.category == row.predicted for row in rows)
    assert accuracy == pytest.approx(reference_accuracy(corpus, 0.3), abs=0.01)


def test_forest_beats_majority_baseline_and_is_deterministic(spark, tiny_dir, corpus):
    rows = collect_sorted_tuples(classification.rf_counts(spark, tiny_dir))
    accuracy = fmean(category == predicted for _, category, predicted, _ in rows)
    assert accuracy > majority_class_share(corpus)
    assert collect_sorted_tuples(classification.rf_counts(spark, tiny_dir)) == rows


@pytest.mark.parametrize("classifier", CLASSIFIERS, ids=str)
def test_saved_model_predicts_from_raw_text(spark, corpus, output, classifier):
    texts = [None, "", "CAR TAKEN", "taken, car", "unheard-of", "car " * 20_000]
    reports = spark.createDataFrame(list(enumerate(texts)), "id int, descript string")
    model = train_model(corpus, classifier)
    save_model(train_model(corpus, Bayes(9)), output, "model")
    save_model(model, output, "model")

    predictions = collect_dicts(predict(load_model(output, "model"), reports))
    assert predictions == collect_dicts(predict(model, reports))
    assert predictions[2]["probability"] == predictions[3]["probability"]
    for row in predictions:
        assert sum(row["probability"]) == pytest.approx(1)
        assert row["predicted"] == corpus.labels[row["predicted_code"]]
        assert row["confidence"] == row["probability"][row["predicted_code"]]


@pytest.mark.parametrize("classifier", CLASSIFIERS, ids=str)
def test_held_out_data_does_not_leak_into_training(spark, corpus, tiny_dir, classifier):
    split_df = split_reports(read_incidents(spark, tiny_dir), INCIDENT_KEY)
    altered_df = split_df.withColumns(
        {
            name: F.expr(f"if(fold = {TEST_FOLD}, 'leak', {name})")
            for name in ("category", "descript")
        }
    )
    models = [
        train_model(dataset, classifier)
        for dataset in (corpus, build_corpus(altered_df, INCIDENT_KEY))
    ]
    original_rows, altered_rows = (
        collect_dicts(predict(model, corpus.held_out).drop("probability"))
        for model in models
    )
    assert_same_rows(original_rows, altered_rows)


@pytest.mark.parametrize("smoothing", [0, 1])
def test_naive_bayes_breaks_ties_by_category_order(spark, smoothing):
    # Each category has the same counts on different words, so a text with all of them is a tie.
    counts = [1, 2, 3, 5, 7, 11, 13]
    rows = [
        (
            7 * repetition + shift,
            f"C{shift}",
            "".join(f"w{n} " * counts[n - shift] for n in range(7)),
        )
        for shift in range(7)
        for repetition in range(5)
    ]
    reports = spark.createDataFrame(rows, "id int, category string, descript string")
    model = train_model(
        build_corpus(reports, ["id"], train_percent=100), Bayes(smoothing)
    )
    texts = [("w0 w1 w2 w3 w4 w5 w6 " * n,) for n in range(6)]
    predictions = predict(model, spark.createDataFrame(texts, "descript string"))
    assert (
        collect_sorted_tuples(predictions.select("predicted", "confidence"))
        == [("C0", pytest.approx(1 / 7))] * 6
    )


@pytest.mark.parametrize("name", ["lr_counts", "lr_tfidf", "rf_counts"])
def test_predicts_single_category_with_empty_vocabulary(
    spark, bare_dir, empty_dir, name
):
    query = getattr(classification, name)
    actual = set(
        collect_sorted_tuples(query(spark, bare_dir).select("predicted", "confidence"))
    )
    assert actual == {("THEFT", 1.0)}
    assert query(spark, empty_dir).isEmpty()


def test_sweep_lr_iterations(spark, tiny_dir, corpus):
    rows = classification.sweep_lr_iterations(spark, tiny_dir).collect()
    assert [row[:3] for row in rows] == [
        (n, corpus.n_train, corpus.n_test) for n in (0, 5, 10, 15)
    ]
    assert rows[0].accuracy == pytest.approx(majority_class_share(corpus))
    assert rows[-1].accuracy == pytest.approx(reference_accuracy(corpus, 0.3), abs=0.01)


def test_sweep_lr_regularization(spark, tiny_dir, corpus):
    rows = classification.sweep_lr_regularization(spark, tiny_dir).collect()
    assert [row.reg_param for row in rows] == [n / 10 for n in range(1, 11)]
    for row in rows:
        assert row.accuracy == pytest.approx(
            reference_accuracy(corpus, row.reg_param), abs=0.02
        )


def test_sweep_rf_depth_and_trees(spark, tiny_dir, corpus):
    depth_sweep = classification.sweep_rf_depth(spark, tiny_dir).collect()
    tree_sweep = classification.sweep_rf_trees(spark, tiny_dir).collect()
    assert [row.max_depth for row in depth_sweep] == list(range(5))
    assert [row.n_trees for row in tree_sweep] == list(range(10, 100, 10))
    assert depth_sweep[0].accuracy == pytest.approx(majority_class_share(corpus))
    assert all(
        row.accuracy > depth_sweep[0].accuracy for row in [depth_sweep[-1], *tree_sweep]
    )


def test_compare_sweeps_aligns_results_by_step(spark, tiny_dir):
    columns = classification.compare_sweeps(spark, tiny_dir).toArrow().to_pydict()
    assert columns["step_no"] == list(range(9))
    assert columns["lr_max_iter"] == [0, 5, 10, 15] + [None] * 5
    assert [score is None for score in columns["lr_f1"]] == [False] * 4 + [True] * 5
    assert columns["rf_trees"] == list(range(10, 100, 10))
    nb_sweep = classification.sweep_nb_smoothing(spark, tiny_dir).collect()
    assert columns["nb_f1"] == pytest.approx(
        [row.weighted_f1 for row in nb_sweep] + [None] * 4
    )


@pytest.mark.parametrize("name", ["cv_lr", "cv_rf"])
@pytest.mark.parametrize("tables", ["awkward_dir", "bare_dir", "empty_dir"])
def test_grid_search_marks_exactly_one_best_row(spark, request, tables, name):
    rows = getattr(classification, name)(
        spark, request.getfixturevalue(tables)
    ).collect()
    (best,) = [row for row in rows if row.is_best]
    assert len({row[:2] for row in rows}) == 9
    assert all((row.mean_f1 or 0) <= (best.mean_f1 or 0) for row in rows)
    assert [row for row in rows if row.test_f1 is not None] == (
        [best] if best.n_train else []
    )


def test_full_batch_accuracy_matches_spark_naive_bayes(spark, tiny_dir, corpus):
    incidents = read_incidents(spark, tiny_dir)
    size_one_row, full_batch_row = collect_sorted_tuples(
        accuracy_by_batch_size(incidents, INCIDENT_KEY, [1, 100_000])
    )
    accuracy = evaluate_on_fold(corpus, [Bayes()])[0].accuracy
    assert size_one_row == (1, incidents.count(), corpus.n_test, 0, 0.0)
    assert full_batch_row[:3] == (100_000, 1, corpus.n_test)
    assert math.isclose(full_batch_row[-1], accuracy)


def test_failed_save_preserves_existing_model(corpus, output, monkeypatch):
    def raise_os_error(*_):
        raise OSError("a failure made up for the test")

    for smoothing in (2, 3):
        save_model(train_model(corpus, Bayes(smoothing)), output, "model")
    monkeypatch.setattr(forest._ForestWriter, "saveImpl", raise_os_error)
    with pytest.raises(OSError, match="made up for the test"):
        save_model(train_model(corpus, Forest(1, 0)), output, "model")
    assert load_model(output, "model").stages[-2].getSmoothing() == 3


@pytest.mark.parametrize("classifier", [Logistic(max_iter=1), Bayes()], ids=str)
def test_saved_model_loads_in_jvm(spark, corpus, output, classifier):
    save_model(train_model(corpus, classifier), output, "model")
    jvm_model = spark._jvm.org.apache.spark.ml.PipelineModel.load(
        model_path(output, "model")
    )
    assert len(jvm_model.stages()) == 4


def test_category_limit_applies_only_to_models(spark):
    def make_reports(n_classes):
        return spark.range(8 * n_classes).selectExpr(
            "id", f"string(id % {n_classes}) AS category", "'car' AS descript"
        )

    corpus = build_corpus(make_reports(MAX_CLASSES), ["id"], train_percent=90)
    assert (
        corpus.n_test
        and train_model(corpus, Bayes()).stages[-2].numClasses == MAX_CLASSES
    )
    with pytest.raises(ValueError, match="at most 5,000 categories"):
        build_corpus(make_reports(MAX_CLASSES + 1), ["id"], train_percent=100)
    features = build_feature_table(make_reports(6_000), ["id"])
    assert (
        features.count() == 48_000
        and features.agg(F.max("label_code")).first()[0] > 5_990
    )


def test_naive_bayes_parameters_match_hand_computed_values(spark):
    rows = [(n, "A", "car car key") for n in range(5)] + [(5, "B", "key door")]
    reports = spark.createDataFrame(rows, "id int, category string, descript string")
    actual = collect_sorted_tuples(
        bayes_parameters(build_corpus(reports, ["id"], train_percent=100))
    )
    assert [row[:3] for row in actual] == [
        ("A", "car", 10),
        ("A", "key", 5),
        ("B", "car", 0),
        ("B", "key", 1),
    ]
    expected = [(11 / 17, 6 / 8), (6 / 17, 6 / 8), (1 / 3, 2 / 8), (2 / 3, 2 / 8)]
    np.testing.assert_allclose(np.exp([row[3:] for row in actual]), expected)
