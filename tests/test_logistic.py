"""Logistic regression in blocks. All reports and feed lines are made up for the tests."""

import pickle
import random
from itertools import combinations

import numpy as np
import pytest
from pyspark import RDD
from pyspark.ml.classification import LogisticRegression

from blotter.learning import logistic, logistic_blocks, logistic_tasks
from blotter.learning.classifiers import Logistic, fit_all
from blotter.learning.corpus import build_corpus
from tests.awkward_tables import envelope, generate_report
from tests.support import add_parquet_file


@pytest.fixture
def driver_fits(monkeypatch):
    """Record task counts of Spark ML fits, which send gradients to the driver every iteration."""
    original_fit = LogisticRegression.fit
    task_counts = []

    def spy_fit(estimator, df):
        task_counts.append(df.rdd.getNumPartitions())
        return original_fit(estimator, df)

    monkeypatch.setattr(LogisticRegression, "fit", spy_fit)
    return task_counts


def assert_matches_spark_ml(examples, *models):
    """Assert that the models match each other and a Spark ML fit with the same parameters."""
    param_names = ("regParam", "maxIter", "family", "labelCol", "weightCol")
    estimator = LogisticRegression(
        **{name: models[0].getOrDefault(name) for name in param_names}
    )
    for pair in combinations([*models, estimator.fit(examples.rows.coalesce(2))], 2):
        np.testing.assert_allclose(
            *(model.coefficientMatrix.toArray() for model in pair), atol=1e-8
        )
        np.testing.assert_allclose(
            *(model.interceptVector.toArray() for model in pair), atol=1e-8
        )


def test_single_and_multi_block_fits_match_without_collecting_gradients(
    spark, many_partitions, driver_fits, monkeypatch
):
    rng = random.Random(1)
    words = [f"w{n}" for n in range(12)]
    rows = [
        (
            n,
            "AABC"[n % 4],
            " ".join(["seen", *rng.choices(words[n % 4 * 3 :], k=n % 5)]),
        )
        for n in range(400)
    ]
    reports = spark.createDataFrame(rows, "id int, category string, descript string")
    examples = build_corpus(reports, ["id"]).training
    grid = [Logistic(0.1, 12), Logistic(0.001, 15), Logistic(0.1, 0), Logistic(0.1, 3)]
    single_block_models = fit_all(grid, examples)
    assert driver_fits == []

    monkeypatch.setattr(logistic, "BLOCK_CELLS", examples.n_cells)
    multi_block_models = fit_all(grid, examples)
    assert driver_fits == []
    for models in zip(single_block_models, multi_block_models, strict=True):
        assert_matches_spark_ml(examples, *models)


def test_multi_block_fit_collects_one_model_and_no_gradients(
    spark, many_partitions, driver_fits, monkeypatch
):
    rng = random.Random(2)
    words = [f"w{n}" for n in range(200)]
    rows = [
        (n, f"c{n % 40}", " ".join(rng.choices(words[n % 40 :], k=6)))
        for n in range(900)
    ]
    reports = spark.createDataFrame(rows, "id int, category string, descript string")
    examples = build_corpus(reports, ["id"], "tfidf").training
    original_collect = RDD.collect
    collected_bytes = []

    def spy_collect(rdd):
        result = original_collect(rdd)
        collected_bytes.append(len(pickle.dumps(result)))
        return result

    monkeypatch.setattr(RDD, "collect", spy_collect)
    monkeypatch.setattr(logistic, "BLOCK_CELLS", examples.n_cells // 8)
    monkeypatch.setattr(logistic_blocks, "FAN_OUT", 4)
    model = Logistic(max_iter=3).fit(examples)
    assert driver_fits == []
    assert 1 < sum(collected_bytes) / model.coefficientMatrix.toArray().nbytes < 1.5
    assert_matches_spark_ml(examples, model)


def test_sparse_matmul_handles_empty_short_and_long_rows(monkeypatch):
    monkeypatch.setattr(logistic_tasks, "CELLS_AT_A_TIME", 8)
    rng = np.random.default_rng(0)
    counts = rng.poisson(np.linspace(0, 2, 30)[:, None], (30, 40))
    dense = rng.random((40, 3))
    matrix = logistic_tasks.SparseMatrix(
        *counts.nonzero(), counts[counts > 0], len(counts)
    )
    np.testing.assert_allclose(matrix @ dense, counts @ dense)


@pytest.fixture
def feed_dir(tmp_path):
    rng = random.Random(5)
    payload = envelope([generate_report(rng) for _ in range(150)])
    add_parquet_file(
        tmp_path, "feed_lines", [{"line_id": 1, "batch_id": 1, "payload": payload}]
    )
    return str(tmp_path)


def test_fit_above_task_parameter_limit_does_not_collect_gradients(
    spark, driver_fits, monkeypatch
):
    rng = random.Random(3)
    words = [f"w{n}" for n in range(30)]
    rows = [
        (n, f"c{n % 9}", " ".join(rng.choices(words[n % 9 :], k=4))) for n in range(300)
    ]
    reports = spark.createDataFrame(rows, "id int, category string, descript string")
    examples = build_corpus(reports, ["id"]).training
    monkeypatch.setattr(logistic, "MAX_TASK_PARAMETERS", examples.n_features)
    model = Logistic(max_iter=3).fit(examples)
    assert driver_fits == []
    assert_matches_spark_ml(examples, model)
