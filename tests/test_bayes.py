"""Naive Bayes for several smoothing values at once. The reports are made up for the test."""

import uuid

import numpy as np
import pytest

from blotter.learning.classifiers import Bayes, fit_all
from blotter.learning.corpus import build_corpus
from blotter.storage import create_small_df
from tests.support import collect_sorted_tuples

GRID = [Bayes(0), Bayes(0.5), Bayes(3)]
LABELLED_TEXTS = {
    "odd": [
        ("THEFT", "car car key"),
        ("THEFT", "bike"),
        ("theft", "key door"),
        ("FRAUD", "card"),
        ("FRAUD", ""),
        ("", None),
        (None, "car"),
    ],
    "one term": [("THEFT", "car"), ("FRAUD", "car car"), ("ARSON", None)],
    "no terms": [("THEFT", None), ("THEFT", "the"), ("FRAUD", "")],
}


def make_corpus(spark, labelled_texts):
    """Build a corpus with 20 reports per labelled text and two reports per ID."""
    rows = [(n // 2, *example) for n, example in enumerate(labelled_texts * 20)]
    reports_df = create_small_df(
        spark, rows, "id int, category string, descript string"
    )
    return build_corpus(reports_df, ["id"])


def test_additional_smoothing_values_add_no_spark_jobs(spark):
    training_data = make_corpus(spark, LABELLED_TEXTS["odd"]).training
    sc = spark.sparkContext

    def count_jobs(classifiers):
        sc.setJobGroup(group_id := uuid.uuid4().hex, "fits")
        try:
            fit_all(classifiers, training_data)
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        return len(sc.statusTracker().getJobIdsForGroup(group_id))

    assert 0 < count_jobs(GRID) <= count_jobs(GRID[:1])


@pytest.mark.parametrize("wordings", LABELLED_TEXTS.values(), ids=LABELLED_TEXTS)
def test_models_from_shared_aggregates_match_spark_ml(spark, wordings):
    corpus = make_corpus(spark, wordings)

    def collect_predictions(model):
        rows = model.transform(corpus.vectors).collect()
        return [(*row.rawPrediction, *row.probability, row.prediction) for row in rows]

    for classifier, grid_model in zip(
        GRID, fit_all(GRID, corpus.training), strict=True
    ):
        reference_model = classifier.fit(corpus.training)
        np.testing.assert_allclose(
            collect_predictions(grid_model),
            collect_predictions(reference_model),
            rtol=1e-12,
        )
