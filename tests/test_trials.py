"""Tests for the limit on model grids held concurrently in driver memory."""

import time

from blotter.learning import models
from blotter.learning.classifiers import Bayes
from blotter.learning.corpus import build_corpus
from blotter.session import map_concurrently


def test_nested_searches_share_limit_on_unscored_models(spark, monkeypatch):
    reports_df = spark.range(60).selectExpr(
        "id", "string(id % 2) AS category", "'car' AS descript"
    )
    corpus = build_corpus(reports_df, ["id"])
    pending_grids = []
    pending_counts = []

    def fake_fold_scores(*_):
        time.sleep(0.2)
        pending_counts.append(len(pending_grids))
        pending_grids.pop()

    def run_search(_):
        map_concurrently(
            spark, lambda _: models.evaluate_on_fold(corpus, [Bayes()]), range(4)
        )

    assert corpus.training.n_distinct
    monkeypatch.setattr(
        models, "fit_all", lambda classifiers, _: pending_grids.append(classifiers)
    )
    monkeypatch.setattr(models, "fold_scores", fake_fold_scores)
    map_concurrently(spark, run_search, range(3))
    assert len(pending_counts) == 12 and max(pending_counts) <= 3
