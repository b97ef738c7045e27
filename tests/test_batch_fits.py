"""Test that fitting many small batches avoids redundant work."""

from unittest import mock

import numpy as np

from blotter.learning.batch_fits import Counts, fit_predict_batch
from blotter.learning.classifiers import Forest
from blotter.learning.forest_tasks import Block


def test_subsequent_batch_skips_tree_reseeding_and_bootstraps_once_per_tree():
    report_ids = np.arange(300)
    term_counts = Counts(report_ids % 9, np.ones(300), np.arange(301))

    def fit_and_predict():
        ((_, predictions),) = fit_predict_batch(
            term_counts, report_ids % 3, report_ids < 200, [Forest(10, 4)]
        )
        return predictions.tolist()

    expected = fit_and_predict()
    with (
        mock.patch.object(
            np.random, "default_rng", wraps=np.random.default_rng
        ) as rng_spy,
        mock.patch.object(
            Block, "bootstrap", autospec=True, side_effect=Block.bootstrap
        ) as bootstrap_spy,
    ):
        assert fit_and_predict() == expected
    assert (rng_spy.call_count, bootstrap_spy.call_count) == (1, 10)
