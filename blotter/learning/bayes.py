"""Fit naive Bayes for any number of smoothing values in a single pass over the examples.

Smoothing is applied after the examples are aggregated by class. Spark ML's trainer would repeat the
aggregation for each value, with every task shuffling a full term vector per class each time.
"""

from typing import NamedTuple

import numpy as np
from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.linalg import DenseMatrix, DenseVector
from pyspark.ml.stat import Summarizer
from pyspark.ml.wrapper import JavaWrapper
from pyspark.sql import functions as F

from blotter.learning.corpus import Examples


class ClassTotals(NamedTuple):
    """Per-class report counts and term counts. The same size as a fitted model."""

    n_reports: np.ndarray
    counts: np.ndarray


def compute_class_totals(examples: Examples) -> ClassTotals:
    """Compute totals for each class that has examples, ordered by label code."""
    agg_exprs = F.sum("weight"), Summarizer.sum(F.col("features"), F.col("weight"))
    class_rows = sorted(examples.rows.groupBy("label_code").agg(*agg_exprs).collect())
    _, n_reports, counts = zip(*class_rows, strict=True)
    return ClassTotals(
        np.array(n_reports), np.array([vector.toArray() for vector in counts])
    )


def build_bayes_model(estimator: NaiveBayes, totals: ClassTotals) -> NaiveBayesModel:
    """Build the model that the Spark ML estimator would fit on examples with these totals."""
    log_priors = _log_normalize(totals.n_reports + estimator.getSmoothing())
    log_likelihoods = _log_normalize(totals.counts + estimator.getSmoothing())
    empty_variances = DenseMatrix(0, 0, [])
    java_model = JavaWrapper._new_java_obj(
        "org.apache.spark.ml.classification.NaiveBayesModel",
        estimator.uid,
        DenseVector(log_priors),
        DenseMatrix(*log_likelihoods.shape, log_likelihoods.ravel(), isTransposed=True),
        empty_variances,
    )
    return estimator._copyValues(NaiveBayesModel(java_model))


def _log_normalize(counts: np.ndarray) -> np.ndarray:
    """Normalize each row to log probabilities. As in Spark ML, 0 gives -inf and 0/0 gives NaN."""
    with np.errstate(divide="ignore", invalid="ignore"):
        return np.log(counts) - np.log(counts.sum(axis=-1, keepdims=True))
