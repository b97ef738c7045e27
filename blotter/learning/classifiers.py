"""Classifier configurations: immutable dataclasses with hyperparameters and a ``fit`` method."""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import chain
from threading import BoundedSemaphore
from typing import ClassVar

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.learning.bayes import ClassTotals, compute_class_totals, build_bayes_model
from blotter.learning.corpus import Examples
from blotter.learning.forest import ForestModel, fit_forest
from blotter.learning.logistic import fit_logistic
from blotter.session import MAX_CONCURRENT_JOBS, map_concurrently

# Log-probabilities within this tolerance are tied, and the more frequent class is predicted.
# Otherwise, floating-point summation order would break the tie.
TIE_TOLERANCE = 1e-11

# Folds and batches also run concurrently. Each running fit holds many copies of its model on the
# driver, so cap the total number of concurrent fits.
_FIT_SEMAPHORE = BoundedSemaphore(MAX_CONCURRENT_JOBS)


@dataclass(frozen=True)
class Logistic:
    """Multinomial logistic regression with an L2 penalty on unit-variance features."""

    reg_param: float = 0.3
    max_iter: int = 20
    name: ClassVar[str] = "lr"

    def fit(self, examples: Examples) -> Transformer:
        (model,) = fit_logistic(examples, self.reg_param, [self.max_iter])
        return model


@dataclass(frozen=True)
class Bayes:
    """Multinomial naive Bayes, with ``smoothing`` added to every term and class count."""

    smoothing: float = 1
    name: ClassVar[str] = "nb"

    def fit(self, examples: Examples, totals: ClassTotals | None = None) -> Transformer:
        """Fit the model. Pass ``totals`` from ``compute_class_totals`` to avoid another scan."""
        estimator = NaiveBayes(
            smoothing=self.smoothing, labelCol="label_code", weightCol="weight"
        )
        model = (
            build_bayes_model(estimator, totals)
            if totals
            else estimator.fit(examples.rows)
        )
        if model.numClasses != examples.n_classes:
            raise ValueError(
                "naive Bayes would renumber the classes, since some have no example"
            )
        model.setThresholds(
            [1 + code * TIE_TOLERANCE for code in range(examples.n_classes)]
        )
        return (
            model
            if self.smoothing
            else PipelineModel([model, UnsmoothedBayesPredictor()])
        )


@dataclass(frozen=True)
class Forest:
    """A random forest on word counts."""

    n_trees: int = 100
    max_depth: int = 4
    seed: int = 0
    name: ClassVar[str] = "rf"

    def fit(self, examples: Examples) -> ForestModel:
        return fit_forest(examples, self.n_trees, self.max_depth, self.seed)


type Classifier = Logistic | Bayes | Forest

DEFAULT_CLASSIFIERS = (Logistic(), Bayes(), Forest())


def fit_all(classifiers: Sequence[Classifier], examples: Examples) -> list[Transformer]:
    """Fit one model per classifier, with the same results as fitting each separately.

    Fits run concurrently and share work. Forests with the same seed are truncated from one large
    forest, logistic regressions with the same penalty are fitted together, and naive Bayes
    aggregates the examples once for all smoothing values.
    """

    def fit_group(group: Sequence[Classifier]) -> list[Transformer]:
        with _FIT_SEMAPHORE:
            return _fit_classifier_group(group, examples)

    groups = defaultdict(list)
    for classifier in dict.fromkeys(classifiers):
        groups[_fit_group_key(classifier)].append(classifier)
    models = map_concurrently(examples.rows.sparkSession, fit_group, groups.values())
    fitted = dict(zip(chain(*groups.values()), chain(*models), strict=True))
    return [fitted[classifier] for classifier in classifiers]


def _fit_group_key(classifier: Classifier) -> Classifier:
    """Return a grouping key that ignores hyperparameters that can vary within a shared fit."""
    if isinstance(classifier, Forest):
        return Forest(seed=classifier.seed)
    return (
        Logistic(classifier.reg_param) if isinstance(classifier, Logistic) else Bayes()
    )


def _fit_classifier_group(
    group: Sequence[Classifier], examples: Examples
) -> list[Transformer]:
    if isinstance(group[0], Logistic):
        return fit_logistic(
            examples, group[0].reg_param, [clf.max_iter for clf in group]
        )
    if isinstance(group[0], Forest):
        n_trees = max(clf.n_trees for clf in group)
        max_depth = max(clf.max_depth for clf in group)
        full_forest = Forest(n_trees, max_depth, group[0].seed).fit(examples)
        return [full_forest.truncated(clf.n_trees, clf.max_depth) for clf in group]
    totals = compute_class_totals(examples) if len(group) > 1 else None
    return [clf.fit(examples, totals) for clf in group]


class UnsmoothedBayesPredictor(
    Transformer, DefaultParamsReadable, DefaultParamsWritable
):
    """Recompute predictions for unsmoothed naive Bayes, where Spark's probabilities can be NaN.

    A term never seen in a class gives that class zero likelihood. If all are zero, the classes tie.
    """

    def _transform(self, dataset: DataFrame) -> DataFrame:
        scores = F.transform(
            vector_to_array(F.col("rawPrediction")),
            lambda s: F.nanvl(s, F.lit(float("-inf"))),
        )
        odds_sql = f"transform(_scores, s -> if(s >= _top - {TIE_TOLERANCE}, 1D, exp(s - _top)))"
        return (
            dataset.withColumn("_scores", scores)
            .withColumn("_top", F.array_max("_scores"))
            .withColumn("_odds", F.expr(odds_sql))
            .withColumn(
                "_total", F.expr("aggregate(_odds, 0D, (total, o) -> total + o)")
            )
            .withColumn(
                "probability",
                array_to_vector(F.expr("transform(_odds, o -> o / _total)")),
            )
            .withColumn("prediction", F.expr("double(array_position(_odds, 1D) - 1)"))
            .drop("_scores", "_top", "_odds", "_total")
        )
