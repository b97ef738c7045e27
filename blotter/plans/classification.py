"""Queries that train, apply and tune classifiers on the incidents table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.jobs.batch_sizes import compare_batch_sizes
from blotter.jobs.training import publish_model, train_classifiers
from blotter.learning.batches import accuracy_by_batch_size
from blotter.learning.classifiers import Bayes, Classifier, Forest, Logistic
from blotter.learning.corpus import LABEL_COL, TEXT_COL, Corpus, Weighting, build_corpus
from blotter.learning.inspection import bayes_parameters, category_confusion
from blotter.learning.models import predict, save_model, train_model
from blotter.learning.tuning import (
    CURVES,
    N_FOLDS,
    SEARCHES,
    SWEEPS,
    SweepResults,
    cross_validate,
    sweep,
)
from blotter.operators.relational import repartition_small_scan
from blotter.schema import INCIDENT_KEY
from blotter.sources.tables import read_incidents
from blotter.storage import resolve_output_dir


def _load_corpus(
    spark: SparkSession,
    data_dir: str,
    weighting: Weighting = "counts",
    n_folds: int = 1,
) -> Corpus:
    return build_corpus(
        read_incidents(spark, data_dir), INCIDENT_KEY, weighting, n_folds
    )


def _predict_held_out(
    corpus: Corpus, classifier: Classifier, store_in: str | None
) -> DataFrame:
    model = train_model(corpus, classifier)
    if store_in:
        save_model(model, store_in, classifier.name)
    predictions_df = predict(model, repartition_small_scan(corpus.held_out))
    return predictions_df.select(*INCIDENT_KEY, LABEL_COL, "predicted", "confidence")


def train_and_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train and save the three classifiers, and compare them on the holdout set."""
    incidents_df = read_incidents(spark, data_dir)
    return train_classifiers(
        incidents_df, INCIDENT_KEY, resolve_output_dir(spark, output)
    )


def lr_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train logistic regression on term counts, save it and return holdout predictions."""
    return _predict_held_out(
        _load_corpus(spark, data_dir), Logistic(), resolve_output_dir(spark, output)
    )


def lr_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train logistic regression on hashed TF-IDF features and return holdout predictions."""
    return _predict_held_out(
        _load_corpus(spark, data_dir, "tfidf"), Logistic(), store_in=None
    )


def rf_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train a random forest on term counts, save it and return holdout predictions."""
    return _predict_held_out(
        _load_corpus(spark, data_dir), Forest(), resolve_output_dir(spark, output)
    )


def nb_predict(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train naive Bayes on term counts, save it and return holdout predictions."""
    return _predict_held_out(
        _load_corpus(spark, data_dir), Bayes(), resolve_output_dir(spark, output)
    )


def nb_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the naive Bayes confusion matrix: holdout counts by true and predicted category."""
    return category_confusion(_load_corpus(spark, data_dir), Bayes())


def nb_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the naive Bayes parameters for every training category and vocabulary term."""
    return bayes_parameters(_load_corpus(spark, data_dir))


def model_roundtrip(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict categories for unlabelled incidents using a saved and reloaded model."""
    incidents_df = read_incidents(spark, data_dir)
    model = publish_model(
        incidents_df, INCIDENT_KEY, Bayes(), resolve_output_dir(spark, output)
    )
    unlabelled_df = incidents_df.filter(F.isnull(LABEL_COL)).select(
        *INCIDENT_KEY, TEXT_COL
    )
    return predict(model, unlabelled_df).select(
        *INCIDENT_KEY, "predicted", "confidence"
    )


def nb_batch_size_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure naive Bayes accuracy when retrained on batches of 1,000, 5,000 and 25,000 rows."""
    return accuracy_by_batch_size(read_incidents(spark, data_dir), INCIDENT_KEY)


def batch_size_experiment(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Evaluate the three classifiers on batches of 1,000 to 25,000 rows and write a score sheet."""
    incidents_df = read_incidents(spark, data_dir)
    return compare_batch_sizes(
        incidents_df, INCIDENT_KEY, resolve_output_dir(spark, output)
    )


def sweep_lr_iterations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return logistic regression holdout metrics for max iterations of 0, 5, 10 and 15."""
    return sweep(_load_corpus(spark, data_dir), SWEEPS["lr_iterations"])


def sweep_lr_regularization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return logistic regression holdout metrics for regularization strengths from 0.1 to 1."""
    return sweep(_load_corpus(spark, data_dir), SWEEPS["lr_regularization"])


def sweep_nb_smoothing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return naive Bayes holdout metrics for smoothing values from 0 to 4."""
    return sweep(_load_corpus(spark, data_dir), SWEEPS["nb_smoothing"])


def sweep_rf_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return random forest holdout metrics for tree depths from 0 to 4."""
    return sweep(_load_corpus(spark, data_dir), SWEEPS["rf_depth"])


def sweep_rf_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return random forest holdout metrics for 10 to 90 trees."""
    return sweep(_load_corpus(spark, data_dir), SWEEPS["rf_trees"])


def compare_sweeps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare one hyperparameter sweep for each of the three classifiers, aligned by step."""
    return SweepResults(_load_corpus(spark, data_dir), *CURVES.values()).curves()


def cv_lr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune logistic regression regularization and max iterations by five-fold cross-validation."""
    return cross_validate(
        _load_corpus(spark, data_dir, n_folds=N_FOLDS), SEARCHES["lr"]
    )


def cv_rf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune the random forest's tree count and depth by five-fold cross-validation."""
    return cross_validate(
        _load_corpus(spark, data_dir, n_folds=N_FOLDS), SEARCHES["rf"]
    )
