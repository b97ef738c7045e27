"""Queries that evaluate logged predictions from previous models, per batch."""

from pyspark.sql import DataFrame, SparkSession

from blotter.operators import evaluation, relational
from blotter.operators.counting import distinct_values
from blotter.sources.score_sheets import METRICS
from blotter.sources.tables import read_table

KEY = ("prediction_id",)
RUN = ("batch_id", "model_name")
CODES = ("label_code", "predicted_code")


def _read_prediction_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "past_predictions")


def _read_deduplicated_predictions(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """Read the key and the given columns from the prediction log, dropping duplicate rows."""
    return _read_prediction_log(spark, data_dir).select(*KEY, *columns).distinct()


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count predictions by true and predicted class for each batch and model."""
    return evaluation.confusion(
        _read_deduplicated_predictions(spark, data_dir, *RUN, *CODES), RUN
    )


def multiclass_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy and weighted F1 for each batch and model."""
    metrics = evaluation.compute_model_metrics(confusion_matrix(spark, data_dir), RUN)
    return metrics.select(*RUN, "n", "accuracy", "weighted_f1")


def pair_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and F1 on the two most frequent classes, per batch and model."""
    return evaluation.compute_pair_metrics(confusion_matrix(spark, data_dir), RUN)


def one_vs_rest_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute one-vs-rest precision, recall and F1 for each batch, model and class."""
    return evaluation.class_scores(confusion_matrix(spark, data_dir), RUN)


def model_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the multiclass and class-pair metrics in one row per batch and model."""
    metrics = evaluation.compute_model_metrics(confusion_matrix(spark, data_dir), RUN)
    return metrics.select(*RUN, "n", "accuracy", "weighted_f1", *evaluation.PAIR_RATIOS)


def metrics_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each batch's accuracy, precision and recall by model, and include the batch size."""
    metrics = evaluation.compute_model_metrics(confusion_matrix(spark, data_dir), RUN)
    return evaluation.pivot_by_model(metrics, ["batch_id"], METRICS)


def prediction_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted class distribution for each batch and model."""
    return evaluation.prediction_shares(
        _read_deduplicated_predictions(spark, data_dir, *RUN, "predicted_code"), RUN
    )


def distinct_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct classes predicted by each model."""
    return distinct_values(
        _read_prediction_log(spark, data_dir), "model_name", "predicted_code"
    )


def filter_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return TP/TN/FP/FN outcomes and descriptions for the two most frequent classes."""
    predictions = _read_deduplicated_predictions(
        spark, data_dir, *RUN, "descript", "category", *CODES
    )
    return evaluation.pair_outcomes(predictions).drop(*CODES)


def top_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most confident predictions of the most frequent class, per batch and model."""
    top_k = evaluation.top_k_by_confidence(
        _read_prediction_log(spark, data_dir), KEY, RUN
    )
    return top_k.select(
        *RUN, "rank_no", *KEY, "descript", "category", "label_code", "confidence"
    )


def zip_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair logistic regression and naive Bayes predictions by position, in prediction ID order."""
    predictions = _read_deduplicated_predictions(spark, data_dir, "model_name", *CODES)
    lr_predictions = predictions.filter("model_name = 'lr'").selectExpr(
        "prediction_id AS lr_id", "label_code", "predicted_code AS lr_code"
    )
    nb_predictions = predictions.filter("model_name = 'nb'").selectExpr(
        "prediction_id AS nb_id", "predicted_code AS nb_code"
    )
    pairs = relational.zip_rows(lr_predictions, nb_predictions, ["lr_id"], ["nb_id"])
    return pairs.select("lr_id", "nb_id", "label_code", "lr_code", "nb_code")
