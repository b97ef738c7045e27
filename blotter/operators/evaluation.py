"""Evaluation metrics for classifiers.

Predictions have a true ``label_code`` and a ``predicted_code``, where 0 is the most frequent
training class and 1 the next. They are scanned once to build a confusion matrix. All metrics are
derived from that matrix, for any number of batches and models at a time.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions.parsing import finite
from blotter.operators.counting import count_by, with_share
from blotter.operators.ranking import top_ranked_per_group
from blotter.schema import MODEL_NAMES

# Maps the metric names used in logs and score sheets to ``compute_model_metrics`` columns.
METRIC_COLUMNS = {
    "accuracy": "accuracy",
    "weighted_f1": "weighted_f1",
    "precision": "pair_precision",
    "recall": "pair_recall",
}
PAIR_RATIOS = {
    "pair_precision": "try_divide(tp, tp + fp)",
    "pair_recall": "try_divide(tp, tp + fn)",
    "pair_f1": "try_divide(tp, tp + (fp + fn) / 2)",
}


def confusion(
    predictions_df: DataFrame, by: Sequence[str] = (), weight_col: str | None = None
) -> DataFrame:
    """Return the prediction count ``n`` per true and predicted class, excluding null codes."""
    valid_df = predictions_df.filter(
        "label_code IS NOT NULL AND predicted_code IS NOT NULL"
    )
    n = F.sum(weight_col) if weight_col else F.count("*")
    return valid_df.groupBy(*by, "label_code", "predicted_code").agg(n.alias("n"))


def class_scores(confusion_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute one-vs-rest precision, recall and F1 for each class from a confusion matrix."""
    return _class_totals(confusion_df, by, {}).selectExpr(
        "*",
        "try_divide(n_correct, n_predicted) AS class_precision",
        "try_divide(n_correct, n_true) AS class_recall",
        "2 * n_correct / (n_true + n_predicted) AS class_f1",
    )


def compute_pair_metrics(
    confusion_df: DataFrame,
    by: Sequence[str] = (),
    positive: int = 1,
    negative: int = 0,
) -> DataFrame:
    """Compute TP, TN, FP, FN, precision, recall and F1 for a pair of classes. 0/0 yields null."""
    count_exprs = [
        F.expr(f"sum(if({condition}, n, 0))").alias(outcome)
        for outcome, condition in _outcome_conditions(positive, negative).items()
    ]
    return _with_pair_ratios(confusion_df.groupBy(*by).agg(*count_exprs))


def compute_model_metrics(confusion_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``n``, ``accuracy``, ``weighted_f1`` and pair metrics from a confusion matrix.

    Pair metrics cover the two most frequent classes. Weighted F1 is the mean of the per-class F1
    scores, weighted by support (the number of true rows).
    """
    outcomes = _outcome_conditions(positive=1, negative=0)
    weighted_f1 = (
        "try_divide(sum(2 * n_correct / (n_true + n_predicted) * n_true), sum(n_true))"
    )
    totals_df = (
        _class_totals(confusion_df, by, outcomes)
        .groupBy(*by)
        .agg(
            F.sum("n_true").alias("n"),
            F.expr("try_divide(sum(n_correct), sum(n_true))").alias("accuracy"),
            F.expr(weighted_f1).alias("weighted_f1"),
            *[F.sum(outcome).alias(outcome) for outcome in outcomes],
        )
    )
    return _with_pair_ratios(totals_df)


def unpivot_metrics(metrics_df: DataFrame, id_cols: Sequence[str]) -> DataFrame:
    """Unpivot ``compute_model_metrics`` output to one ``metric`` name and ``score`` per row."""
    metric_cols = [
        F.col(column).alias(metric) for metric, column in METRIC_COLUMNS.items()
    ]
    return metrics_df.unpivot(list(id_cols), metric_cols, "metric", "score")


def pivot_by_model(
    metrics_df: DataFrame, by: Sequence[str], metrics: Sequence[str]
) -> DataFrame:
    """Pivot scores to one row per group and metric, with a column for each model.

    ``n_test`` is the largest test set size among the models.
    """
    long_df = unpivot_metrics(metrics_df, [*by, "model_name", "n"]).filter(
        F.col("metric").isin(*metrics) & F.col("model_name").isin(*MODEL_NAMES)
    )
    model_cols = [
        F.max(F.when(F.col("model_name") == name, F.col("score"))).alias(name)
        for name in MODEL_NAMES
    ]
    return long_df.groupBy(*by, "metric").agg(F.max("n").alias("n_test"), *model_cols)


def prediction_shares(predictions_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return each predicted class's count and its share of the group's predictions."""
    valid_df = predictions_df.filter("predicted_code IS NOT NULL")
    return with_share(count_by(valid_df, *by, "predicted_code"), by)


def pair_outcomes(
    predictions_df: DataFrame, positive: int = 1, negative: int = 0
) -> DataFrame:
    """Filter predictions to a pair of classes and add their ``outcome``: tp, tn, fp or fn."""
    pair = [positive, negative]
    cases = " ".join(
        f"WHEN {cond} THEN '{name}'"
        for name, cond in _outcome_conditions(*pair).items()
    )
    pair_df = predictions_df.filter(
        F.col("label_code").isin(pair) & F.col("predicted_code").isin(pair)
    )
    return pair_df.withColumn("outcome", F.expr(f"CASE {cases} END"))


def top_k_by_confidence(
    predictions_df: DataFrame,
    key_cols: Sequence[str],
    by: Sequence[str],
    code: int = 0,
    k: int = 10,
) -> DataFrame:
    """Return each group's top ``k`` predictions of one class, by that class's ``probability``."""
    candidates_df = (
        predictions_df.filter(F.col("predicted_code") == code)
        .withColumn("confidence", finite(F.get("probability", code)))
        .dropna(subset="confidence")
        .drop("probability")
    )
    return top_ranked_per_group(candidates_df, [F.desc("confidence"), *key_cols], k, by)


def _outcome_conditions(positive: int, negative: int) -> dict[str, str]:
    codes_by_outcome = {
        "tp": (positive, positive),
        "tn": (negative, negative),
        "fp": (negative, positive),
        "fn": (positive, negative),
    }
    return {
        outcome: f"label_code = {label} AND predicted_code = {predicted}"
        for outcome, (label, predicted) in codes_by_outcome.items()
    }


def _with_pair_ratios(counts_df: DataFrame) -> DataFrame:
    return counts_df.withColumns(
        {name: F.expr(ratio) for name, ratio in PAIR_RATIOS.items()}
    )


def _class_totals(
    confusion_df: DataFrame, by: Sequence[str], extra_conditions: Mapping[str, str]
) -> DataFrame:
    """Aggregate a confusion matrix by class, counting each cell for its true and predicted class.

    ``extra_conditions`` maps additional count columns to SQL predicates on the cells. Matching
    cells count towards their true class.
    """
    stacked_df = confusion_df.selectExpr(
        "*",
        "stack(2, true, label_code, false, predicted_code) AS (is_true, class_code)",
    )
    conditions = {
        "n_true": "is_true",
        "n_predicted": "NOT is_true",
        "n_correct": "is_true AND label_code = predicted_code",
        **{name: f"is_true AND {cond}" for name, cond in extra_conditions.items()},
    }
    return stacked_df.groupBy(*by, "class_code").agg(
        *[
            F.expr(f"sum(if({cond}, n, 0))").alias(name)
            for name, cond in conditions.items()
        ]
    )
