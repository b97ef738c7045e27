"""Measure how batch size affects the performance of the three classifiers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.learning.batches import pooled_confusion
from blotter.learning.classifiers import DEFAULT_CLASSIFIERS
from blotter.operators.evaluation import METRIC_COLUMNS, compute_model_metrics
from blotter.sources.score_sheets import METRICS, write_score_sheet
from blotter.storage import write_table

BATCH_SIZES = (1_000, 2_500, 5_000, 12_500, 25_000)


def compare_batch_sizes(
    reports: DataFrame,
    key_cols: Sequence[str],
    output: str,
    batch_sizes: Sequence[int] = BATCH_SIZES,
) -> DataFrame:
    """Retrain the classifiers on every batch and aggregate their test results by batch size.

    Each run splits all reports, in key order, into batches of one size. The scores are written to
    ``runs`` and to a CSV ``score_sheet`` for the comparison job.
    """
    sizes = sorted(set(batch_sizes))
    model_names = [clf.name for clf in DEFAULT_CLASSIFIERS]
    confusion = pooled_confusion(reports, key_cols, sizes, DEFAULT_CLASSIFIERS).filter(
        "n > 0"
    )
    scores = compute_model_metrics(
        confusion, ["batch_size", "n_batches", "model_no"]
    ).select(
        F.array_position(F.lit(sizes), F.col("batch_size")).cast("int").alias("run_no"),
        "batch_size",
        "n_batches",
        F.lit(model_names)[F.col("model_no")].alias("model_name"),
        F.col("n").alias("n_test"),
        *[F.col(METRIC_COLUMNS[metric]).alias(metric) for metric in METRICS],
    )
    runs = write_table(scores, output, "runs")
    write_score_sheet(runs, output, "score_sheet")
    return runs
