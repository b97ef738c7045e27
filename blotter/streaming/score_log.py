"""Maintain a log of model metrics per batch, handling predictions that arrive out of order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from blotter.operators.evaluation import (
    confusion,
    unpivot_metrics,
    compute_model_metrics,
)
from blotter.storage import cached, read_output, write_partitions
from blotter.streaming.triggers import Trigger, first_copies, on_each_trigger

GROUP_KEYS = ("batch_id", "model_name")
LOG_SCHEMA = (
    "batch_id bigint, model_name string, metric string, score double, n_rows bigint"
)
_CELL_SCHEMA = (
    "batch_id bigint, model_name string, label_code int, predicted_code int, n bigint"
)


def log_scores(
    predictions: DataFrame,
    output: str,
    interval: str | None = None,
    remember: str | None = None,
) -> StreamingQuery:
    """Incrementally update ``score_log``, which is partitioned by batch.

    Metrics are not additive, but confusion matrix counts are. Each trigger writes its own counts
    to ``confusion``, then recomputes metrics for the affected batches from all their counts.
    """

    def update_scores(trigger: Trigger) -> None:
        with cached(
            confusion(trigger.rows, GROUP_KEYS).repartition("batch_id")
        ) as new_counts:
            trigger_counts = new_counts.withColumn("trigger", F.lit(trigger.number))
            write_partitions(
                trigger_counts, output, "confusion", by=["batch_id", "trigger"]
            )
            affected_batches = new_counts.select("batch_id").distinct().collect()
        if not affected_batches:
            return
        reader = trigger.spark.read.schema(_CELL_SCHEMA).option(
            "basePath", f"{output}/confusion"
        )
        confusion_counts = reader.parquet(
            *[f"{output}/confusion/batch_id={row.batch_id}" for row in affected_batches]
        )
        scores = compute_model_metrics(
            confusion_counts.repartition("batch_id"), GROUP_KEYS
        ).withColumnRenamed("n", "n_rows")
        write_partitions(
            unpivot_metrics(scores, [*GROUP_KEYS, "n_rows"]), output, "score_log"
        )

    valid_predictions = predictions.select(
        "prediction_id", *GROUP_KEYS, "label_code", "predicted_code"
    ).dropna()
    deduplicated = first_copies(valid_predictions, ["prediction_id"], remember)
    return on_each_trigger(deduplicated, update_scores, output, interval)


def read_score_log(spark: SparkSession, output: str) -> DataFrame:
    """Read the current score log, with one row per batch, model and metric."""
    return read_output(spark, output, "score_log", LOG_SCHEMA)
