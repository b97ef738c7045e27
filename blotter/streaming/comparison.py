"""Run the model comparison job on the live feed, treating each trained batch as one run."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from blotter.jobs.comparison import compare_scores
from blotter.learning.classifiers import DEFAULT_CLASSIFIERS
from blotter.learning.corpus import LABEL_COL, TEXT_COL
from blotter.operators.evaluation import METRIC_COLUMNS
from blotter.operators.ranking import with_rank
from blotter.sources.score_sheets import METRICS, read_score_sheets, write_score_sheet
from blotter.storage import read_output, write_table
from blotter.streaming.batches import Batches, Lines, on_whole_batches
from blotter.streaming.classification import read_scores, store_models


def compare_runs(spark: SparkSession, output: str) -> None:
    """Export a streaming job's ``scores`` table as a ``score_sheet`` and compare its runs.

    The ``runs`` table maps each run to its batch. The comparison job writes to ``comparison``.
    """
    scores = read_scores(spark, output).filter("status = 'trained'")
    ranked_batches = with_rank(
        scores.select("batch_id").distinct(), ["batch_id"], "run_no"
    )
    runs = write_table(
        ranked_batches.selectExpr("int(run_no) AS run_no", "batch_id"), output, "runs"
    )
    metric_cols = {metric: F.col(METRIC_COLUMNS[metric]) for metric in METRICS}
    write_score_sheet(
        scores.join(runs, "batch_id").withColumns(metric_cols), output, "score_sheet"
    )
    compare_scores(
        read_score_sheets(spark, f"{output}/score_sheet"), f"{output}/comparison"
    )


def compare_feed(
    lines: Lines, output: str, interval: str | None = None
) -> StreamingQuery:
    """Train the three classifiers on every batch, and run ``compare_runs`` after every trigger."""

    def train_and_compare(batches: Batches) -> None:
        store_models(batches, DEFAULT_CLASSIFIERS)
        compare_runs(batches.trigger.spark, output)

    return on_whole_batches(
        lines, (LABEL_COL, TEXT_COL), train_and_compare, output, interval
    )


def read_comparison(spark: SparkSession, output: str) -> DataFrame:
    """Return one row per run and metric, with the run's batch ID and a column per model."""
    runs = read_output(spark, output, "runs", "run_no int, batch_id bigint")
    schema = "run_no int, metric string, lr double, nb double, rf double"
    return runs.join(read_output(spark, output, "comparison/scores", schema), "run_no")
