"""Compare the three models across the runs recorded in score sheets."""

from pyspark.sql import DataFrame

from blotter.sources.score_sheets import parse_score_sheets
from blotter.storage import write_table


def compare_scores(sheets: DataFrame, output: str) -> DataFrame:
    """Write and return the ``scores`` table, partitioned by metric, with one column per model."""
    return write_table(
        parse_score_sheets(sheets), output, "scores", partition_by=["metric"]
    )
