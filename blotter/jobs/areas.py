"""Cluster incident locations into geographic areas."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from blotter.operators.mini_batch import (
    SETTINGS,
    MiniBatchFit,
    cluster_points,
    cluster_sizes,
)
from blotter.storage import write_table


def tag_areas(
    reports: DataFrame,
    key_cols: Sequence[str],
    output: str,
    config: MiniBatchFit = MiniBatchFit(),
) -> DataFrame:
    """Write the clustered reports to ``tagged`` and a per-cluster summary to ``cluster_sizes``."""
    tagged = write_table(
        cluster_points(reports, key_cols, [config]).drop(*SETTINGS), output, "tagged"
    )
    write_table(cluster_sizes(tagged), output, "cluster_sizes")
    return tagged.drop("sq_distance")
