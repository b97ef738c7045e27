"""Queries that cluster incidents by location."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.jobs.areas import tag_areas
from blotter.jobs.study import CLUSTER_SWEEPS
from blotter.operators import mini_batch
from blotter.operators.centres import (
    Centre,
    area_table,
    is_point,
    measure_areas,
    read_centres,
    with_centre,
)
from blotter.operators.counting import count_by, with_share
from blotter.operators.kmeans import fit_areas, refine_areas
from blotter.operators.relational import repartition_small_scan
from blotter.schema import COORDINATES, INCIDENT_KEY
from blotter.sources.tables import read_incidents, read_table
from blotter.storage import resolve_output_dir


def _read_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_incidents(spark, data_dir).select(*INCIDENT_KEY, *COORDINATES)


def _read_initial_centres(spark: SparkSession, data_dir: str) -> list[Centre]:
    return read_centres(read_table(spark, data_dir, "start_centres"))


def _run_sweep(spark: SparkSession, data_dir: str, setting: str) -> DataFrame:
    configs = CLUSTER_SWEEPS[setting]
    clustered = mini_batch.cluster_points(
        repartition_small_scan(_read_points(spark, data_dir)), INCIDENT_KEY, configs
    )
    sizes = mini_batch.cluster_sizes(clustered)
    return sizes.select(setting, "cluster_id", "centre_x", "centre_y", "n", "n_points")


def cluster_incidents(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit 39 clusters with mini-batch k-means and write each incident's cluster assignment."""
    return tag_areas(
        _read_points(spark, data_dir), INCIDENT_KEY, resolve_output_dir(spark, output)
    )


def kmeans_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit k-means (k=39) on all points and return each non-empty cluster's centre, size and SSE."""
    clusters = [
        cluster for cluster in fit_areas(_read_points(spark, data_dir)) if cluster.n
    ]
    return area_table(spark, clusters).selectExpr(
        "int(centre_id) AS cluster_id",
        "x AS centre_x",
        "y AS centre_y",
        "n",
        f"{sum(cluster.n for cluster in clusters)}L AS n_points",
        "sse",
    )


def kmeans_refine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ten k-means iterations from the initial centres and return cluster centres and sizes."""
    clusters = refine_areas(
        _read_points(spark, data_dir), _read_initial_centres(spark, data_dir)
    )
    return area_table(spark, clusters).drop("sse")


def kmeans_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each incident's nearest initial centre and the squared distance to it."""
    assigned = with_centre(
        _read_points(spark, data_dir), _read_initial_centres(spark, data_dir)
    )
    return assigned.select(*INCIDENT_KEY, "centre_id", "sq_distance")


def cluster_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the incident count and sum of squared errors (SSE) for each initial centre."""
    clusters = measure_areas(
        _read_points(spark, data_dir), _read_initial_centres(spark, data_dir)
    )
    return area_table(spark, clusters).drop(*COORDINATES)


def cluster_category_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incidents by initial centre and category, with per-cluster and per-category shares."""
    centres = _read_initial_centres(spark, data_dir)
    is_eligible = is_point() & F.col("category").isNotNull() & F.lit(bool(centres))
    assigned = with_centre(read_incidents(spark, data_dir).filter(is_eligible), centres)
    counts = with_share(
        count_by(assigned, "centre_id", "category"), ["centre_id"], "area_share"
    )
    return with_share(counts, ["category"], "category_share")


def sweep_kmeans_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mini-batch k-means cluster sizes for k = 10, 20 and 30."""
    return _run_sweep(spark, data_dir, "k")


def sweep_kmeans_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mini-batch k-means cluster sizes for batch sizes 1 to 5."""
    return _run_sweep(spark, data_dir, "batch_size")


def sweep_kmeans_seed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mini-batch k-means cluster sizes for five random seeds."""
    return _run_sweep(spark, data_dir, "seed")
