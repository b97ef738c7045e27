"""Batch and streaming readers for Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from blotter.storage import is_file

SCHEMAS = {
    "incidents": (
        "incident_id bigint, dates string, category string, descript string, day_of_week string, "
        "pd_district string, resolution string, address string, x double, y double"
    ),
    "feed_lines": "line_id bigint, batch_id bigint, sent_at timestamp_ntz, payload string",
    "export_lines": "line_id bigint, file_name string, raw_line string",
    "score_sheets": "sheet_id bigint, csv_text string",
    "past_predictions": (
        "prediction_id bigint, batch_id bigint, model_name string, descript string, "
        "category string, label_code int, predicted_code int, probability array<double>"
    ),
    "start_centres": "centre_id bigint, x double, y double",
}
# Sized so that a trigger takes minutes rather than hours on a large cluster.
TRIGGER_BYTES = 256 << 30


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table ``<data_dir>/<name>.parquet``, which may be a file or a directory."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_with_inferred_schema(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame:
    """Read a table with the schema inferred from its files instead of the expected schema."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the table of raw incident reports."""
    return read_table(spark, data_dir, "incidents")


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    max_bytes_per_trigger: int | None = None,
) -> DataFrame:
    """Read the same table as ``read_table``, but as a streaming file source.

    By default, a trigger processes all new files. Set ``max_bytes_per_trigger`` to split a backlog
    into micro-batches, so only one of them is reprocessed after a failure.
    """
    path = f"{data_dir}/{name}.parquet"
    if is_file(spark, path):
        # A streaming file source accepts a directory or a glob pattern, but not a single file path.
        path = f"{data_dir}/{{{name}}}.parquet"
    options = (
        {"maxBytesPerTrigger": max_bytes_per_trigger} if max_bytes_per_trigger else {}
    )
    return spark.readStream.schema(SCHEMAS[name]).options(**options).parquet(path)
