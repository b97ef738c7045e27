"""Queries that ingest the raw inputs: the feed, CSV exports and score sheets."""

from pyspark.sql import DataFrame, SparkSession

from blotter.jobs.comparison import compare_scores
from blotter.jobs.ingest import ingest_export
from blotter.jobs.replay import replay_export
from blotter.schema import cast_to_schema
from blotter.sources import envelopes
from blotter.sources.exports import get_export_rejects
from blotter.sources.score_sheets import unpivot_score_sheets
from blotter.sources.tables import read_table
from blotter.storage import resolve_output_dir


def _read_feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feed_lines")


def decode_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the stored feed into typed, deduplicated records, mapping fields by name."""
    return envelopes.deduplicate_records(
        envelopes.decode_records(_read_feed_lines(spark, data_dir))
    )


def decode_envelopes_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode and deduplicate feed records, mapping fields by position, with float coordinates."""
    lines = _read_feed_lines(spark, data_dir).select("line_id", "payload")
    return envelopes.deduplicate_records(envelopes.decode_records_by_position(lines))


def feed_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return malformed feed lines with their rejection reason and payload length."""
    rejects = envelopes.rejected_lines(_read_feed_lines(spark, data_dir))
    length_expr = "bigint(coalesce(length(payload), 0)) AS n_chars"
    # Deduplicate last so that only the small set of rejected rows is shuffled.
    return rejects.selectExpr("line_id", "batch_id", "reason", length_expr).distinct()


def feed_field_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values and schema violations per batch and field."""
    return envelopes.field_quality(_read_feed_lines(spark, data_dir))


def conform_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast incidents to the schema, nulling invalid timestamps and non-finite coordinates."""
    return cast_to_schema(read_table(spark, data_dir, "incidents"))


def csv_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the CSV export into a typed table and quarantine malformed lines."""
    return ingest_export(
        read_table(spark, data_dir, "export_lines"), resolve_output_dir(spark, output)
    )


def csv_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return malformed export lines with their raw text and rejection reason."""
    return get_export_rejects(read_table(spark, data_dir, "export_lines"))


def export_to_feed(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the CSV export as a feed for replay, with 1,000 records per envelope."""
    lines = read_table(spark, data_dir, "export_lines")
    return replay_export(lines, ["line_id"], resolve_output_dir(spark, output))


def metrics_unpivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the score sheets to one row per sheet, run, model and metric."""
    return unpivot_score_sheets(read_table(spark, data_dir, "score_sheets"))


def metric_comparison(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compare the three models' accuracy, precision and recall for each run in the score sheets."""
    return compare_scores(
        read_table(spark, data_dir, "score_sheets"), resolve_output_dir(spark, output)
    )
