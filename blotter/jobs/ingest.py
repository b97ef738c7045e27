"""Ingest a CSV export."""

from pyspark.sql import DataFrame

from blotter.session import run_concurrently
from blotter.sources.exports import parse_export_records, get_export_rejects
from blotter.storage import write_table


def ingest_export(lines: DataFrame, output: str) -> DataFrame:
    """Write and return the typed ``incidents`` table. Malformed lines go to ``rejects``."""
    incidents, _ = run_concurrently(
        lines.sparkSession,
        lambda: write_table(parse_export_records(lines), output, "incidents"),
        lambda: write_table(get_export_rejects(lines), output, "rejects"),
    )
    return incidents
