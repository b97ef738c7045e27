"""Stream producer that converts CSV exports into a feed table to replay historical data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions.parsing import decimal_number
from blotter.operators.ranking import with_rank
from blotter.schema import COORDINATES, FIELDS
from blotter.session import run_concurrently
from blotter.sources.exports import (
    export_fields,
    get_export_rejects,
    filter_valid_lines,
)
from blotter.storage import write_table

ENVELOPE_RECORDS = 1_000


def replay_export(
    lines: DataFrame,
    order_by: Sequence[str],
    output: str,
    n_records: int = ENVELOPE_RECORDS,
) -> DataFrame:
    """Write JSON envelopes to the ``feed_lines`` table and malformed lines to ``rejects``.

    Each envelope is one line and one batch, so streaming jobs can use ``output`` as their input.
    """

    def write_feed() -> DataFrame:
        envelopes = pack_envelopes(lines, order_by, n_records)
        feed = envelopes.selectExpr(
            "*", "batch_id AS line_id", "CAST(NULL AS timestamp_ntz) AS sent_at"
        )
        return write_table(feed, output, "feed_lines.parquet").select(
            *envelopes.columns
        )

    envelopes, _ = run_concurrently(
        lines.sparkSession,
        write_feed,
        lambda: write_table(get_export_rejects(lines), output, "rejects"),
    )
    return envelopes


def pack_envelopes(
    lines: DataFrame, order_by: Sequence[str], n_records: int
) -> DataFrame:
    """Batch the valid lines, in order, into JSON envelopes with ``batch_id`` starting at 1.

    Text fields are unquoted but not parsed. Coordinates are parsed as numbers, or null if invalid.
    """
    ranked = with_rank(filter_valid_lines(lines), order_by, "position", start=0)
    batched = ranked.selectExpr(
        "* EXCEPT (position)",
        f"position DIV {n_records} + 1 AS batch_id",
        f"position % {n_records} AS key",
    )
    fields = [
        (
            decimal_number(F.col(column)) if column in COORDINATES else F.col(column)
        ).alias(name)
        for name, column in FIELDS.items()
    ]
    record_json = F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
    entries = F.collect_list(
        F.struct("key", F.format_string('"%d":%s', "key", record_json).alias("text"))
    )
    payload = F.concat(
        F.lit("{"), F.array_join(F.sort_array(entries)["text"], ","), F.lit("}")
    )
    # Range partitioning gives each output file a contiguous range of complete batches.
    return (
        export_fields(batched.repartitionByRange("batch_id"))
        .groupBy("batch_id")
        .agg(
            F.count("*").cast("int").alias("n_records"),
            F.min_by("line_id", "key").alias("first_line_id"),
            F.max_by("line_id", "key").alias("last_line_id"),
            payload.alias("payload"),
        )
    )
