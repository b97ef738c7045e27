"""Receive the live feed and ingest it into the incidents table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from blotter.schema import TYPED_SCHEMA
from blotter.sources.envelopes import (
    LINE_KEY,
    decode_records,
    rejected_lines,
    with_envelope,
)
from blotter.storage import cached, read_output
from blotter.streaming.triggers import Trigger, first_copies, on_each_trigger, start

INCIDENT_SCHEMA = f"line_id bigint, record_key string, batch_id bigint, sent_at timestamp_ntz, {TYPED_SCHEMA}"


def read_lines(spark: SparkSession, source: str, **options: str) -> DataFrame:
    """Stream lines into ``value`` from a source such as ``socket``, ``text`` or ``kafka``."""
    stream = spark.readStream.format(source).options(**options).load()
    return stream.selectExpr("CAST(value AS string) AS value")


def receive_lines(
    stream: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Write raw lines to ``feed_lines.parquet``, the source table for all other streaming jobs.

    A socket can be read only once, by one job. The table can be replayed by any number of jobs,
    and its commit log exposes only complete batches. Each trigger produces one batch, whose ID is
    the trigger timestamp. Line IDs are random, so identical payloads remain distinct lines.
    """
    lines = stream.selectExpr(
        "xxhash64(uuid()) AS line_id",
        "unix_millis(current_timestamp()) AS batch_id",
        "CAST(NULL AS timestamp_ntz) AS sent_at",
        "value AS payload",
    )
    writer = lines.writeStream.format("parquet").option(
        "path", f"{output}/feed_lines.parquet"
    )
    return start(writer, output, interval)


def ingest_feed(
    lines: DataFrame,
    output: str,
    interval: str | None = None,
    remember: str | None = None,
) -> StreamingQuery:
    """Append the feed's records to ``incidents`` and its undecodable lines to ``rejects``.

    The result is independent of micro-batch boundaries, even when duplicate lines span triggers.
    """

    def write_micro_batch(trigger: Trigger) -> None:
        rejected_payload = F.when(F.isnull("envelope"), F.col("payload"))
        with cached(
            with_envelope(trigger.rows).withColumn("payload", rejected_payload)
        ) as parsed:
            trigger.append(decode_records(parsed), "incidents")
            trigger.append(rejected_lines(parsed), "rejects")

    return on_each_trigger(
        first_copies(lines, LINE_KEY, remember), write_micro_batch, output, interval
    )


def read_ingested(spark: SparkSession, output: str) -> DataFrame:
    """Read the incidents that ``ingest_feed`` has written so far."""
    return read_output(spark, output, "incidents", INCIDENT_SCHEMA)
