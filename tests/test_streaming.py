"""Streams that are cut, stopped and resumed. All feed lines are made up for the tests."""

import random
from itertools import count
from pathlib import Path

import pytest
from blotter.sources.tables import stream_table
from blotter.streaming import feed
from tests.awkward_tables import envelope
from tests.support import add_parquet_file, read_rows, collect_sorted_tuples


@pytest.fixture
def arriving(awkward_dir, tmp_path):
    """Return a directory with the static tables, to which tests add streaming input files."""
    for table in ("incidents", "start_centres"):
        add_parquet_file(tmp_path, table, read_rows(awkward_dir, table))
    return str(tmp_path)


def delete_last_commit(output_dir):
    """Delete the last checkpoint commit to simulate a crash between writing and committing."""
    commits_dir = Path(output_dir, "checkpoint", "commits")
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


def line(line_id, batch_id, reports):
    return {"line_id": line_id, "batch_id": batch_id, "payload": envelope(reports)}


def test_drops_most_duplicates_before_state_store(spark, arriving, output):
    add_parquet_file(
        arriving, "feed_lines", [line(1, 1, [{}]), line(2, 1, [{}])] * 15_000
    )
    query = feed.ingest_feed(stream_table(spark, arriving, "feed_lines"), output)
    query.awaitTermination()
    assert feed.read_ingested(spark, output).count() == 2
    assert (
        query.recentProgress[0]
        .stateOperators[0]
        .customMetrics["numDroppedDuplicateRows"]
        < 10
    )


def test_ingest_with_bounded_state_deduplicates_and_keeps_rejects(
    spark, arriving, output
):
    duplicate_lines = [
        line(1, 1, [{"category": "THEFT"}]),
        {"line_id": 2, "batch_id": 1, "payload": "bad"},
    ]
    for batch in (
        duplicate_lines,
        [*duplicate_lines, line(3, 0, [{"category": "LATE"}])],
    ):
        add_parquet_file(arriving, "feed_lines", batch)
        stream_df = stream_table(spark, arriving, "feed_lines")
        feed.ingest_feed(stream_df, output, remember="1 hour").awaitTermination()
    assert collect_sorted_tuples(
        feed.read_ingested(spark, output).select("category")
    ) == [("LATE",), ("THEFT",)]
    rejects = spark.read.parquet(f"{output}/rejects").select("payload", "reason")
    assert collect_sorted_tuples(rejects) == [("bad", "bad_json")]
