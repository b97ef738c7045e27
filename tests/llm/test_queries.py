"""Tests for the queries and the corpus pipeline against the shared test tables."""

from collections import Counter

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from blotter.llm import __main__ as command_line
from blotter.llm import queries, queries_sql
from tests.llm.corpora import make_edge_case_rows, split_words
from tests.support import (
    assert_same_rows,
    collect_dicts,
    read_rows,
    collect_sorted_tuples,
)


def run_reference_sql(sql, documents, data_dir):
    connection = duckdb.connect()
    connection.register("documents", pa.Table.from_pylist(documents))
    connection.register("benchmark", pq.read_table(f"{data_dir}/benchmark.parquet"))
    result = connection.execute(sql)
    column_names = [column[0] for column in result.description]
    return [dict(zip(column_names, row, strict=True)) for row in result.fetchall()]


def make_data_dir(tmp_path, data_dir, **overrides):
    for name in ("documents", "labels", "benchmark"):
        table = pq.read_table(f"{data_dir}/{name}.parquet")
        if name in overrides:
            table = pa.Table.from_pylist(overrides[name], table.schema)
        pq.write_table(table, tmp_path / f"{name}.parquet")
    return str(tmp_path)


def ids(rows):
    return sorted(row["doc_id"] for row in rows)


@pytest.mark.parametrize(
    "name", ["near_duplicates", "repeated_bytes", "repeated_passages", "contamination"]
)
def test_query_matches_reference_sql(spark, small_dir, name):
    expected = run_reference_sql(
        getattr(queries_sql, name.upper()), read_rows(small_dir, "documents"), small_dir
    )
    assert_same_rows(collect_dicts(getattr(queries, name)(spark, small_dir)), expected)


@pytest.mark.parametrize(
    ("query", "label"), [(queries.quality, "quality"), (queries.toxicity, "toxic")]
)
def test_predicts_held_out_labels_without_leakage(
    spark, small_dir, tmp_path, query, label
):
    predictions = {row.doc_id: row for row in query(spark, small_dir).collect()}
    labels = read_rows(small_dir, "labels")
    held_out = [row for row in labels if predictions[row["doc_id"]].held_out]
    n_correct = sum(
        predictions[row["doc_id"]].predicted == row[label] for row in held_out
    )
    assert n_correct >= 0.97 * len(held_out)
    for row in held_out:
        row[label] = 1 - row[label]
    flipped_dir = make_data_dir(tmp_path, small_dir, labels=labels)
    assert collect_sorted_tuples(query(spark, flipped_dir)) == sorted(
        predictions.values()
    )


def test_each_pipeline_stage_consumes_previous_output(spark, small_dir, output):
    sharded = collect_dicts(corpus_pipeline.run(spark, small_dir, output))
    documents = read_rows(small_dir, "documents")
    *stage_outputs, _ = (
        pq.read_table(f"{output}/{name}").to_pylist()
        for name, _ in corpus_pipeline.STAGES
    )
    filtered, deduplicated, decontaminated, mixed = stage_outputs
    docs_by_id = {row["doc_id"]: row for row in documents}
    assert all(
        row == docs_by_id[row["doc_id"]] for rows in stage_outputs for row in rows
    )

    labels = read_rows(small_dir, "labels")
    passed_ids = set(ids(filtered))
    assert sum(
        row["quality"] == (row["doc_id"] in passed_ids) for row in labels
    ) >= 0.99 * len(labels)
    groups = run_reference_sql(queries_sql.NEAR_DUPLICATES, filtered, small_dir)
    assert (
        ids(deduplicated) == ids(row for row in groups if row["kept"]) != ids(filtered)
    )
    contamination = run_reference_sql(
        queries_sql.CONTAMINATION, deduplicated, small_dir
    )
    assert (
        ids(decontaminated)
        == ids(row for row in contamination if not row["contaminated"])
        != ids(deduplicated)
    )

    words_before, words_after = Counter(), Counter()
    for totals, rows in ((words_before, decontaminated), (words_after, mixed)):
        for row in rows:
            totals[row["source"]] += len(split_words(row["text"]))
    high_weight, mid_weight, low_weight = (
        [words_after[s] for s in sorted(words_before)[n::3]] for n in range(3)
    )
    assert min(high_weight) > max(mid_weight) and min(mid_weight) > max(low_weight)
    assert words_after.total() == pytest.approx(words_before.total(), rel=0.02)

    assert ids(sharded) == ids(mixed)
    shard_sizes = Counter(row["shard"] for row in sharded)
    expected_slots = {
        (shard, slot) for shard in range(40) for slot in range(shard_sizes[shard])
    }
    assert {(row["shard"], row["slot"]) for row in sharded} == expected_slots


@pytest.mark.parametrize("rows", [[], make_edge_case_rows()], ids=["empty", "odd"])
def test_pipeline_handles_empty_and_edge_case_tables(spark, tiny_dir, tmp_path, rows):
    documents = [
        dict(zip(("doc_id", "text", "source"), row, strict=True)) for row in rows
    ]
    sharded_df = corpus_pipeline.run(
        spark, make_data_dir(tmp_path, tiny_dir, documents=documents)
    )
    assert sharded_df.columns == [
        "doc_id",
        "text",
        "lang",
        "source",
        "n_chars",
        "size",
        "shard",
        "slot",
    ]
    actual = sharded_df.collect()
    assert bool(actual) == bool(rows) and all(split_words(row.text) for row in actual)


def test_cli_writes_query_result(spark, tiny_dir, output, monkeypatch):
    monkeypatch.setattr(command_line, "start_session", lambda: spark)
    command_line.main(["fingerprints", tiny_dir, output])
    written_rows = collect_dicts(spark.read.parquet(f"{output}/fingerprints"))
    assert ids(written_rows) == ids(read_rows(tiny_dir, "documents"))
