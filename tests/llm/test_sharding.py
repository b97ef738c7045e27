import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from blotter.llm import queries
from blotter.llm.sharding import assign_shards, write_shards
from tests.llm.corpora import make_edge_case_rows, generate_text, table
from tests.support import collect_sorted_tuples


def validate_and_group_shards(sharded_df, rows, n_shards):
    """Check sizes, slots and that no row was lost, then return the rows grouped by shard."""
    actual = sharded_df.collect()
    shards = defaultdict(list)
    assert Counter(row[:2] for row in actual) == Counter(row[:2] for row in rows)
    for row in actual:
        assert (
            row.size == len((row.text or "").encode()) + 16
            and 0 <= row.shard < n_shards
        )
        shards[row.shard].append(row)
    for shard_rows in shards.values():
        assert sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
    return [shards[shard_id] for shard_id in range(n_shards)]


@pytest.mark.parametrize("part_bytes", [1 << 30, 9_000])
def test_shards_are_balanced_with_skewed_texts(spark, part_bytes):
    rng = random.Random(5)
    rows = [
        (n * 10**12, generate_text(n % 3 and n, rng.randint(1, 20) if n % 3 else 9))
        for n in range(3_000)
    ]
    sharded_df = assign_shards(table(spark, rows), 7, part_bytes=part_bytes)
    sizes = [
        sum(row.size for row in shard_rows)
        for shard_rows in validate_and_group_shards(sharded_df, rows, 7)
    ]
    mean_size = sum(sizes) / 7
    max_row_size = max(len(text.encode()) + 16 for _, text in rows)
    assert max(abs(size - mean_size) for size in sizes) <= max(
        0.005 * mean_size, max_row_size
    )
    assert collect_sorted_tuples(sharded_df) == collect_sorted_tuples(
        assign_shards(table(spark, rows, 5), 7, part_bytes=part_bytes)
    )


def test_duplicate_texts_share_a_shard_when_tolerance_allows(spark):
    rows = [(n, generate_text(n // 3, 10)) for n in range(900)]
    shards = validate_and_group_shards(
        assign_shards(table(spark, rows), 10, tolerance=0.05), rows, 10
    )
    assert sum(len({row.text for row in shard_rows}) for shard_rows in shards) == 300


@pytest.mark.parametrize("n_shards", [1, 40])
def test_edge_case_rows_and_more_shards_than_documents(spark, n_shards):
    validate_and_group_shards(
        assign_shards(table(spark, make_edge_case_rows()), n_shards),
        make_edge_case_rows(),
        n_shards,
    )


def test_documents_are_shuffled_once_and_written_in_order(spark, output):
    table(spark, [(n, generate_text(n, 10)) for n in range(200)]).write.parquet(
        f"{output}/documents"
    )
    sharded_df = assign_shards(spark.read.parquet(f"{output}/documents"), 4)
    assert (
        sharded_df._jdf.queryExecution().executedPlan().toString().count("Exchange")
        == 1
    )
    assert collect_sorted_tuples(
        write_shards(sharded_df, output)
    ) == collect_sorted_tuples(sharded_df)
    slots = [
        row.slot for row in spark.read.parquet(f"{output}/shards/shard=2").collect()
    ]
    assert slots == list(range(len(slots)))


def test_shard_report_does_not_shuffle_text_column(spark, output, capsys):
    rows = [(n, generate_text(n, 10)) for n in range(200)]
    table(spark, rows).write.parquet(f"{output}/documents.parquet")
    queries.shards(spark, output).explain("formatted")
    (columns,) = re.findall(
        r"^\(\d+\) Exchange\nInput.*", capsys.readouterr().out, re.MULTILINE
    )
    assert "doc_id#" in columns and "text#" not in columns


@pytest.mark.parametrize(
    "rows", [make_edge_case_rows(), []], ids=["odd rows", "no rows"]
)
def test_rows_are_ordered_by_hash_and_id_with_or_without_text_column(spark, rows):
    sharded_df = assign_shards(table(spark, rows), 3)
    assert sharded_df.columns == ["doc_id", "text", "source", "size", "shard", "slot"]
    full_rows = sharded_df.orderBy(
        F.expr("xxhash64(0, coalesce(text, ''))"), "doc_id", "slot"
    ).collect()
    pruned_rows = sharded_df.drop("text", "source").orderBy("shard", "slot").collect()
    assert len(pruned_rows) == len(rows)
    assert pruned_rows == [
        (row.doc_id, row.size, row.shard, row.slot) for row in full_rows
    ]
