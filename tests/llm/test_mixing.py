import random
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from blotter.llm import mixing
from blotter.llm.mixing import (
    MixConfig,
    apply_mix,
    apportion,
    extract_portions,
    cyclic_weights,
    plan_mix,
)
from blotter.storage import create_small_df
from tests.llm.corpora import make_edge_case_rows, generate_text, split_words, table
from tests.support import collect_sorted_tuples


def weights(spark, **weight_by_source):
    return create_small_df(
        spark, weight_by_source.items(), "source string, weight double"
    )


def sampled_totals_by_source(plan):
    totals = Counter()
    for row in plan:
        totals[row.source] += row.taken
    return totals


@pytest.mark.parametrize(
    "votes", [[53, 24, 23], [5, 5, 5, 5], [1_000, 0, *[1] * 30], [7]]
)
def test_apportion_matches_sequential_sainte_lague(spark, votes):
    seats, seats_by_total = [0] * len(votes), {}
    for total_seats in range(501):
        seats_by_total[total_seats] = list(seats)
        seats[
            max(range(len(votes)), key=lambda n: Fraction(votes[n], 2 * seats[n] + 1))
        ] += 1
    totals = [0, 1, 7, 8, 99, 500]
    actual_df = apportion(
        create_small_df(spark, enumerate(votes), "party int, votes long"),
        "votes",
        totals,
    )
    assert collect_sorted_tuples(actual_df) == [
        (n, v, [seats_by_total[t][n] for t in totals]) for n, v in enumerate(votes)
    ]


def test_excess_over_cap_is_redistributed_and_targets_are_met(spark):
    doc_counts = {"a": 10, "b": 70, "c": 900, "unweighted": 20}
    rows = [
        (source, generate_text(f"{source}{n}", 10))
        for source in doc_counts
        for n in range(doc_counts[source])
    ]
    rows = [(n, text, source) for n, (source, text) in enumerate(rows)]
    config = MixConfig(n_shards=4, block_words=25, min_blocks=0)
    weights_df = weights(spark, a=10, b=1, c=3, d=9)
    plan = plan_mix(table(spark, rows), weights_df, config).collect()
    targets = {"a": 300, "b": 2_100, "c": 7_600, "unweighted": 0}
    assert {row.source: row.target for row in plan} == pytest.approx(targets)
    assert sampled_totals_by_source(plan) == targets
    assert sum(row.taken % row.size > 0 for row in plan) <= 2
    assert max(row.taken for row in plan if row.source == "c") == 10

    quotas = Counter()
    for row in plan:
        for shard, first_word, n_words in row.portions:
            assert 0 <= first_word < first_word + n_words <= row.size
            quotas[row.source, shard] += n_words
    assert quotas == {
        (source, shard): targets[source] / 4 for source in "abc" for shard in range(4)
    }

    assert sorted(
        plan_mix(table(spark, rows, 7), weights_df, config).collect()
    ) == sorted(plan)


def test_mix_depends_on_seed_and_copies_whole_documents(spark):
    rng = random.Random(7)
    rows = [
        (n, generate_text(n, rng.randint(1, 30)), "ab"[n % 5 == 0]) for n in range(400)
    ]
    docs, samples = table(spark, rows), []
    for seed in (0, 1):
        plan_df = plan_mix(docs, weights(spark, a=1, b=1), MixConfig(seed=seed))
        copy_counts = Counter(collect_sorted_tuples(apply_mix(docs, plan_df)))
        expected = {
            rows[row.doc_id]: int(row.taken / row.size + 0.5)
            for row in plan_df.collect()
        }
        assert copy_counts == Counter(expected)
        assert {n for (*_, source), n in copy_counts.items() if source == "b"} == {2, 3}
        samples.append(copy_counts)
    assert samples[0] != samples[1]


def test_extracted_portions_match_planned_word_ranges(spark):
    docs = table(spark, make_edge_case_rows())
    plan_df = plan_mix(docs, cyclic_weights(docs, (5, 2, 1)), MixConfig(n_shards=7))
    texts = {
        (doc_id, len(split_words(text))): text
        for doc_id, text, _ in make_edge_case_rows()
    }
    expected = Counter()
    for row in plan_df.collect():
        words = split_words(texts[row.doc_id, row.size])
        for shard, start, n in row.portions:
            expected[
                row.doc_id, row.source, shard, start, n, *words[start : start + n]
            ] += 1
    conflicting_columns_df = docs.withColumns(
        dict.fromkeys(["key", "shard", "n_copies"], F.lit("mine"))
    )
    actual = extract_portions(conflicting_columns_df, plan_df).collect()
    assert Counter((*row[:-1], *split_words(row.text)) for row in actual) == expected
    assert extract_portions(docs.limit(0), plan_df.limit(0)).isEmpty()


def test_heavily_duplicated_row_is_spread_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(mixing, "LANE_COPIES", 10)
    rows = [(0, "the same again", "a")] * 300 + [
        (n, generate_text(n, 3), "a") for n in range(1, 20)
    ]
    docs = table(spark, rows)
    mixed_df = apply_mix(
        docs, plan_mix(docs, weights(spark, a=1), MixConfig(n_shards=1, block_words=3))
    )
    actual = mixed_df.withColumn("task", F.spark_partition_id()).collect()
    assert Counter(row[:3] for row in actual) == Counter(rows)
    assert max(Counter(row.task for row in actual).values()) < 150


def test_handles_edge_case_rows_and_null_source(spark):
    docs = table(spark, [*make_edge_case_rows(), (1, "", "Empty")])
    weights_df = cyclic_weights(docs, (5, 2, 1))
    assert collect_sorted_tuples(weights_df) == [
        (None, 5),
        ("Empty", 5),
        ("books", 2),
        ("web", 1),
    ]
    plan_df = plan_mix(docs, weights_df)
    plan = plan_df.collect()
    assert sorted(row.size for row in plan) == sorted(
        len(split_words(r.text)) for r in docs.collect()
    )
    assert all(0 <= row.taken <= 3 * row.size for row in plan)
    assert sampled_totals_by_source(plan) == pytest.approx(
        {row.source: row.target for row in plan}, rel=0.01
    )
    assert Counter(row.doc_id for row in apply_mix(docs, plan_df).collect())[9_005] == 6
