import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from blotter.llm.components import connected_components
from blotter.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    group_near_duplicates,
)
from blotter.llm.shingles import super_minhash
from blotter.llm.texts import GOLDEN, RaggedArray, mix64
from blotter.storage import create_small_df
from tests.llm.corpora import (
    ascii_lower,
    make_edge_case_rows,
    generate_text,
    replace_random_words,
    split_words,
    table,
)
from tests.support import collect_sorted_tuples


def reference_connected_components(nodes, edges):
    root = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b in edges if root[a] != root[b]]:
        for a, b in unmerged_edges:
            root[a] = root[b] = min(root[a], root[b])
    return root


def brute_force_deduplicate(rows):
    def extract_shingles(text):
        tokens = split_words(ascii_lower(text))
        return {
            tuple(tokens[i : i + 5])
            for i in range(max(len(tokens) - 4, min(len(tokens), 1)))
        }

    shingle_sets = [(doc_id, extract_shingles(text)) for doc_id, text, *_ in rows]
    candidates = [
        (doc_id, shingles)
        for doc_id, shingles in shingle_sets
        if shingles and doc_id is not None
    ]
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(candidates, 2)
        if 175 * len(a & b) >= 75 * (len(a) + len(b))
    ]
    root = reference_connected_components([doc_id for doc_id, _ in shingle_sets], edges)
    return Counter(
        (doc_id, len(shingles), root[doc_id], root[doc_id] == doc_id)
        for doc_id, shingles in shingle_sets
    )


def make_near_duplicate_corpus():
    """Generate copies above and below the threshold, chained edits and texts sharing a passage."""
    rng = random.Random(1)
    base = generate_text(1, 150)
    passage = generate_text(2, 100)
    texts = [replace_random_words(base, rng, rng.randint(0, 7)) for _ in range(150)]
    texts += [
        f"{passage} {generate_text(100 + n, rng.randint(8, 40))}" for n in range(100)
    ]
    mutated_text = generate_text(3, 100)
    texts += [
        mutated_text := replace_random_words(mutated_text, rng, 2) for _ in range(30)
    ]
    texts += [generate_text(500 + n, 60) for n in range(20)]
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize("tile_shingles", [500_000, 1_500])
def test_groups_match_brute_force(spark, many_partitions, tile_shingles):
    rows = make_near_duplicate_corpus()
    actual_df = group_near_duplicates(
        table(spark, rows), SimilarityConfig(tile_shingles=tile_shingles)
    )
    assert Counter(collect_sorted_tuples(actual_df)) == brute_force_deduplicate(rows)


def test_finds_pairs_across_tiles_of_oversized_bucket(spark):
    # With one single-slot band, nearly all texts share a bucket; only paired texts are 97% similar.
    passage = generate_text(4, 1_000)
    suffixes = [generate_text(n // 2, 20) + " twin" * (n % 2) for n in range(20, 100)]
    docs = table(
        spark, [(n, f"{passage} {suffix}") for n, suffix in enumerate(suffixes)]
    )
    untiled, tiled = (
        collect_sorted_tuples(
            group_near_duplicates(docs, SimilarityConfig(5, 97, 1, 1, size))
        )
        for size in (10**6, 8_000)
    )
    assert tiled == untiled
    assert sum(not is_kept for *_, is_kept in tiled) == 40


def test_handles_short_texts_exact_threshold_and_edge_case_rows(spark):
    rows = [
        (1, "One two"),
        (2, " one\tTWO\n"),
        (3, "one two three"),
        (4, "É"),
        (5, "é"),
        (6, "a b c d e f g h"),
        (7, "a b c d e f g"),
        (8, "a b c d e f"),
        *make_edge_case_rows(),
    ]
    actual = Counter(collect_sorted_tuples(group_near_duplicates(table(spark, rows))))
    assert actual == brute_force_deduplicate(rows)
    assert {
        (2, 1, 1, False),
        (5, 1, 5, True),
        (7, 3, 6, False),
        (8, 2, 8, True),
    } <= set(actual)


def test_keeps_one_row_per_group(spark):
    text = generate_text(5, 50)
    rows = [
        (3, text, "b"),
        (3, text, "a"),
        (4, text, "a"),
        (5, None, "a"),
        (None, text, "a"),
    ]
    deduplicated_df = drop_near_duplicates(table(spark, rows))
    assert collect_sorted_tuples(deduplicated_df) == [
        (None, text, "a"),
        (3, text, "a"),
        (5, None, "a"),
    ]


def test_components_are_merged_across_tasks(spark):
    rng = random.Random(2)
    edges = [(n, n + 1) for n in range(150)] + [(700, n) for n in range(500, 700)]
    edges += [
        (rng.randrange(1_000, 1_300), rng.randrange(1_000, 1_300)) for _ in range(200)
    ]
    actual_df = connected_components(
        create_small_df(spark, edges, "a long, b long"), links_per_task=100
    )
    assert dict(actual_df.collect()) == reference_connected_components(
        {n for edge in edges for n in edge}, edges
    )


def test_super_minhash_early_stopping_matches_full_permutations():
    elements = mix64(np.arange(1, 104, dtype=np.uint64))
    n_slots = 16
    offsets = np.array([0, 1, 1, 4, 103])
    for row, signature in enumerate(
        super_minhash(RaggedArray(elements, offsets), n_slots)
    ):
        expected = [2**64 - 1] * n_slots
        for element in elements[offsets[row] : offsets[row + 1]].tolist():
            order = list(range(n_slots))
            for rank in range(n_slots):
                random_bits = int(
                    mix64(
                        np.array([(element + (rank + 1) * GOLDEN) % 2**64], np.uint64)
                    )[0]
                )
                swap_index = rank + ((random_bits >> 40) * (n_slots - rank) >> 24)
                order[rank], order[swap_index] = order[swap_index], order[rank]
                expected[order[rank]] = min(
                    expected[order[rank]], (rank << 40) + random_bits % 2**40
                )
        assert signature.tolist() == expected


def test_super_minhash_is_unbiased_with_lower_variance_than_minhash():
    n_pairs, n_slots = 600, 128
    unions = mix64(np.arange(n_pairs * 40, dtype=np.uint64)).reshape(n_pairs, 40)
    a, b = (
        super_minhash(RaggedArray(subset.ravel(), np.arange(n_pairs + 1) * 30), n_slots)
        for subset in (unions[:, :30], unions[:, 10:])
    )
    estimates = (a == b).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.005)
    assert estimates.var() < 0.65 * 0.25 / n_slots


def test_deduplication_shuffles_documents_only_once(spark, many_partitions):
    rows = [
        (1, "a b c"),
        (1, "a b c"),
        (2, "A b c"),
        (2, "A b c"),
        (3, None),
        (None, "a b c"),
    ]
    deduplicated_df = drop_near_duplicates(
        spark.createDataFrame(rows, "doc_id long, text string")
    )
    assert (
        deduplicated_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("Exchange")
        == 1
    )
    assert collect_sorted_tuples(deduplicated_df) == [
        (None, "a b c"),
        (1, "a b c"),
        (3, None),
    ]
