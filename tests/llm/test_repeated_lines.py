import random
from collections import Counter
from functools import cache

import pytest
from pyspark.sql import functions as F

from blotter.llm import edit_distance
from blotter.llm.repeated_lines import LineMatchConfig, remove_repeated_lines
from blotter.storage import create_small_df
from tests.llm.corpora import make_edge_case_rows, generate_text, table


@cache
def distance(a, b, most):
    """Return the edit distance, capped at ``most + 1``, trying each edit at the first mismatch."""
    if a == b:
        return 0
    if most == 0 or abs(len(a) - len(b)) > most:
        return most + 1
    prefix_len = next(
        (n for n, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b))
    )
    a, b = a[prefix_len:], b[prefix_len:]
    return 1 + min(
        distance(x, y, most - 1) for x, y in ((a[1:], b[1:]), (a[1:], b), (a, b[1:]))
    )


def add_typos(text, rng, n_edits, alphabet="abcdefé😀 "):
    for _ in range(n_edits):
        pos = rng.randrange(len(text) + 1)
        text = (
            text[:pos]
            + rng.choice(["", rng.choice(alphabet)])
            + text[pos + rng.randint(0, 1) :]
        )
    return text


def check(spark, rows, config):
    def is_near_duplicate(a, b):
        meets_min_length = min(len(a), len(b)) >= config.min_length
        return (
            a == b or meets_min_length and distance(a, b, config.edits) <= config.edits
        )

    lines = {
        (doc_id, line_no, line)
        for doc_id, text, *_ in rows
        for line_no, line in enumerate((text or "").split("\n"))
        if doc_id is not None and line.strip(" \t\v\f\r")
    }
    actual = remove_repeated_lines(table(spark, rows), config).collect()
    assert Counter(row[:2] for row in actual) == Counter(row[:2] for row in rows)
    for row in actual:
        doc_lines = (row.text or "").split("\n")
        expected_removed = [
            line_no
            for line_no, line in enumerate(doc_lines)
            if (row.doc_id, line_no, line) in lines
            if any(
                other[:2] < (row.doc_id, line_no) and is_near_duplicate(line, other[2])
                for other in lines
            )
        ]
        assert [removal.line_no for removal in row.removed] == expected_removed
        assert (row.n_lines, row.n_removed) == (len(doc_lines), len(expected_removed))
        assert row.kept_text == "\n".join(
            line for n, line in enumerate(doc_lines) if n not in expected_removed
        )
        for line_no, *match_key, edits in row.removed:
            matched_lines = [
                other[2] for other in lines if list(other[:2]) == match_key
            ]
            assert match_key < [row.doc_id, line_no]
            assert edits in [
                distance(doc_lines[line_no], other, config.edits)
                for other in matched_lines
            ]


def make_typo_corpus():
    """Generate typo variants, numbered footers and lines that differ only in a short suffix."""
    rng = random.Random(4)
    base_lines = [generate_text(n, size) for n, size in enumerate((2, 3, 8, 40))]
    lines = [
        add_typos(rng.choice(base_lines), rng, rng.randint(0, 6)) for _ in range(300)
    ]
    lines += [f"Page {rng.randrange(10**5)} of the archive" for _ in range(150)]
    lines += [f"{base_lines[3]} {rng.randrange(16**4):x}" for _ in range(100)]
    lines += ["", " ", "yes", "yet", "yes"] * 4
    rng.shuffle(lines)
    return [(1_000 - i, "\n".join(lines[i : i + 6])) for i in range(0, len(lines), 6)]


def test_default_config_handles_typos_and_edge_case_rows(spark):
    long_text = generate_text("long", 200_000)
    check(
        spark,
        [
            *make_typo_corpus(),
            *make_edge_case_rows(),
            (9_100, f"x{long_text[:-9]}{long_text[-8:]}"),
        ],
        LineMatchConfig(),
    )


def test_oversized_buckets_do_not_miss_duplicates(spark, many_partitions):
    check(
        spark,
        make_typo_corpus(),
        LineMatchConfig(edits=3, min_length=4, bucket_lines=5),
    )


@pytest.mark.parametrize("edits", [0, 2, 4])
def test_edit_distance_and_filters_agree_with_brute_force(spark, edits):
    rng = random.Random(edits)
    texts = [
        "".join(rng.choices("abé", k=rng.choice([0, 1, 3, 9, 20, 90])))
        for _ in range(1_500)
    ]
    pairs = [
        (text, add_typos(text, rng, rng.randint(0, edits + 3), "ab😀"))
        for text in texts
    ]
    a, b = F.col("a"), F.col("b")
    index_keys = edit_distance.segment_keys(b, F.length(b), edits)
    actual_df = create_small_df(spark, pairs, "a string, b string").select(
        "*",
        edit_distance.bounded_distance(a, b, edits),
        F.arrays_overlap(
            edit_distance.probe_keys(a, F.length(a), edits, True), index_keys
        ),
        F.arrays_overlap(
            *[edit_distance.projection_keys(side, edits) for side in (a, b)]
        ),
        F.bit_count(edit_distance.parities(a).bitwiseXOR(edit_distance.parities(b)))
        <= 2 * edits,
    )
    for x, y, actual, *filter_results in actual_df.collect():
        expected = distance(x, y, edits)
        assert actual == (expected if expected <= edits else None)
        assert all(filter_results) or expected > edits or min(len(x), len(y)) <= edits
