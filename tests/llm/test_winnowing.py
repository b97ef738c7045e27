import random
from functools import reduce

import pytest
from pyspark.sql import functions as F

from blotter.llm import winnowing
from blotter.llm.winnowing import WinnowingConfig, fingerprint, with_fingerprints
from blotter.storage import create_small_df
from tests.llm.corpora import make_edge_case_rows, generate_text, table


def brute_force_winnow(token_hashes, config):
    def hash_ngram(ngram):
        bits = reduce(
            lambda acc, x: (acc << 1 | acc >> 63) % 2**64 ^ x % 2**64, ngram, 0
        )
        return bits - (bits >> 63 << 64)

    if not token_hashes:
        return []
    hashes = [
        hash_ngram(token_hashes[n : n + config.gram])
        for n in range(max(len(token_hashes) - config.gram, 0) + 1)
    ]
    min_positions = {
        min(
            range(len(hashes))[start : start + config.window],
            key=lambda pos: (hashes[pos], -pos),
        )
        for start in range(max(len(hashes) - config.window, 0) + 1)
    }
    return [(pos, hashes[pos]) for pos in sorted(min_positions)]


@pytest.mark.parametrize(
    "sizes",
    [
        WinnowingConfig(),
        WinnowingConfig(1, 1),
        WinnowingConfig(2, 5),
        WinnowingConfig(20, 3),
    ],
)
def test_fingerprints_match_brute_force(spark, sizes):
    rng = random.Random(6)
    texts = [generate_text(n, n) for n in range(60)] + ["ko " * 40]
    texts += [" ".join(rng.choices(["ba", "ko"], k=80)) for _ in range(10)]
    token_hashes = F.expr(
        "transform(array_remove(split(text, ' '), ''), word -> xxhash64(word))"
    )
    fingerprinted_df = with_fingerprints(
        table(spark, enumerate(texts)), sizes
    ).withColumn("codes", token_hashes)
    for row in fingerprinted_df.collect():
        assert [tuple(entry) for entry in row.fingerprint] == brute_force_winnow(
            row.codes, sizes
        )


def test_always_finds_matches_of_guaranteed_length(spark):
    pairs = [
        (
            n,
            f"{'left ' * n}{generate_text(n, 12)} {generate_text(999, 30)}",
            f"uno dos {generate_text(n, 12).upper()}!",
        )
        for n in range(100)
    ]
    matches_col = winnowing.fingerprint_matches(
        fingerprint(F.col("a")), fingerprint(F.col("b"))
    )
    for n, matches in (
        create_small_df(spark, pairs, "n int, a string, b string")
        .select("n", matches_col)
        .collect()
    ):
        assert matches and all(
            match.position - n == match.other - 2 for match in matches
        )


def test_jaccard_similarity_reflects_text_overlap(spark):
    text = generate_text(1, 600)
    cjk_text = "".join(chr(0x4E00 + n * n % 2_003) for n in range(600))
    pairs = [
        (text, text.replace(" ", ", ")),
        (text, f"{generate_text(1, 300)} {generate_text(2, 300)}"),
        (text, generate_text(3, 600)),
        (cjk_text, cjk_text[1:]),
        (None, "?!"),
        (None, text),
    ]
    similarity = winnowing.jaccard_similarity(
        fingerprint(F.col("a")), fingerprint(F.col("b"))
    )
    actual = [
        row[0]
        for row in create_small_df(spark, pairs, "a string, b string")
        .select(similarity)
        .collect()
    ]
    assert actual == [
        1,
        pytest.approx(1 / 3, abs=0.07),
        0,
        pytest.approx(1, abs=0.02),
        1,
        0,
    ]


def test_edge_case_rows_are_fully_fingerprinted_without_python_udfs(spark):
    fingerprinted_df = with_fingerprints(table(spark, make_edge_case_rows()))
    assert (
        "Python" not in fingerprinted_df._jdf.queryExecution().executedPlan().toString()
    )
    last_entries = {
        row.doc_id: row.fingerprint[-1:] for row in fingerprinted_df.collect()
    }
    assert last_entries[9_000] == last_entries[9_001] == last_entries[9_002] == []
    assert last_entries[9_004][0].position >= 200_000 - 12
