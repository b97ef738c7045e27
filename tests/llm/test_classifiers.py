import random
from itertools import product

import numpy as np
import pytest

from blotter.llm.crf import LinearChainCRF, fit_crf
from blotter.llm.quality import drop_low_quality, score_quality, train_quality
from blotter.llm.toxicity import score_toxicity, train_toxicity
from blotter.llm.training import SampleLimits, draw_labelled_sample
from blotter.storage import create_small_df
from tests.llm.corpora import make_edge_case_rows, generate_text, table, words

# Synthetic placeholders for toxic terms. They have no real meaning.
TOXIC_STEMS = ["zorflak", "quibnax", "wexmung"]


def labels(spark, pairs):
    return create_small_df(
        spark, [(i, n, n) for i, n in pairs], "doc_id long, quality int, toxic int"
    )


def sentence(rng):
    return " ".join(words(rng, rng.randint(6, 30))).capitalize() + "."


def junk(rng):
    """Generate a deliberately low-quality line."""
    tokens = words(rng, rng.randint(6, 30))
    return rng.choice(
        [
            " | ".join(tokens),
            "!! ".join(tokens).upper(),
            " ".join(tokens[:1] * len(tokens)),
        ]
    )


def accuracy(scored_df, y_true):
    return np.mean(
        [(row.score >= 0.5) == y_true[row.doc_id] for row in scored_df.collect()]
    )


@pytest.fixture(scope="module")
def quality(spark):
    rng = random.Random(8)
    y_true = [int(n % 4 > 0) for n in range(600)]
    lines_by_doc = [
        [(sentence if is_good else junk)(rng) for _ in range(rng.randint(3, 8))]
        for is_good in y_true
    ]
    docs = table(
        spark,
        [
            (n, "\n".join([*lines, sentence(rng)]))
            for n, lines in enumerate(lines_by_doc)
        ],
    )
    return docs, y_true, train_quality(docs, labels(spark, enumerate(y_true[:400])))


@pytest.fixture(scope="module")
def toxicity(spark):
    rng = random.Random(9)
    y_true = [int(n % 5 == 0) for n in range(900)]
    rows = []
    for n, is_toxic in enumerate(y_true):
        tokens = words(rng, rng.randint(20, 200))
        for _ in range(is_toxic * (2 + len(tokens) // 50)):
            tokens.insert(
                rng.randrange(len(tokens)),
                rng.choice(TOXIC_STEMS) + rng.choice(["", "s", "ish"]),
            )
        rows.append((n, " ".join(tokens)))
    docs = table(spark, rows)
    return docs, y_true, train_toxicity(docs, labels(spark, enumerate(y_true[:600])))


def test_crf_marginals_match_brute_force():
    rng = np.random.default_rng(0)
    crf = LinearChainCRF(rng.normal(size=3), rng.normal(size=(2, 2)))
    features = rng.normal(size=(10, 3))
    start_mask = np.isin(np.arange(10), [0, 1, 8])
    paths = np.array(list(product((0, 1), repeat=10)))
    transition_scores = crf.transitions[paths[:, :-1], paths[:, 1:]] @ ~start_mask[1:]
    weights = np.exp(paths @ (features @ crf.weights) + transition_scores)
    actual = crf.marginals(features, start_mask)
    assert actual.ones == pytest.approx(weights @ paths / weights.sum())
    assert actual.log_partition == pytest.approx(np.log(weights.sum()))


def test_crf_learns_correlation_between_adjacent_labels():
    rng = np.random.default_rng(1)
    y_true = np.cumsum(rng.random(6_000) < 0.05) % 2
    features = np.column_stack([y_true + rng.normal(size=6_000), np.ones(6_000)])
    start_mask = np.arange(6_000) % 100 == 0
    crf = fit_crf(features[:4_000], y_true[:4_000], start_mask[:4_000])
    y_pred = crf.marginals(features[4_000:], start_mask[4_000:]).ones > 0.5
    assert (
        np.mean(y_pred == y_true[4_000:])
        > np.mean((features[:, 0] > 0.5) == y_true) + 0.12
    )


def test_quality_on_held_out_documents(quality):
    docs, y_true, model = quality
    assert accuracy(score_quality(docs.filter("doc_id >= 400"), model), y_true) >= 0.98
    assert drop_low_quality(docs, model).count() == pytest.approx(sum(y_true), abs=4)


def test_lines_are_scored_individually_and_weighted_by_length(spark, quality):
    rng = random.Random(10)
    lines = [junk(rng), junk(rng), junk(rng), sentence(rng)]
    (row,) = score_quality(
        table(spark, [(1, "\n \n".join(lines))]), quality[2]
    ).collect()
    assert [score > 0.5 for score in row.line_scores] == [False, False, False, True]
    lengths = [len(line.encode()) for line in lines]
    assert row.good_share == pytest.approx(np.average(row.line_scores, weights=lengths))


def test_toxicity_on_held_out_documents(toxicity):
    docs, y_true, model = toxicity
    assert accuracy(score_toxicity(docs.filter("doc_id >= 600"), model), y_true) >= 0.98


def test_detects_toxic_terms_at_end_of_text(spark, toxicity):
    clean_text = generate_text(11, 400)
    docs = table(
        spark,
        [(0, clean_text), (1, f"{clean_text} {' '.join(TOXIC_STEMS * 2).upper()}!")],
    )
    assert accuracy(score_toxicity(docs, toxicity[2]), [0, 1]) == 1


@pytest.mark.parametrize("score", [score_quality, score_toxicity])
def test_edge_case_scores_depend_only_on_text(spark, quality, toxicity, score):
    model = (quality if score is score_quality else toxicity)[2]
    single_partition, multi_partition = (
        score(table(spark, make_edge_case_rows(), n), model).collect() for n in (1, 7)
    )
    score_by_text = {row.text: row.score for row in single_partition}
    assert len(multi_partition) == len(make_edge_case_rows())
    assert all(
        0 <= row.score == score_by_text[row.text]
        for row in single_partition + multi_partition
    )
    assert (
        score_by_text[None] == score_by_text[""] == 0
        and max(score_by_text.values()) <= 1
    )


def test_training_returns_none_without_both_classes(spark):
    docs = table(spark, [(1, "Some words."), (2, "More words."), (3, None)])
    labels_df = labels(spark, [(1, 1), (2, None), (3, 0), (4, 0)])
    assert (
        train_quality(docs, labels_df) is None
        and train_toxicity(docs, labels_df) is None
    )
    assert sorted(row.score for row in score_quality(docs, None).collect()) == [0, 1, 1]
    assert {row.score for row in score_toxicity(docs, None).collect()} == {0}


@pytest.mark.parametrize("texts", [("Good words.", "bad bad"), ("?", "!"), (" ", "a")])
def test_training_handles_two_short_texts(spark, texts):
    docs = table(spark, enumerate(texts))
    labels_df = labels(spark, [(0, 1), (1, 0)])
    for train, score in (
        (train_quality, score_quality),
        (train_toxicity, score_toxicity),
    ):
        assert all(
            0 <= row.score <= 1 for row in score(docs, train(docs, labels_df)).collect()
        )


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    rows = [(n, generate_text(n // 2, 5 if n < 900 else 100)) for n in range(1_000)]
    labels_df = labels(spark, [(n, int(n >= 900)) for n in range(1_000)])
    limits = SampleLimits(20, 3_000)
    first, second = (
        draw_labelled_sample(table(spark, rows, n), labels_df, "toxic", limits)
        for n in (2, 5)
    )
    assert first.texts == second.texts and len(first.texts.unique()) == len(first.texts)
    assert np.sum(first.labels == 0) == 20
    assert (
        sum(
            len(text.encode())
            for text in first.texts.filter(first.labels == 1).tolist()
        )
        <= 3_000
    )
    assert np.bincount(first.labels, first.weights) == pytest.approx([450, 50])
