"""Test repeated byte and passage removal against a brute-force index of all sliding windows."""

import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from blotter.llm import anchors
from blotter.llm.repeated_bytes import SuffixSearch, remove_repeated_bytes
from blotter.llm.repeated_passages import (
    FactorSearch,
    ReferenceIndex,
    remove_repeated_passages,
)
from blotter.llm.suffix_array import concat_texts, permuted_lcp, suffix_array
from blotter.llm.texts import flatten
from tests.llm.corpora import (
    make_edge_case_rows,
    generate_text,
    replace_random_words,
    split_words,
    table,
)

SMALL_TEXTS = st.lists(st.text("abc", max_size=60), min_size=1, max_size=6)


def sliding_windows(symbols, size):
    return [symbols[i : i + size] for i in range(len(symbols) - size + 1)]


def runs(starts, size):
    merged = []
    for start in starts:
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], start + size)
        else:
            merged.append((start, start + size))
    return merged


def symbols_outside_spans(symbols, spans):
    bounds = [0, *(bound for span in spans for bound in span), len(symbols)]
    return [
        symbol
        for a, b in zip(bounds[::2], bounds[1::2], strict=True)
        for symbol in symbols[a:b]
    ]


def check_bytes(spark, rows, search):
    contents = [(text or "").encode() for _, text, *_ in rows]
    window_counts = Counter(
        hash(window)
        for content in contents
        for window in sliding_windows(content, search.window)
    )
    actual = remove_repeated_bytes(table(spark, rows), search).collect()
    assert Counter(row[:2] for row in actual) == Counter(row[:2] for row in rows)
    for row in actual:
        content = (row.text or "").encode()
        windows = enumerate(sliding_windows(content, search.window))
        spans = runs(
            (pos for pos, window in windows if window_counts[hash(window)] > 1),
            search.window,
        )
        assert [tuple(span) for span in row.removed] == spans
        assert list(row.kept_bytes) == symbols_outside_spans(content, spans)
        assert (row.n_bytes, row.n_removed) == (
            len(content),
            len(content) - len(row.kept_bytes),
        )


def check_passages(spark, rows, search):
    first_doc_ids = {}
    for doc_id, text, *_ in sorted(
        (row for row in rows if row[0] is not None), key=lambda r: r[0]
    ):
        for window in sliding_windows(tuple(split_words(text)), search.window):
            first_doc_ids.setdefault(hash(window), doc_id)
    actual = remove_repeated_passages(table(spark, rows), search).collect()
    assert Counter(row[:2] for row in actual) == Counter(row[:2] for row in rows)
    for row in actual:
        words = tuple(split_words(row.text))
        windows = enumerate(
            sliding_windows(words, search.window) if row.doc_id is not None else []
        )
        spans = runs(
            (
                pos
                for pos, window in windows
                if first_doc_ids[hash(window)] < row.doc_id
            ),
            search.window,
        )
        assert [tuple(span) for span in row.removed] == spans
        assert split_words(row.kept_text) == symbols_outside_spans(words, spans)
        assert (row.n_words, row.n_removed) == (
            len(words),
            sum(b - a for a, b in spans),
        )


def make_repetitive_corpus():
    rng = random.Random(3)
    base = generate_text(1, 400)
    passage = generate_text(2, 90)
    texts = [replace_random_words(base, rng, rng.randint(0, 6)) for _ in range(25)]
    texts += [
        f"{generate_text(10 + n, n)} {passage[rng.randrange(200) :]}\n{generate_text(-n, 30)}"
        for n in range(60)
    ]
    texts += [
        "a" * 399,
        "b" * 400,
        "c" * 401,
        "né " * 900,
        "né " * 60,
        base.replace(" ", " \t"),
    ]
    texts += [
        generate_text(7, 70) * 2,
        generate_text(8, 200)[:500],
        generate_text(8, 200)[300:],
        "x" + "é" * 200,
        "Ã" + "é" * 200,
    ]
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize(
    ("check", "search"),
    [(check_bytes, SuffixSearch(400)), (check_passages, FactorSearch(50))],
)
def test_production_window_sizes_on_repetitive_and_edge_case_rows(spark, check, search):
    check(spark, make_repetitive_corpus() + make_edge_case_rows(), search)


@pytest.mark.parametrize(
    ("check", "search"),
    [(check_bytes, SuffixSearch(64, 300)), (check_passages, FactorSearch(20, 400))],
)
def test_skewed_anchors_are_split_without_losing_matches(
    spark, many_partitions, check, search
):
    check(spark, make_repetitive_corpus(), search)


@given(SMALL_TEXTS)
@settings(deadline=None)
def test_suffix_array_is_sorted_and_lcp_stops_at_document_boundary(documents):
    shard = concat_texts(flatten(pa.array(documents)))
    text = shard.text.tolist()
    order = suffix_array(shard.text)
    assert order.tolist() == sorted(range(len(text)), key=lambda pos: text[pos:])
    predecessors, lcp = permuted_lcp(shard, order)
    for pos, prev_pos in enumerate(predecessors):
        assert lcp[pos] == min(
            len(os.path.commonprefix([text[pos:], text[prev_pos:]])), shard.room[pos]
        )


@pytest.mark.parametrize("n_symbols", [1, 2, 50, 100_000])
def test_suffix_array_is_sorted_for_long_texts_across_alphabet_sizes(n_symbols):
    chunk = np.random.default_rng(n_symbols).integers(1, n_symbols + 1, 20_000)
    text = np.concatenate([chunk, chunk[5_000:], [0]]).astype(np.uint32)
    order = suffix_array(text)
    rank = np.append(np.argsort(order), -1)
    keys = list(zip(text[order].tolist(), rank[order + 1].tolist(), strict=True))
    assert sorted(order.tolist()) == list(range(len(text))) and keys == sorted(keys)


@given(SMALL_TEXTS, st.integers(1, 12), st.integers(1, 12))
@settings(deadline=None)
def test_each_window_is_in_one_segment_and_equal_windows_share_an_anchor(
    documents, window_size, gram_size
):
    texts = flatten(pa.array([*documents, "abc" * 4]))
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(anchors, "_STRIDE", 17)
        segments = anchors.split_into_segments(
            texts, window_size, min(gram_size, window_size)
        )
    actual = [
        (row, window, anchor)
        for row, start, end, anchor, _ in zip(*segments, strict=True)
        for window in sliding_windows(
            texts.values[start:end].tobytes().decode(), window_size
        )
    ]
    expected = [
        (row, window)
        for row, text in enumerate([*documents, "abc" * 4])
        for window in sliding_windows(text, window_size)
    ]
    assert [entry[:2] for entry in actual] == expected
    assert len({entry[1:] for entry in actual}) == len(
        {window for _, window in expected}
    )


def test_finds_window_spanning_two_short_factors():
    block = concat_texts(flatten(pa.array(["abc", "bcde", "abcde"])))
    ids = np.arange(3)
    rounds = [
        zip(starts, lengths, strict=True)
        for _, starts, lengths in ReferenceIndex(block, ids).factors()
    ]
    last_doc_start = block.bounds[2]
    assert [
        (s - last_doc_start, n)
        for factors in rounds
        for s, n in factors
        if s >= last_doc_start
    ] == [(0, 3), (3, 2)]
    assert [
        (offsets - last_doc_start).tolist()
        for offsets in FactorSearch(4).find(block, ids)
    ] == [[1], [5]]


@given(
    st.lists(
        st.tuples(st.integers(0, 3), st.text("ab", min_size=1, max_size=30)), min_size=1
    )
)
@settings(deadline=None)
def test_factor_search_covers_exactly_the_windows_seen_in_earlier_documents(rows):
    ids, documents = zip(*rows, strict=True)
    block = concat_texts(flatten(pa.array(documents)))
    spans = zip(*FactorSearch(5).find(block, np.array(ids)), strict=True)
    expected = {
        block.bounds[row] + pos + offset
        for row, (doc_id, text) in enumerate(rows)
        for pos, window in enumerate(sliding_windows(text, 5))
        if any(
            window in other_text for other_id, other_text in rows if other_id < doc_id
        )
        for offset in range(5)
    }
    assert {pos for start, end in spans for pos in range(start, end)} == expected
