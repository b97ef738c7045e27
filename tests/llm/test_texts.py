import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from blotter.llm import texts
from tests.llm.corpora import split_words

TEXTS = st.lists(st.none() | st.text("ab é\n\t\x00", max_size=90), max_size=6)


@given(TEXTS)
@settings(deadline=None)
def test_words_respect_document_boundaries_and_hash_without_collisions(documents):
    flat = texts.flatten(pa.array(["skipped", *documents], pa.string())[1:])
    word_spans = texts.find_words(flat)
    words = texts.take_bytes(
        flat.values, word_spans.starts, word_spans.ends
    ).to_pylist()
    assert words == [word.encode() for text in documents for word in split_words(text)]
    assert np.diff(word_spans.bounds).tolist() == [
        len(split_words(text)) for text in documents
    ]
    for codes in (
        texts.hash_words(flat, word_spans),
        texts.factorize_words(flat, word_spans),
    ):
        assert (
            len(set(zip(words, codes, strict=True)))
            == len(set(words))
            == len(set(codes))
        )


def test_long_word_hashes_include_last_byte():
    documents = pa.array(["a" * n + suffix for n in range(150) for suffix in "bc"])
    flat = texts.flatten(documents)
    assert len(set(texts.hash_words(flat, texts.find_words(flat)))) == len(documents)


@given(st.lists(st.integers(0, 255), max_size=40), st.integers(1, 20))
def test_window_hashes_match_polynomial_hash(symbols, window_size):
    expected = [
        sum(
            s * texts.GOLDEN**i
            for i, s in enumerate(reversed(symbols[start : start + window_size]))
        )
        % 2**64
        for start in range(len(symbols) - window_size + 1)
    ]
    assert (
        texts.hash_windows(np.array(symbols, np.uint8), window_size).tolist()
        == expected
    )


def test_rebatching_does_not_split_groups(monkeypatch):
    monkeypatch.setattr(texts, "SLICE_BYTES", 600)
    keys = [0, 0, 1, 2, 2, 2, 2, 2, 2, 2, 3, 4, 4]
    batches = pa.table({"key": keys, "text": ["x"] * len(keys)}).to_batches(4)
    keys_by_batch = [
        batch["key"].to_pylist()
        for batch in texts.rebatch_by_group(batches, "key", "text")
    ]
    assert sum(keys_by_batch, []) == keys
    assert (
        len(keys_by_batch) > 2
        and sum(len(set(batch_keys)) for batch_keys in keys_by_batch) == 5
    )
