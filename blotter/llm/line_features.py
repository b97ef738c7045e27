"""Extracts language-independent shape features from each line of a text."""

import string
from typing import NamedTuple

import numpy as np

from blotter.llm.texts import (
    RaggedArray,
    WordOffsets,
    find_words,
    hash_windows,
    hash_words,
    ascii_lower,
    mix64,
    bounds_to_row_indices,
    translate,
)

_LOWER, _UPPER, _DIGIT, _SPACE, _STOP, _PAUSE, _NON_ASCII, _SYMBOL = range(8)
# ASCII characters by class. Unlisted ASCII characters are symbols.
_CHARS_BY_CLASS = {
    _LOWER: string.ascii_lowercase,
    _UPPER: string.ascii_uppercase,
    _DIGIT: string.digits,
    _SPACE: string.whitespace,
    _STOP: ".!?",
    _PAUSE: ",;:'\"()-",
}
_CLASS_BY_BYTE = {
    ord(char): class_id for class_id, chars in _CHARS_BY_CLASS.items() for char in chars
}
_BYTE_CLASS_TABLE = bytes(
    _CLASS_BY_BYTE.get(byte, _SYMBOL) if byte < 128 else _NON_ASCII
    for byte in range(256)
)
_NOT_LINE_FEED = bytes(byte != ord("\n") for byte in range(256))


class LineFeatures(NamedTuple):
    """Features and byte lengths of non-blank lines. The lines of text i start at ``bounds[i]``."""

    features: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    @property
    def opens(self) -> np.ndarray:
        """Whether each line is the first of its text."""
        return np.isin(np.arange(len(self.lengths)), self.bounds)


def extract_line_features(texts: RaggedArray) -> LineFeatures:
    """Compute each line's length, byte-class and word-flag ratios, and first and last byte flags."""
    words = find_words(texts)
    lines = find_words(texts, _NOT_LINE_FEED)
    first, end = np.searchsorted(words.starts, [lines.starts, lines.ends])
    first, end = first[first < end], end[first < end]
    starts = words.starts[first]
    ends = words.ends[end - 1]
    n_words = end - first
    byte_classes = translate(texts.values, _BYTE_CLASS_TABLE)
    lengths = ends - starts
    words_by_line = WordOffsets(
        words.starts, words.ends, np.append(first, len(words.starts))
    )

    def compute_ratio(
        flags: np.ndarray, offsets: np.ndarray, totals: np.ndarray
    ) -> np.ndarray:
        return np.add.reduceat(flags, offsets, dtype=np.int32) / totals

    counted_classes = (_LOWER, _UPPER, _DIGIT, _STOP, _PAUSE, _NON_ASCII, _SYMBOL)
    features = [
        np.log(lengths),
        np.log(lengths / n_words),
        byte_classes[starts] == _UPPER,
        byte_classes[ends - 1] == _STOP,
        *(
            compute_ratio(byte_classes == class_id, starts, lengths)
            for class_id in counted_classes
        ),
        *(
            compute_ratio(flags, first, n_words)
            for flags in _word_flags(texts, byte_classes, words_by_line)
        ),
    ]
    return LineFeatures(
        np.column_stack(features), lengths, np.searchsorted(starts, texts.bounds)
    )


def _word_flags(
    texts: RaggedArray, byte_classes: np.ndarray, words: WordOffsets
) -> list[np.ndarray]:
    lengths = words.ends - words.starts
    line_indices = bounds_to_row_indices(words.bounds)
    hashes = mix64(hash_words(ascii_lower(texts), words) + line_indices.view(np.uint64))
    repeats_previous = np.zeros(len(hashes), bool)
    repeats_previous[1:] = hashes[1:] == hashes[:-1]
    return [
        lengths <= 3,
        lengths > 20,
        byte_classes[words.starts] == _UPPER,
        byte_classes[words.starts] == _SYMBOL,
        byte_classes[words.ends - 1] == _SYMBOL,
        byte_classes[words.ends - 1] == _STOP,
        repeats_previous,
        _duplicate_mask(hashes),
        _duplicate_mask(hash_windows(np.append(hashes, np.zeros(2, np.uint64)), 3)),
    ]


def _duplicate_mask(hashes: np.ndarray) -> np.ndarray:
    """Return a mask that flags all but one occurrence of each hash."""
    order = np.argsort(hashes)
    sorted_hashes = hashes[order]
    is_duplicate = np.zeros(len(hashes), bool)
    is_duplicate[order[1:][sorted_hashes[1:] == sorted_hashes[:-1]]] = True
    return is_duplicate
