"""Toxicity scoring that compares compressed sizes under toxic and ordinary zstd dictionaries.

Most words in a toxic document are ordinary. Two dictionaries trained on whole documents would
differ mainly by chance, and that noise would mask the few informative words. The toxic dictionary
is therefore trained on the stems that distinguish toxic documents and appended to the ordinary
one. A window's gain is the difference between its two compressed sizes. A document is scored by how
often its windows reach each of several gain thresholds, whose weights are calibrated on the labels.
"""

from functools import reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.tables import with_struct_fields
from blotter.llm.texts import (
    ALPHANUMERIC,
    RaggedArray,
    WordOffsets,
    lengths_to_bounds,
    find_words,
    flatten,
    hash_windows,
    hash_words,
    ascii_lower,
    mix64,
    bounds_to_row_indices,
    concat_ranges,
    run_starts,
    slices_by_size,
)
from blotter.llm.training import (
    LogisticModel,
    LabelledSample,
    SampleLimits,
    fit_logistic,
    draw_labelled_sample,
)

WINDOW_BYTES = 128
DICTIONARY_BYTES = 16 << 10
GAIN_THRESHOLDS = (1, 2, 3, 4, 6, 8)
# A stem is a word prefix with one of these lengths, including the spaces that pad the word.
STEM_BYTES = (6, 7, 8, 9, 10, 11, 12)
# Minimum toxic-to-ordinary frequency ratio and log-likelihood ratio required to select a stem.
MIN_LIFT, MIN_EVIDENCE = 8, 10
_MAX_STEMS = 1_000
_MAX_TRAINING_WINDOWS = 20_000
_DEDUP_HASHES = 4
_COMPRESSION_LEVEL = 5
_MIN_MATCH = min(STEM_BYTES)
# Appended to every window so that even short ones are compressible and have a meaningful size.
_PADDING = b"\x01" * 32


class EncodedTexts(NamedTuple):
    """Texts encoded for compression, with the offsets of their space-padded words."""

    texts: RaggedArray
    words: WordOffsets


class Dictionaries(NamedTuple):
    """The ordinary and toxic zstd dictionaries."""

    ordinary: bytes
    toxic: bytes

    def gains(self, column: pa.Array) -> RaggedArray:
        """Return the bytes saved by the toxic dictionary on each window of each text."""
        compress_ordinary, compress_toxic = (
            _build_compressor(content).compress for content in self
        )
        windows, bounds = _split_into_windows(_encode_texts(column))
        return RaggedArray(
            np.array(
                [len(compress_ordinary(w)) - len(compress_toxic(w)) for w in windows],
                int,
            ),
            bounds,
        )


class ToxicityModel(NamedTuple):
    """The compression dictionaries and the logistic model that weights the gain thresholds."""

    dictionaries: Dictionaries
    calibration: LogisticModel


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    bound: SampleLimits = SampleLimits(bytes=8 << 20),
) -> ToxicityModel | None:
    """Train a model on ``labels.toxic`` (1 is toxic). Return None if either class is missing."""
    return fit_toxicity(draw_labelled_sample(docs, labels, "toxic", bound))


def score_toxicity(docs: DataFrame, model: ToxicityModel | None) -> DataFrame:
    """Add ``score`` (0 to 1) and ``top_gain`` (the largest gain of any window, in bytes).

    Both depend only on the text, so ids may be null. A text without words scores 0, as does every
    text if ``model`` is None.
    """

    @F.arrow_udf("score double, top_gain long")
    def score(column: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [_score_texts(model, column[rows]) for rows in slices_by_size(column)]
        )

    return with_struct_fields(docs, score("text"))


def fit_toxicity(sample: LabelledSample) -> ToxicityModel | None:
    """Fit a model on an already collected sample. Return None if either class is missing."""
    if len(np.unique(sample.labels)) < 2:
        return None
    by_label = [
        _drop_near_duplicate_texts(sample.texts.filter(sample.labels == label))
        for label in (0, 1)
    ]
    ordinary, toxic = (
        [_encode_texts(texts[rows]) for rows in slices_by_size(texts)]
        for texts in by_label
    )
    stems = _find_toxic_stems(ordinary, toxic)
    windows = [window for batch in ordinary for window in _split_into_windows(batch)[0]]
    base_dict = _train_dictionary(windows[:: len(windows) // _MAX_TRAINING_WINDOWS + 1])
    # Train only on each stem's trailing bytes, so a word matching a shorter prefix gains nothing.
    stem_dict = _train_dictionary(
        [stem[-_MIN_MATCH:] + b"\x03\x03" for stem in stems] * 8
    ) + bytes(16)
    dictionaries = Dictionaries(
        base_dict + bytes(len(stem_dict)), base_dict + stem_dict
    )
    gains = (
        dictionaries.gains(sample.texts[rows]) for rows in slices_by_size(sample.texts)
    )
    features = np.vstack([_gain_features(batch) for batch in gains])
    return ToxicityModel(
        dictionaries, fit_logistic(features, sample.labels, sample.weights, 0.1)
    )


def _drop_near_duplicate_texts(column: pa.Array) -> pa.Array:
    """Drop most near-duplicates, whose shared rare words would be mistaken for toxic stems.

    A text is dropped if any of its MinHash values over five-word shingles matches an earlier text.
    """
    signatures = np.zeros((_DEDUP_HASHES, len(column)), np.uint64)
    for rows in slices_by_size(column):
        texts = flatten(column[rows])
        words = find_words(texts)
        shingles = hash_windows(
            np.append(hash_words(texts, words), np.zeros(5, np.uint64)), 5
        )
        for seed, minhashes in enumerate(signatures):
            minhashes[rows] = np.minimum.reduceat(
                mix64(shingles + seed + 1), words.bounds[:-1]
            )
    return column.take(
        reduce(
            np.intersect1d, (np.unique(minhashes, True)[1] for minhashes in signatures)
        )
    )


def _encode_texts(column: pa.Array) -> EncodedTexts:
    """Encode lowercased words as cumulative byte sums, so that matches require a common prefix."""
    texts = ascii_lower(flatten(column))
    words = find_words(texts, ALPHANUMERIC)
    lengths = words.ends - words.starts + 3
    offsets = lengths_to_bounds(lengths)
    starts, ends = offsets[:-1], offsets[1:]
    padded = texts.values.take(concat_ranges(words.starts - 2, lengths), mode="clip")
    padded[starts] = padded[starts + 1] = padded[ends - 1] = ord(" ")
    padded[starts[1:]] -= np.add.reduceat(padded, starts, dtype=np.uint8)[:-1]
    sums = np.cumsum(padded, dtype=np.uint8)
    return EncodedTexts(
        RaggedArray(sums, offsets[words.bounds]),
        WordOffsets(starts, ends, words.bounds),
    )


def _split_into_windows(encoded: EncodedTexts) -> tuple[list[bytes], np.ndarray]:
    """Return word-aligned windows of about ``WINDOW_BYTES`` and each text's first window index."""
    (values, bounds), words = encoded
    rows = bounds_to_row_indices(words.bounds)
    content = values.tobytes()
    starts = words.starts[
        run_starts(rows, (words.starts - bounds[rows]) // WINDOW_BYTES)
    ]
    windows = [
        content[a:b] + _PADDING for a, b in pairwise([*starts.tolist(), len(content)])
    ]
    return windows, np.searchsorted(starts, bounds)


def _find_toxic_stems(
    ordinary: list[EncodedTexts], toxic: list[EncodedTexts]
) -> list[bytes]:
    """Return stems overrepresented in toxic documents, by descending log-likelihood ratio."""
    n_ordinary, n_toxic = (
        1 + sum(len(b.words.starts) for b in batches) for batches in (ordinary, toxic)
    )
    expected_share = n_toxic / (n_toxic + n_ordinary)
    candidates = []
    for length in STEM_BYTES:
        stem_batches = [_extract_stems(batch, length) for batch in toxic]
        hashes, stem_bytes = (
            np.concatenate(column) for column in zip(*stem_batches, strict=True)
        )
        hashes, first_indices, toxic_counts = np.unique(
            hashes, return_index=True, return_counts=True
        )
        ordinary_hashes = np.sort(
            np.concatenate([_extract_stems(batch, length)[0] for batch in ordinary])
        )
        ordinary_counts = np.searchsorted(
            ordinary_hashes, hashes, "right"
        ) - np.searchsorted(ordinary_hashes, hashes)
        toxic_share = toxic_counts / (toxic_counts + ordinary_counts)
        llr = toxic_counts * np.log(toxic_share / expected_share)
        llr += ordinary_counts * np.log(
            np.maximum(1 - toxic_share, 1e-9) / (1 - expected_share)
        )
        is_toxic = (
            toxic_counts * n_ordinary >= MIN_LIFT * ordinary_counts * n_toxic
        ) & (llr >= MIN_EVIDENCE)
        candidates += zip(
            llr[is_toxic], map(bytes, stem_bytes[first_indices[is_toxic]]), strict=True
        )
    stems = []
    for _, stem in sorted(candidates, reverse=True):
        if len(stems) < _MAX_STEMS and not any(
            s[: len(stem)] == stem[: len(s)] for s in stems
        ):
            stems.append(stem)
    return stems


def _extract_stems(encoded: EncodedTexts, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes and bytes of stems of the given length, deduplicated by text and word.

    A stem either covers the whole padded word or is followed by a suffix, because the word without
    a suffix may be harmless.
    """
    texts, words = encoded
    suffix_lengths = words.ends - words.starts - length
    has_stem = (suffix_lengths == 0) | (suffix_lengths > 1)
    starts = words.starts[has_stem]
    rows = bounds_to_row_indices(words.bounds)[has_stem]
    hashes = hash_words(texts, WordOffsets(starts, starts + length, words.bounds))
    _, first_indices = np.unique(
        hash_words(texts, words)[has_stem] + rows.view(np.uint64), return_index=True
    )
    return (
        hashes[first_indices],
        texts.values[starts[first_indices, None] + np.arange(length)],
    )


def _train_dictionary(samples: list[bytes]) -> bytes:
    """Train a zstd dictionary, falling back to the concatenated samples if there are too few."""
    try:
        dictionary = zstandard.train_dictionary(
            DICTIONARY_BYTES, samples, k=256, d=6, level=_COMPRESSION_LEVEL
        )
    except zstandard.ZstdError:
        return b"".join(samples)[:DICTIONARY_BYTES]
    return dictionary.as_bytes()


def _build_compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    params = zstandard.ZstdCompressionParameters.from_level(
        _COMPRESSION_LEVEL,
        source_size=2 * WINDOW_BYTES,
        dict_size=len(dictionary),
        min_match=min(STEM_BYTES),
    )
    dict_data = zstandard.ZstdCompressionDict(dictionary)
    return zstandard.ZstdCompressor(dict_data=dict_data, compression_params=params)


def _gain_features(gains: RaggedArray) -> np.ndarray:
    """Build features from each text's total and per-window gain, in multiples of each threshold."""
    rows = bounds_to_row_indices(gains.bounds)
    n_windows = np.diff(gains.bounds)[:, None]
    counts = np.column_stack(
        [
            np.bincount(rows, gains.values.clip(0) // t, len(n_windows))
            for t in GAIN_THRESHOLDS
        ]
    )
    return np.hstack(
        [np.sqrt(counts / (n_windows + 1)), np.log1p(counts), np.log1p(n_windows)]
    )


def _score_texts(model: ToxicityModel | None, column: pa.Array) -> pa.Array:
    score = np.zeros(len(column))
    top_gain = np.zeros(len(column), np.int64)
    if model:
        gains = model.dictionaries.gains(column)
        score = model.calibration.probability(_gain_features(gains)) * (
            np.diff(gains.bounds) > 0
        )
        np.maximum.at(top_gain, bounds_to_row_indices(gains.bounds), gains.values)
    return pa.StructArray.from_arrays([score, top_gain], ["score", "top_gain"])
