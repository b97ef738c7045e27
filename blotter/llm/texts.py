"""Vectorised operations on text batches as flat NumPy arrays, avoiding per-word Python loops."""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Approximate amount of text a task processes at a time, regardless of Spark's batch size.
SLICE_BYTES = 1 << 20
# Per-row overhead added to the text size, so that slices of tiny texts are also bounded.
ROW_BYTES = 256

# Lookup tables that map word bytes to 1 and delimiters to 0.
NOT_SPACE = bytes(byte not in b" \t\n\v\f\r" for byte in range(256))
ALPHANUMERIC = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN = 0x9E3779B97F4A7C15
_MIXERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
_LOW_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
_LONG_WORD = 64


class RaggedArray(NamedTuple):
    """Variable-length rows stored contiguously. Row i is ``values[bounds[i] : bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray


class WordOffsets(NamedTuple):
    """Word offsets into a flat byte buffer. The words of text i start at index ``bounds[i]``."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def flatten(texts: pa.Array | pa.ChunkedArray) -> RaggedArray:
    """Convert string or binary values to a ragged byte array. Nulls become empty rows."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    _, offsets, content = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    values = np.frombuffer(content or b"", np.uint8)[bounds[0] : bounds[-1]]
    return RaggedArray(values, bounds - bounds[0])


def slices_by_size(texts: pa.Array) -> list[slice]:
    """Return row slices of about ``SLICE_BYTES`` each, without splitting any text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + ROW_BYTES
    starts = run_starts((np.cumsum(sizes) - sizes) // SLICE_BYTES).tolist()
    return [slice(*endpoints) for endpoints in pairwise([*starts, len(texts)])]


def rebatch_by_size(
    batches: Iterable[pa.RecordBatch], text: str
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds about ``SLICE_BYTES`` of the column named by ``text``."""
    for batch in batches:
        yield from (batch[rows] for rows in slices_by_size(batch[text]))


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], key: str, text: str
) -> Iterator[pa.Table]:
    """Rebatch rows sorted by ``key`` like ``rebatch_by_size``, but without splitting a group."""
    buffered = None
    for batch in rebatch_by_size(batches, text):
        table = pa.Table.from_batches([batch])
        buffered = table if buffered is None else pa.concat_tables([buffered, table])
        if last_group_start := int(run_starts(buffered[key].to_numpy())[-1]):
            yield buffered[:last_group_start]
            buffered = buffered[last_group_start:]
    if buffered is not None:
        yield buffered


def translate(content: np.ndarray, table: bytes) -> np.ndarray:
    """Map each byte through a 256-entry lookup table."""
    return np.frombuffer(content.tobytes().translate(table), np.uint8)


def ascii_lower(texts: RaggedArray) -> RaggedArray:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return RaggedArray(
        np.frombuffer(texts.values.tobytes().lower(), np.uint8), texts.bounds
    )


def find_words(texts: RaggedArray, word_bytes: bytes = NOT_SPACE) -> WordOffsets:
    """Tokenise each text into maximal runs of word bytes and return their offsets."""
    in_word = translate(texts.values, word_bytes).view(bool)
    continues_word = np.zeros(len(in_word) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[texts.bounds] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    return WordOffsets(starts, ends, np.searchsorted(starts, texts.bounds))


def take_bytes(content: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Extract each ``[start, end)`` byte range into an Arrow binary array."""
    values = content[concat_ranges(starts, ends - starts)]
    buffers = [
        None,
        pa.py_buffer(lengths_to_bounds(ends - starts)),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(starts), buffers)


def factorize_words(texts: RaggedArray, words: WordOffsets) -> np.ndarray:
    """Dictionary-encode words as zero-based ids. The ids are not comparable across calls."""
    tokens = take_bytes(texts.values, words.starts, words.ends)
    return tokens.dictionary_encode().indices.to_numpy()


def hash_words(texts: RaggedArray, words: WordOffsets) -> np.ndarray:
    """Compute a 64-bit hash of each word that is deterministic across tasks."""
    packed = pack_uint64_windows(texts.values)
    lengths = words.ends - words.starts
    first_chunk = packed[words.starts] & _LOW_BYTES[np.minimum(lengths, 8)]
    hashes = mix64(first_chunk + lengths.view(np.uint64) * GOLDEN)
    active = np.flatnonzero(lengths > 8)
    for offset in range(8, _LONG_WORD, 8):
        remaining = lengths[active] - offset
        chunk = (
            packed[words.starts[active] + offset] & _LOW_BYTES[np.minimum(remaining, 8)]
        )
        hashes[active] = mix64(hashes[active] ^ chunk)
        active = active[remaining > 8]
    for i in active:
        hashes[i] = xxhash.xxh3_64_intdigest(
            texts.values[words.starts[i] : words.ends[i]]
        )
    return hashes


def hash_windows(symbols: np.ndarray, length: int) -> np.ndarray:
    """Compute a polynomial hash of each ``length``-symbol sliding window by recursive doubling."""
    if len(symbols) < length:
        return np.empty(0, np.uint64)
    if length == 1:
        return symbols.astype(np.uint64)
    half = length // 2
    half_hashes = hash_windows(symbols, half)
    hashes = half_hashes[:-half] * pow(GOLDEN, half, 1 << 64)
    hashes += half_hashes[half:]
    return hashes[:-1] * GOLDEN + symbols[length - 1 :] if length % 2 else hashes


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser, so each output bit depends on every input bit."""
    values = (values ^ (values >> 30)) * _MIXERS[0]
    values ^= values >> 27
    values *= _MIXERS[1]
    values ^= values >> 31
    return values


def digest_ranges(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Compute a 128-bit digest of each ``[start, end)`` range of values."""
    view = memoryview(values)
    ranges = zip(starts.tolist(), ends.tolist(), strict=True)
    return pa.array(
        [xxhash.xxh3_128_digest(view[start:end]) for start, end in ranges], pa.binary()
    )


def pack_uint64_windows(symbols: np.ndarray) -> np.ndarray:
    """Pack the eight bytes starting at each symbol into a little-endian uint64."""
    padded = np.concatenate([symbols, np.zeros(8, symbols.dtype)])
    return np.ndarray(len(symbols) + 1, "<u8", padded, strides=(symbols.itemsize,))


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to row boundary offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def bounds_to_row_indices(bounds: np.ndarray) -> np.ndarray:
    """Return the row index of every value in the flat array."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def row_indices_at(bounds: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the row index of each given position in the flat array."""
    return np.searchsorted(bounds, positions, "right") - 1


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    bounds = lengths_to_bounds(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows that are equal in all columns."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_start)


def merge_spans(
    rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sort spans of flat-array offsets and merge overlapping or adjacent ones within each row."""
    rows = np.sort(rows)
    starts = np.sort(starts)
    ends = np.sort(ends)
    is_boundary = np.ones(len(rows) + 1, bool)
    is_boundary[1:-1] = (ends[:-1] < starts[1:]) | (rows[:-1] != rows[1:])
    return rows[is_boundary[:-1]], starts[is_boundary[:-1]], ends[is_boundary[1:]]


def group_spans_by_row(
    bounds: np.ndarray, rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Group sorted spans into one list per row, making their flat-array offsets row-relative."""
    offsets = [
        (positions - bounds[rows]).astype(np.int32) for positions in (starts, ends)
    ]
    return group_values_by_row(
        pa.StructArray.from_arrays(offsets, ["start", "end"]), rows, len(bounds) - 1
    )


def group_values_by_row(values: pa.Array, rows: np.ndarray, n_rows: int) -> pa.Array:
    """Group values into one list per row. The values must be sorted by row index."""
    offsets = np.searchsorted(rows, np.arange(n_rows + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)
