"""Executor-side helpers for near-duplicate detection: shingling, signatures and exact overlaps."""

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from blotter.llm.components import union_find
from blotter.llm.texts import (
    GOLDEN,
    RaggedArray,
    lengths_to_bounds,
    find_words,
    hash_windows,
    hash_words,
    ascii_lower,
    mix64,
    factorize_words,
    bounds_to_row_indices,
    concat_ranges,
    run_starts,
)

_UNSET = np.iinfo(np.uint64).max
_FRACTION_BITS = 40
# Maximum number of cells of the document-shingle matrix held in memory at once.
_TABLE_CELLS = 1 << 22


class _Shuffles(NamedTuple):
    """In-progress Fisher-Yates shuffles at offsets ``starts``. Entries store slot XOR position."""

    places: np.ndarray
    starts: np.ndarray

    def swap(self, rank: int, positions: np.ndarray) -> np.ndarray:
        """Return the slot at each drawn position and replace it with the slot at ``rank``."""
        slots = self.places[self.starts + positions] ^ positions
        self.places[self.starts + positions] = (
            self.places[self.starts + rank] ^ rank ^ positions
        )
        return slots

    def pick(self, mask: np.ndarray) -> "_Shuffles":
        """Return the shuffles selected by ``mask``."""
        return self._replace(starts=self.starts[mask])


def hashed_shingle_sets(texts: RaggedArray, shingle_size: int) -> RaggedArray:
    """Return the distinct shingles of each text as sorted 64-bit hashes."""
    texts = ascii_lower(texts)
    words = find_words(texts)
    padded, starts = _pad_words(hash_words(texts, words), words.bounds, shingle_size)
    return _deduplicate_per_row(
        hash_windows(padded, shingle_size)[starts.values], starts.bounds
    )


def exact_shingle_sets(texts: RaggedArray, shingle_size: int) -> RaggedArray:
    """Return the distinct shingles of each text as sorted, collision-free integer ids."""
    texts = ascii_lower(texts)
    words = find_words(texts)
    padded, starts = _pad_words(
        factorize_words(texts, words) + 1, words.bounds, shingle_size
    )
    word_ids = np.column_stack(
        [padded[starts.values + offset] for offset in range(shingle_size)]
    )
    shingle_type = pa.binary(shingle_size * word_ids.itemsize)
    shingles = pa.Array.from_buffers(
        shingle_type, len(word_ids), [None, pa.py_buffer(word_ids.ravel())]
    )
    return _deduplicate_per_row(
        shingles.dictionary_encode().indices.to_numpy().copy(), starts.bounds
    )


def super_minhash(sets: RaggedArray, n_slots: int) -> np.ndarray:
    """Compute each set's SuperMinHash signature (Ertl, 2017) as a row of ``n_slots`` values.

    Each element generates its own permutation of the slots and assigns the slot at rank j the value
    j plus a random fraction. Each slot keeps its minimum. Because an element has only one value per
    rank, the minima come from more distinct elements than in MinHash, which reduces the variance of
    estimates. Ranks are processed in ascending order, so a set stops once all its slots are filled.
    """
    signatures = np.full((len(sets.bounds) - 1, n_slots), _UNSET)
    elements = sets.values
    set_indices = bounds_to_row_indices(sets.bounds)
    shuffles = None
    for rank in range(n_slots):
        random_bits = mix64(elements + (rank + 1) * GOLDEN % (1 << 64))
        offsets = (random_bits >> _FRACTION_BITS) * (n_slots - rank) >> (
            64 - _FRACTION_BITS
        )
        positions = rank + offsets.view(np.int64)
        slots = shuffles.swap(rank, positions) if rank else positions
        hash_values = random_bits & ((1 << _FRACTION_BITS) - 1) | (
            rank << _FRACTION_BITS
        )
        np.minimum.at(
            signatures.reshape(-1), set_indices * n_slots + slots, hash_values
        )
        is_active = (signatures.max(axis=1) == _UNSET)[set_indices]
        elements = elements[is_active]
        set_indices = set_indices[is_active]
        if not len(elements):
            break
        # Large sets finish after the first rank, so their shuffle state is never allocated.
        shuffles = (
            shuffles.pick(is_active)
            if rank
            else _init_shuffles(positions[is_active], n_slots)
        )
    return signatures


def band_keys(signatures: np.ndarray, n_bands: int) -> np.ndarray:
    """Hash each LSH band of each signature together with its band index."""
    keys = np.arange(n_bands, dtype=np.uint64) * GOLDEN
    for slots in np.split(signatures, signatures.shape[1] // n_bands, axis=1):
        keys = mix64(keys ^ slots)
    return keys.view(np.int64)


def group_similar(sets: RaggedArray, threshold_pct: int) -> np.ndarray:
    """Label each set with the smallest index in its connected component.

    Two sets are linked if their Jaccard similarity is at least ``threshold_pct`` percent.
    """
    sizes = np.diff(sets.bounds)
    set_indices = bounds_to_row_indices(sets.bounds)
    _, element_ids, frequencies = np.unique(
        sets.values, return_inverse=True, return_counts=True
    )
    is_shared = frequencies[element_ids] > 1
    is_candidate = 100 * np.bincount(
        set_indices[is_shared], minlength=len(sizes)
    ) >= threshold_pct * np.maximum(sizes, 1)
    element_mask = is_shared & is_candidate[set_indices]
    if not element_mask.any():
        return np.arange(len(sizes))
    rows = np.cumsum(is_candidate) - 1
    columns = np.cumsum(frequencies > 1) - 1
    overlaps = _pairwise_overlap_counts(
        rows[set_indices[element_mask]], columns[element_ids[element_mask]]
    )
    candidates = np.flatnonzero(is_candidate)
    is_similar = (100 + threshold_pct) * overlaps >= threshold_pct * np.add.outer(
        sizes[candidates], sizes[candidates]
    )
    left, right = np.nonzero(np.triu(is_similar, 1))
    return union_find(len(sizes), candidates[left], candidates[right])


def _init_shuffles(first_slots: np.ndarray, n_slots: int) -> _Shuffles:
    state = np.zeros(len(first_slots) * n_slots, np.min_scalar_type(n_slots))
    shuffles = _Shuffles(state, np.arange(len(first_slots)) * n_slots)
    shuffles.swap(0, first_slots)
    return shuffles


def _pairwise_overlap_counts(rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Count the columns shared by each pair of rows of a binary matrix in coordinate format."""
    n_rows = rows.max() + 1
    n_columns = columns.max() + 1
    chunk_width = min(n_columns, max(1, _TABLE_CELLS // n_rows))
    overlaps = np.zeros((n_rows, n_rows))
    for start in range(0, n_columns, chunk_width):
        in_chunk = (columns >= start) & (columns < start + chunk_width)
        matrix = np.zeros((n_rows, chunk_width), np.float32)
        matrix[rows[in_chunk], columns[in_chunk] - start] = 1
        overlaps += matrix @ matrix.T
    return overlaps


def _pad_words(
    words: np.ndarray, bounds: np.ndarray, shingle_size: int
) -> tuple[np.ndarray, RaggedArray]:
    """Zero-pad each text so short ones fill a shingle. Return padded words and shingle starts."""
    lengths = np.diff(bounds)
    starts = bounds[:-1] + shingle_size * np.arange(len(lengths))
    padded = np.zeros(len(words) + shingle_size * len(lengths), words.dtype)
    padded[concat_ranges(starts, lengths)] = words
    n_shingles = np.maximum(lengths - shingle_size + 1, np.minimum(lengths, 1))
    return padded, RaggedArray(
        concat_ranges(starts, n_shingles), lengths_to_bounds(n_shingles)
    )


def _deduplicate_per_row(values: np.ndarray, bounds: np.ndarray) -> RaggedArray:
    for start, end in pairwise(bounds.tolist()):
        values[start:end].sort()
    unique_indices = run_starts(values, bounds_to_row_indices(bounds))
    return RaggedArray(values[unique_indices], np.searchsorted(unique_indices, bounds))
