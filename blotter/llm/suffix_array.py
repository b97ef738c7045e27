"""Suffix array and permuted longest common prefix (PLCP) array construction for a single shard.

Suffixes are sorted with SA-IS (Nong, Zhang and Chan, 2009). The PLCP array is derived from the
irreducible LCP values (Kärkkäinen, Manzini and Puglisi, 2009).
"""

from typing import NamedTuple

import numpy as np

from blotter.llm.texts import (
    RaggedArray,
    pack_uint64_windows,
    concat_ranges,
    run_starts,
)

_PENDING = -1
# Below this many suffixes, a plain loop is faster than vectorised NumPy calls.
_SHORT_RUN = 96


class Shard(NamedTuple):
    """Concatenated texts, with separator 1 after each and a final sentinel 0. Symbols start at 2.

    Text i starts at ``bounds[i]``. ``room`` holds each position's distance to the end of its text.
    """

    text: np.ndarray
    bounds: np.ndarray
    room: np.ndarray


def concat_texts(texts: RaggedArray) -> Shard:
    """Concatenate texts of small non-negative symbols into a shard."""
    lengths = np.diff(texts.bounds)
    bounds = texts.bounds + np.arange(len(texts.bounds))
    text = np.ones(
        bounds[-1] + 1, np.min_scalar_type(int(texts.values.max(initial=0)) + 2)
    )
    text[concat_ranges(bounds[:-1], lengths)] = texts.values.astype(text.dtype) + 2
    text[-1] = 0
    remaining = np.repeat(bounds[1:] - 1, lengths + 1) - np.arange(bounds[-1])
    return Shard(text, bounds, np.append(remaining, 0))


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Return suffix offsets in lexicographic order. The text must end with a unique sentinel 0."""
    bucket_sizes = np.bincount(text)
    if bucket_sizes.max() == 1:
        sa = np.empty(len(text), np.int32)
        sa[np.cumsum(bucket_sizes)[text] - 1] = np.arange(len(text))
        return sa
    is_s_type = _classify_suffixes(text)
    is_lms = np.append(False, is_s_type[1:] & ~is_s_type[:-1])
    lms_starts = np.flatnonzero(is_lms)
    # Induced sorting orders the leftmost S-type (LMS) substrings regardless of the seed order.
    approx_sa = _induced_sort(
        text, is_s_type, bucket_sizes, lms_starts[_radix_argsort(text[lms_starts])]
    )
    reduced_text = _rank_lms_substrings(text, lms_starts, approx_sa[is_lms[approx_sa]])
    return _induced_sort(
        text, is_s_type, bucket_sizes, lms_starts[suffix_array(reduced_text)]
    )


def permuted_lcp(shard: Shard, sa: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each suffix's lexicographic predecessor (phi) and their LCP length, in text order.

    A common prefix stops at the end of the suffix's own text. If both suffixes follow the same
    symbol, the LCP is one less than at the previous position, so only the remaining (irreducible)
    positions need a comparison.
    """
    text, positions = shard.text, np.arange(len(sa))
    phi = np.empty(len(sa), np.int64)
    phi[sa] = np.roll(sa, 1)
    prev_symbols = np.roll(text, 1)
    irreducible = np.flatnonzero(
        (prev_symbols != prev_symbols[phi]) | (prev_symbols < 2)
    )
    match_ends = positions.copy()
    match_ends[irreducible] += common_prefix_length(
        text, irreducible, phi[irreducible], shard.room[irreducible]
    )
    return phi, np.maximum.accumulate(match_ends) - positions


def common_prefix_length(
    text: np.ndarray, a: np.ndarray, b: np.ndarray, limit: np.ndarray
) -> np.ndarray:
    """Return the LCP lengths of suffixes at ``a`` and ``b``, capped at an in-bounds ``limit``."""
    packed = pack_uint64_windows(text)
    step = 8 // text.itemsize
    lengths = np.zeros(len(a), np.int64)
    active = np.arange(len(a))
    offset = 0
    while len(active):
        diff_bits = packed[a[active] + offset] ^ packed[b[active] + offset]
        equal_bits = np.bitwise_count(~diff_bits & (diff_bits - 1))
        lengths[active] += equal_bits // (8 * text.itemsize)
        offset += step
        active = active[diff_bits == 0]
        active = active[limit[active] > offset]
    return np.minimum(lengths, limit)


def _classify_suffixes(text: np.ndarray) -> np.ndarray:
    """Flag S-type suffixes (smaller than the next). A run of one symbol takes its last type."""
    ends = np.flatnonzero(text[1:] != text[:-1])
    return np.append(
        np.repeat(text[ends] < text[ends + 1], np.diff(ends, prepend=-1)), True
    )


def _rank_lms_substrings(
    text: np.ndarray, lms_starts: np.ndarray, sorted_lms: np.ndarray
) -> np.ndarray:
    """Build the reduced text by replacing each LMS substring with its rank."""
    lms_indices = np.empty(len(text), np.int32)
    lms_indices[lms_starts] = np.arange(len(lms_starts))
    lms_indices = lms_indices[sorted_lms]
    lengths = np.diff(lms_starts, append=len(text) - 1)[lms_indices] + 1
    lcp = common_prefix_length(
        text, sorted_lms[:-1], sorted_lms[1:], np.minimum(lengths[:-1], lengths[1:])
    )
    ranks = np.zeros(len(lms_starts), np.uint32)
    ranks[lms_indices[1:]] = np.cumsum(lcp < np.maximum(lengths[:-1], lengths[1:]))
    return ranks


def _induced_sort(
    text: np.ndarray, is_s_type: np.ndarray, bucket_sizes: np.ndarray, seeds: np.ndarray
) -> np.ndarray:
    """Place the LMS seeds at their bucket tails, then induce the L-type and S-type suffixes."""
    ends = np.cumsum(bucket_sizes)
    symbols = text.astype(np.int32)
    n_l_type = np.bincount(text[~is_s_type], minlength=len(bucket_sizes))
    type_counts = np.column_stack([n_l_type, bucket_sizes - n_l_type]).ravel()
    is_l_slot = np.repeat(np.tile([True, False], len(bucket_sizes)), type_counts)
    sa = np.where(is_l_slot, np.int32(_PENDING), np.int32(0))
    n_seeds = np.bincount(text[seeds], minlength=len(bucket_sizes))
    sa[concat_ranges(ends - n_seeds, n_seeds)] = seeds
    no_bucket = np.int32(-1)
    _induction_pass(
        sa,
        np.append(no_bucket, np.where(is_s_type, no_bucket, symbols)[:-1]),
        ends - bucket_sizes,
    )
    sa[1:][~is_l_slot[1:]] = _PENDING
    # Run the right-to-left pass as a left-to-right pass over the reversed array.
    reversed_sa = sa[::-1].copy()
    _induction_pass(
        reversed_sa,
        np.append(no_bucket, np.where(is_s_type, symbols, no_bucket)[:-1]),
        len(text) - ends,
    )
    return reversed_sa[::-1]


def _induction_pass(
    sa: np.ndarray, prev_buckets: np.ndarray, heads: np.ndarray
) -> None:
    """Scan ``sa`` once, inserting each suffix's text predecessor at its bucket head, if it has one.

    All suffixes up to the first pending slot are already known, so they are processed as a batch.
    """
    slots = memoryview(sa)
    buckets = memoryview(prev_buckets)
    next_free = memoryview(heads)
    offset, batch_size = 0, _SHORT_RUN
    while offset < len(sa):
        run = sa[offset : offset + 2 * batch_size]
        run = run[: np.argmax(run == _PENDING) or None]
        batch_size = max(len(run), _SHORT_RUN)
        if len(run) < _SHORT_RUN:
            for suffix in slots[offset : offset + _SHORT_RUN]:
                if (bucket := buckets[suffix]) >= 0:
                    slots[next_free[bucket]] = suffix - 1
                    next_free[bucket] += 1
        else:
            _insert_into_buckets(sa, run - 1, prev_buckets.take(run), heads)
        offset += batch_size


def _insert_into_buckets(
    sa: np.ndarray, suffixes: np.ndarray, buckets: np.ndarray, heads: np.ndarray
) -> None:
    indices = np.flatnonzero(buckets >= 0)
    indices = indices[_radix_argsort(buckets[indices])]
    buckets = buckets[indices]
    starts = run_starts(buckets)
    counts = np.append(starts[1:], len(indices))[: len(starts)] - starts
    buckets = buckets[starts]
    sa[np.repeat(heads[buckets] - starts, counts) + np.arange(len(indices))] = suffixes[
        indices
    ]
    heads[buckets] += counts


def _radix_argsort(symbols: np.ndarray) -> np.ndarray:
    """Argsort in up to two 16-bit radix passes, as NumPy sorts 16-bit integers in linear time."""
    order = symbols.astype(np.uint16).argsort(kind="stable")
    if symbols.max(initial=0) > 0xFFFF:
        order = order[(symbols[order] >> 16).astype(np.uint16).argsort(kind="stable")]
    return order
