"""Detects benchmark passages in training documents and removes the passages or the documents.

Benchmark windows (word n-grams) are broadcast as a hash set to avoid shuffling the corpus. The set's
size is estimated first. If it is too large, it is split and the corpus is scanned once per part.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.llm.spans import (
    SPANS_SCHEMA,
    total_span_length,
    let,
    union_spans,
    remove_spans,
)
from blotter.llm.tables import (
    filter_documents,
    row_key,
    store,
    text_or_empty,
    with_struct_fields,
    join_findings,
)
from blotter.llm.texts import (
    ALPHANUMERIC,
    lengths_to_bounds,
    find_words,
    flatten,
    hash_windows,
    hash_words,
    group_values_by_row,
    group_spans_by_row,
    ascii_lower,
    merge_spans,
    row_indices_at,
    concat_ranges,
    rebatch_by_size,
    slices_by_size,
    take_bytes,
)
from blotter.operators.relational import union_all

_HIT_ARRAY_FIELDS = ("word_spans", "byte_spans", "items")
_HITS_SCHEMA = f"n_words long, word_spans {SPANS_SCHEMA}, byte_spans {SPANS_SCHEMA}, items array<string>"


@dataclass(frozen=True)
class ContaminationRule:
    """Contamination thresholds. ``broadcast_bytes`` limits memory and does not affect results."""

    window_words: int = 13
    percent: int = 5
    broadcast_bytes: int = 128 << 20

    def __post_init__(self) -> None:
        if min(self.window_words, self.broadcast_bytes) < 1:
            raise ValueError("window_words and broadcast_bytes must be positive")


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``hit_spans``, ``items``, ``contaminated`` and ``clean_text``.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. A
    window is ``window_words`` consecutive words of a benchmark item, or a whole shorter, non-empty
    item. A word is a hit if it lies within a matched window. ``items`` lists the distinct
    ``item_id`` values of the matched windows as sorted strings. A document is contaminated if it
    has hits and they make up at least ``percent`` of its words. ``clean_text`` has all hits
    removed, even below that threshold.

    Only a document's text is considered. Items with a null id produce hits but are not listed.
    """
    windows = _build_benchmark_windows(benchmark, rule.window_words)
    entry_bytes = (
        F.octet_length("words") + F.octet_length(F.array_join("items", "    ")) + 32
    )
    n_parts = (
        windows.agg(F.sum(entry_bytes)).first()[0] or 0
    ) // rule.broadcast_bytes + 1

    def scan(part: int) -> Column:
        return _find_hits(windows.filter(F.pmod("hash", F.lit(n_parts)) == part))

    def evaluate(hits: Column) -> Column:
        return let(hits, partial(_evaluate_contamination, rule.percent))

    if n_parts == 1:
        return with_struct_fields(docs, evaluate(scan(0)))
    scanned = (
        docs.select(row_key().alias("key"), scan(n).alias("hits"))
        for n in range(1, n_parts)
    )
    hits = union_all(
        store(store(part).filter("size(hits.word_spans) > 0")) for part in scanned
    )
    aggregations = [
        F.flatten(F.collect_set(f"hits.{name}")).alias(name)
        for name in _HIT_ARRAY_FIELDS
    ]
    other_hits = store(hits.groupBy("key").agg(*aggregations))
    return join_findings(
        docs,
        other_hits,
        lambda found: evaluate(let(scan(0), partial(_merge_hits, found))),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Return the uncontaminated documents, unchanged."""
    annotate = partial(find_contamination, benchmark=benchmark, rule=rule)
    return filter_documents(docs, annotate, ~F.col("contaminated"))


class Tokens:
    """The normalised words of a batch of texts."""

    def __init__(self, column: pa.Array) -> None:
        self.texts = ascii_lower(flatten(column))
        self.words = find_words(self.texts, ALPHANUMERIC)
        self._hashes = hash_words(self.texts, self.words)

    def hashes(self, length: int) -> np.ndarray:
        """Hash every window of ``length`` words, including those that cross text boundaries."""
        return hash_windows(self._hashes, length).view(np.int64)

    def spell(self, starts: np.ndarray, length: int) -> pa.Array:
        """Return the ``length`` words at each start index, joined by spaces."""
        lengths = np.full(len(starts), length)
        indices = concat_ranges(starts, lengths)
        words = take_bytes(
            self.texts.values, self.words.starts[indices], self.words.ends[indices]
        )
        word_lists = pa.LargeListArray.from_arrays(lengths_to_bounds(lengths), words)
        return pc.binary_join(word_lists, pa.scalar(b" ", pa.large_binary())).cast(
            pa.binary()
        )


class BenchmarkIndex(NamedTuple):
    """Benchmark windows sorted by hash, with their words (to verify matches) and item ids.

    The ``occupied`` prefilter rejects at least 7 in 8 non-matching windows with a single lookup.
    """

    hashes: np.ndarray
    occupied: np.ndarray
    lengths: list[int]
    words: pa.Array
    items: pa.Array

    def scan(self, column: pa.Array) -> pa.Array:
        """Return the word count, hit spans and matched item ids of each text."""
        tokens = Tokens(column)
        words = tokens.words
        empty = np.empty((3, 0), np.int64)
        matches = [self._occurrences(tokens, length) for length in self.lengths]
        starts, ends, entries = np.hstack([empty, *matches])
        rows = row_indices_at(words.bounds, starts)
        entry_rows, entries = np.unique(np.stack([rows, entries]), axis=1)
        items = self.items.take(entries)
        item_rows = entry_rows[items.value_parent_indices().to_numpy()]
        rows, starts, ends = _merge_overlapping(rows, starts, ends)
        fields = [
            np.diff(words.bounds),
            group_spans_by_row(words.bounds, rows, starts, ends),
            group_spans_by_row(
                tokens.texts.bounds, rows, words.starts[starts], words.ends[ends - 1]
            ),
            group_values_by_row(items.flatten(), item_rows, len(column)),
        ]
        return pa.StructArray.from_arrays(fields, ["n_words", *_HIT_ARRAY_FIELDS])

    def _occurrences(self, tokens: Tokens, length: int) -> np.ndarray:
        """Return the start, end and index entry of each verified match of ``length`` words."""
        hashes = tokens.hashes(length)
        bounds = tokens.words.bounds
        starts = np.flatnonzero(self.occupied[hashes & (len(self.occupied) - 1)])
        starts = starts[starts + length <= bounds[row_indices_at(bounds, starts) + 1]]
        first = np.searchsorted(self.hashes, hashes[starts], "left")
        n_entries = np.searchsorted(self.hashes, hashes[starts], "right") - first
        starts = np.repeat(starts, n_entries)
        entries = concat_ranges(first, n_entries)
        is_match = pc.equal(tokens.spell(starts, length), self.words.take(entries))
        return np.stack([starts, starts + length, entries])[
            :, is_match.to_numpy(zero_copy_only=False)
        ]


def _merge_overlapping(
    rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping windows. Adjacent ones stay separate, as the text between is not a hit."""
    rows, starts, inclusive_ends = merge_spans(rows, starts, ends - 1)
    return rows, starts, inclusive_ends + 1


def _build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return the ``hash``, ``length``, ``words`` and ``items`` of each distinct benchmark window."""
    items = benchmark.select(F.col("item_id").cast("string"), "text")
    schema = "hash long, length long, words binary, item_id string"
    windows = items.mapInArrow(partial(_extract_windows, window_words), schema)
    grouped = windows.groupBy("hash", "length", "words")
    return store(grouped.agg(F.collect_set("item_id").alias("items")))


def _extract_windows(
    window_words: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_size(batches, "text"):
        tokens = Tokens(batch["text"])
        bounds = tokens.words.bounds
        n_words = np.diff(tokens.words.bounds)
        lengths = np.minimum(n_words, window_words)
        for length in np.unique(lengths[lengths > 0]).tolist():
            starts = concat_ranges(
                bounds[:-1], np.where(lengths == length, n_words - length + 1, 0)
            )
            yield pa.record_batch(
                {
                    "hash": tokens.hashes(length)[starts],
                    "length": np.full(len(starts), length),
                    "words": tokens.spell(starts, length),
                    "item_id": batch["item_id"].take(row_indices_at(bounds, starts)),
                }
            )


def _find_hits(windows: DataFrame) -> Column:
    """Match the ``text`` column against ``windows``, which must be small enough to broadcast."""
    table = windows.toArrow().sort_by("hash")
    hashes = table["hash"].to_numpy()
    lengths = pc.unique(table["length"]).to_pylist()
    occupied = np.zeros(1 << max(16, (8 * len(table)).bit_length()), bool)
    occupied[hashes & (len(occupied) - 1)] = True
    words, items = (table[name].combine_chunks() for name in ("words", "items"))
    # Broadcast a plain tuple so that executors can deserialise it without this package installed.
    broadcast_index = windows.sparkSession.sparkContext.broadcast(
        (hashes, occupied, lengths, words, items)
    )

    @F.arrow_udf(_HITS_SCHEMA)
    def scan(column: pa.Array) -> pa.Array:
        index = BenchmarkIndex(*broadcast_index.value)
        return pa.concat_arrays(
            [index.scan(column[part]) for part in slices_by_size(column)]
        )

    return scan("text")


def _merge_hits(found: Column, hits: Column) -> Column:
    merged = [
        F.nvl(F.concat(hits[name], found[name]), hits[name]).alias(name)
        for name in _HIT_ARRAY_FIELDS
    ]
    return F.struct(hits["n_words"].alias("n_words"), *merged)


def _evaluate_contamination(percent: int, hits: Column) -> Column:
    spans = union_spans(hits["word_spans"])
    n_words = hits["n_words"]
    n_hit = total_span_length(spans)
    return F.struct(
        n_words.alias("n_words"),
        n_hit.alias("n_hit"),
        spans.alias("hit_spans"),
        F.sort_array(F.array_distinct(hits["items"])).alias("items"),
        ((n_hit > 0) & (100 * n_hit >= percent * n_words)).alias("contaminated"),
        remove_spans(text_or_empty(), union_spans(hits["byte_spans"]))
        .cast("string")
        .alias("clean_text"),
    )
