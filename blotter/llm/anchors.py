"""Group identical text windows from across a corpus into blocks of bounded size.

A window's anchor is its minimizer, the smallest of its n-gram hashes, so identical windows have the
same anchor. A segment is the text covered by consecutive windows with one anchor, and each window
belongs to exactly one segment. A block holds all distinct segments for a set of anchors, so
searching within blocks finds every repeat.

Little text is shuffled: segments whose anchor occurs once are never extracted, and identical
segments are deduplicated first. An anchor with too many distinct segments is a skewed key, flagged
as ``crowded``. Its segments are re-anchored on longer n-grams and finally on whole windows, where
all segments of an anchor are identical. Block size is therefore bounded however often text repeats.
"""

from abc import ABC, abstractmethod
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import ClassVar, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.llm.spans import let, union_spans
from blotter.llm.suffix_array import Shard, concat_texts
from blotter.llm.tables import row_key, store
from blotter.llm.texts import (
    RaggedArray,
    digest_ranges,
    find_words,
    flatten,
    hash_windows,
    hash_words,
    merge_spans,
    mix64,
    factorize_words,
    row_indices_at,
    run_starts,
    rebatch_by_size,
    rebatch_by_group,
)

# Number of windows anchored per chunk, and number of bits that encode a position within a chunk.
_STRIDE = 1 << 15
_PLACE_BITS = 24


@dataclass(frozen=True)
class WindowSearch(ABC):
    """Strategy for finding repeated windows of ``window`` symbols within a block.

    An anchor counts as skewed once its distinct segments exceed ``anchor_bytes``. This threshold
    bounds task memory and does not affect the result.
    """

    window: int
    anchor_bytes: int = 1 << 16

    # Whether the symbols are words, rather than bytes.
    on_words: ClassVar[bool]
    # Whether a window only counts as repeated if it also occurs in a document with a smaller id.
    spares_first: ClassVar[bool]

    def __post_init__(self) -> None:
        if not 1 <= self.window < 1 << (_PLACE_BITS - 1):
            raise ValueError("a window must have from one to eight million symbols")

    @abstractmethod
    def find(self, block: Shard, doc_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the starts and ends of spans that cover exactly the block's repeated windows."""


class Segments(NamedTuple):
    """Spans in a flattened symbol array, each with its row index and anchor occurrence count."""

    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    anchors: np.ndarray
    n_anchors: np.ndarray


def find_repeated_spans(docs: DataFrame, search: WindowSearch) -> DataFrame:
    """Return the ``key`` of each document with repeated windows, and their merged ``spans``."""
    key, window = row_key(), search.window
    keyed_docs = docs.select(
        key.alias("key"),
        key["doc_id"].alias("doc_id"),
        F.col("text").cast("binary").alias("text"),
    )
    gram_sizes = sorted({max(1, window // 4), window - window // 16, window})
    return _search_pieces(keyed_docs, search, gram_sizes)


def split_into_segments(symbols: RaggedArray, window: int, gram: int) -> Segments:
    """Split each text into segments by anchor. Requires at least ``window`` symbols in total."""
    offsets = range(0, len(symbols.values) - window + 1, _STRIDE)
    runs = zip(
        *(_anchor_runs(symbols, offset, window, gram) for offset in offsets),
        strict=True,
    )
    starts, positions, anchors = map(np.concatenate, runs)
    rows = row_indices_at(symbols.bounds, starts)
    valid_runs = run_starts(rows, positions)
    valid_runs = valid_runs[
        starts[valid_runs] + window <= symbols.bounds[rows[valid_runs] + 1]
    ]
    rows = rows[valid_runs]
    starts = starts[valid_runs]
    anchors = anchors[valid_runs]
    # In periodic text, the same anchor recurs every few symbols. Merge its runs up to a max length.
    group_heads = run_starts(rows, anchors)
    offset_in_group = starts - np.repeat(
        starts[group_heads], np.diff(group_heads, append=len(starts))
    )
    segment_heads = run_starts(rows, anchors, offset_in_group // (window - gram + 1))
    n_anchors = np.diff(segment_heads, append=len(starts))
    rows = rows[segment_heads]
    starts = starts[segment_heads]
    ends = symbols.bounds[rows + 1]
    ends[:-1] = np.minimum(ends[:-1], starts[1:] + window - 1)
    return Segments(
        rows, starts, ends, anchors[segment_heads].view(np.int64), n_anchors
    )


def _search_pieces(
    pieces: DataFrame, search: WindowSearch, gram_sizes: Sequence[int]
) -> DataFrame:
    """Find repeated spans in documents or segments with ``key``, ``doc_id`` and binary ``text``."""
    segments = _find_shared_segments(pieces, search, gram_sizes[0])
    location = F.struct(
        "doc_id", "key", "first_byte", "n_bytes", F.expr("end - start AS length")
    )
    variants = segments.groupBy("anchor", "digest").agg(
        F.count("*").alias("n_copies"), F.min(location).alias("first")
    )
    variants = store(variants.select("anchor", "digest", "n_copies", "first.*"))

    # Skip anchors whose segments are all resolved by exact-duplicate matching.
    needs_search = (
        _in_multiple_documents() if search.spares_first else F.min("n_copies") == 1
    )
    is_skewed = (F.sum("n_bytes") > search.anchor_bytes) & F.lit(len(gram_sizes) > 1)
    anchors = variants.groupBy("anchor").agg(
        needs_search.alias("open"), is_skewed.alias("crowded")
    )
    anchors = store(anchors.filter("open"))
    texts = _extract_variant_texts(pieces, variants.join(anchors, "anchor"))
    if anchors.filter("crowded").isEmpty():
        matches = _search_blocks(texts, search)
    else:
        texts = store(texts)
        skewed = texts.filter("crowded").selectExpr("digest AS key", "doc_id", "text")
        matches = _search_pieces(skewed, search, gram_sizes[1:]).selectExpr(
            "key AS digest", "inline(spans)"
        )
        matches = matches.unionByName(
            _search_blocks(texts.filter("NOT crowded"), search)
        )
    return _map_spans_to_pieces(segments, variants, matches, search)


def _search_blocks(texts: DataFrame, search: WindowSearch) -> DataFrame:
    blocks = texts.repartition("anchor").dropDuplicates(["anchor", "digest"])
    blocks = blocks.sortWithinPartitions("anchor", "digest")
    return blocks.mapInArrow(
        partial(_find_spans_in_batches, search), "digest binary, start int, end int"
    )


def _map_spans_to_pieces(
    segments: DataFrame, variants: DataFrame, matches: DataFrame, search: WindowSearch
) -> DataFrame:
    """Merge each piece's spans: duplicate segments in full, plus matches in its other segments."""
    span = F.struct("start", "end")
    duplicates = variants.filter("n_copies > 1").selectExpr(
        "digest", "n_copies", "doc_id AS first_id"
    )
    by_digest = matches.groupBy("digest").agg(F.collect_list(span).alias("found"))
    joined = segments.join(
        store(by_digest.join(duplicates, "digest", "full")), "digest"
    )
    is_duplicate = F.expr(
        "doc_id > first_id" if search.spares_first else "n_copies > 1"
    )
    shifted = F.expr(
        "transform(found, f -> struct(start + f.start AS start, start + f.end AS end))"
    )
    spans = joined.select(
        "key", F.inline(F.when(is_duplicate, F.array(span)).otherwise(shifted))
    )
    by_piece = spans.groupBy("key").agg(F.collect_set(span).alias("spans"))
    return store(by_piece.select("key", union_spans(F.col("spans")).alias("spans")))


def _find_shared_segments(
    pieces: DataFrame, search: WindowSearch, gram: int
) -> DataFrame:
    """Return the locations, without text, of segments whose anchor also occurs elsewhere."""
    schema = (
        f"key {pieces.schema['key'].dataType.simpleString()}, doc_id long, anchor long, "
        "digest binary, n_anchors int, start int, end int, first_byte int, n_bytes int"
    )
    segments = store(pieces.mapInArrow(partial(_segment_batches, search, gram), schema))
    is_shared = (
        _in_multiple_documents() if search.spares_first else F.sum("n_anchors") > 1
    )
    anchors = store(
        segments.groupBy("anchor").agg(is_shared.alias("shared")).filter("shared")
    )
    return store(segments.drop("n_anchors").join(anchors, "anchor", "semi"))


def _in_multiple_documents() -> Column:
    return F.min("doc_id") < F.max("doc_id")


def _extract_variant_texts(pieces: DataFrame, variants: DataFrame) -> DataFrame:
    """Extract the text of each distinct segment from the piece where it first occurs."""
    metadata_cols = ["anchor", "digest", "crowded", "doc_id"]
    span = F.struct(*metadata_cols, "first_byte", "n_bytes")
    spans_by_key = variants.groupBy("key").agg(F.collect_list(span).alias("cuts"))

    def extract_segment(text: Column, span: Column) -> Column:
        content = F.substring(text, span["first_byte"] + 1, span["n_bytes"])
        return F.struct(
            *[span[name].alias(name) for name in metadata_cols], content.alias("text")
        )

    segments = let(
        F.col("text"),
        lambda text: F.transform("cuts", lambda span: extract_segment(text, span)),
    )
    return (
        pieces.select("key", "text")
        .join(spans_by_key, "key")
        .select(F.inline(segments))
    )


def _anchor_runs(
    symbols: RaggedArray, offset: int, window: int, gram: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each run's start, anchor position and anchor hash for the chunk at ``offset``."""
    hashes = mix64(
        hash_windows(symbols.values[offset : offset + _STRIDE + window - 1], gram)
    )
    minima = hashes >> _PLACE_BITS << _PLACE_BITS | np.arange(
        len(hashes), dtype=np.uint64
    )
    width, n_grams = 1, window - gram + 1
    while step := min(width, n_grams - width):
        minima = np.minimum(minima[:-step], minima[step:])
        width += step
    is_run_start = np.append(True, minima[1:] != minima[:-1])
    text_starts = symbols.bounds - offset
    is_run_start[
        text_starts[(text_starts >= 0) & (text_starts < len(is_run_start))]
    ] = True
    starts = np.flatnonzero(is_run_start)
    positions = (minima[starts] & ((1 << _PLACE_BITS) - 1)).view(np.int64)
    return starts + offset, positions + offset, hashes[positions]


def _segment_batches(
    search: WindowSearch, gram: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_size(batches, "text"):
        symbols = texts = flatten(batch["text"])
        if search.on_words:
            words = find_words(texts)
            symbols = RaggedArray(hash_words(texts, words), words.bounds)
        if len(symbols.values) < search.window:
            continue
        rows, starts, ends, anchors, n_anchors = split_into_segments(
            symbols, search.window, gram
        )
        byte_starts, byte_ends = starts, ends
        if search.on_words:
            byte_starts = words.starts[starts]
            byte_ends = words.ends[ends - 1]
        int_columns = {
            "n_anchors": n_anchors,
            "start": starts - symbols.bounds[rows],
            "end": ends - symbols.bounds[rows],
            "first_byte": byte_starts - texts.bounds[rows],
            "n_bytes": byte_ends - byte_starts,
        }
        yield pa.record_batch(
            {name: batch[name].take(rows) for name in ("key", "doc_id")}
            | {"anchor": anchors, "digest": digest_ranges(symbols.values, starts, ends)}
            | {name: column.astype(np.int32) for name, column in int_columns.items()}
        )


def _find_spans_in_batches(
    search: WindowSearch, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for segments in rebatch_by_group(batches, "anchor", "text"):
        symbols = texts = flatten(segments["text"])
        if search.on_words:
            words = find_words(texts)
            symbols = RaggedArray(factorize_words(texts, words), words.bounds)
        block = concat_texts(symbols)
        starts, ends = search.find(block, segments["doc_id"].fill_null(0).to_numpy())
        rows, starts, ends = merge_spans(
            row_indices_at(block.bounds, starts), starts, ends
        )
        yield pa.record_batch(
            {
                "digest": segments["digest"].combine_chunks().take(rows),
                "start": (starts - block.bounds[rows]).astype(np.int32),
                "end": (ends - block.bounds[rows]).astype(np.int32),
            }
        )
