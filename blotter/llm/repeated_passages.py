"""Remove passages that also appear in an earlier document, using relative Lempel-Ziv parsing.

Each segment of a document is parsed in the only reference block that can contain its windows. Its
reference is all the text in that block from documents with smaller ids.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.llm.anchors import WindowSearch, find_repeated_spans
from blotter.llm.spans import (
    SPANS_SCHEMA,
    total_span_length,
    let,
    spans_or_empty,
    remove_spans,
)
from blotter.llm.suffix_array import Shard, common_prefix_length, suffix_array
from blotter.llm.tables import text_or_empty, join_findings
from blotter.llm.texts import (
    find_words,
    flatten,
    group_spans_by_row,
    concat_ranges,
    slices_by_size,
)


class ReferenceIndex:
    """Index over a block for finding any position's longest match in earlier documents."""

    def __init__(self, block: Shard, doc_ids: np.ndarray) -> None:
        self.block = block
        suffixes = suffix_array(block.text)
        doc_ranks = np.unique(doc_ids, return_inverse=True)[1]
        doc_rank_by_position = np.append(np.repeat(doc_ranks, np.diff(block.bounds)), 0)
        # The longest match is the nearest earlier-document suffix on either side in sorted order.
        self._sources = np.empty((2, len(suffixes)), np.int64)
        self._sources[:, suffixes] = suffixes[
            _nearest_smaller(doc_rank_by_position[suffixes].tolist())
        ]

    def longest_match(self, positions: np.ndarray) -> np.ndarray:
        """Return the length in words of each position's longest match in an earlier document."""
        tiled_positions = np.tile(positions, 2)
        sources = self._sources[:, positions].ravel()
        lengths = common_prefix_length(
            self.block.text, tiled_positions, sources, self.block.room[tiled_positions]
        )
        return lengths.reshape(2, -1).max(axis=0)

    def factors(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Greedily factorise all texts in lockstep, one factor per text per iteration.

        Yields the previous factor's start, the current factor's start, and its length. A word
        missing from the reference is a factor of length 0.
        """
        prev_starts = starts = self.block.bounds[:-1]
        while len(starts):
            lengths = self.longest_match(starts)
            yield prev_starts, starts, lengths
            next_starts = starts + np.maximum(lengths, 1)
            is_active = self.block.room[next_starts] > 0
            prev_starts = starts[is_active]
            starts = next_starts[is_active]


class FactorSearch(WindowSearch):
    """Finds repeated windows inside one long factor or across the boundary between two.

    A repeated window cannot cross two boundaries, because a greedy factor that starts inside it
    extends at least to its end.
    """

    on_words = True
    spares_first = True

    def find(self, block: Shard, doc_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        reference = ReferenceIndex(block, doc_ids)
        window = self.window
        prev_starts, starts, lengths = map(
            np.concatenate, zip(*reference.factors(), strict=True)
        )
        min_starts = np.maximum(prev_starts, starts - window) + 1
        max_starts = np.minimum(starts - 1, starts + lengths - window)
        crossing_starts = concat_ranges(
            min_starts, np.maximum(max_starts - min_starts + 1, 0)
        )
        starts = np.append(starts, crossing_starts)
        lengths = np.append(lengths, reference.longest_match(crossing_starts))
        covers_window = lengths >= window
        return starts[covers_window], (starts + lengths)[covers_window]


def remove_repeated_passages(
    docs: DataFrame, search: FactorSearch = FactorSearch(50)
) -> DataFrame:
    """Add ``n_words``, the ``removed`` word spans, their total ``n_removed``, and ``kept_text``.

    Words are split on ASCII whitespace and compared exactly. A word is removed if it is in a window
    whose word sequence also occurs in an input document with a smaller id. ``kept_text`` preserves
    the original whitespace, except for the whitespace after each removed passage.

    Rows with the same id are not matched against each other, so duplicate rows get the same result.
    Rows with a null id are excluded from matching and keep their full text.
    """
    locate_udf = F.arrow_udf(_locate, f"n_words long, byte_spans {SPANS_SCHEMA}")

    def build_result(finding: Column) -> Column:
        spans = spans_or_empty(finding["spans"])
        return let(
            locate_udf("text", spans),
            lambda located: F.struct(
                located["n_words"].alias("n_words"),
                spans.alias("removed"),
                total_span_length(spans).alias("n_removed"),
                remove_spans(text_or_empty(), located["byte_spans"])
                .cast("string")
                .alias("kept_text"),
            ),
        )

    return join_findings(
        docs,
        find_repeated_spans(docs.filter("doc_id IS NOT NULL"), search),
        build_result,
    )


def _nearest_smaller(values: list[int]) -> np.ndarray:
    """Return the indices of each element's previous and next smaller values, or 0 if absent."""
    nearest = np.zeros((2, len(values)), np.int64)
    for output, indices in zip(
        nearest, (range(len(values)), range(len(values))[::-1]), strict=True
    ):
        output, stack = memoryview(output), []
        for i in indices:
            while stack and values[stack[-1]] >= values[i]:
                stack.pop()
            if stack:
                output[i] = stack[-1]
            stack.append(i)
    return nearest


def _locate(column: pa.Array, word_spans: pa.Array) -> pa.Array:
    """Count the words in each text and convert word spans to byte spans."""
    results = []
    for chunk in slices_by_size(column):
        texts, spans = flatten(column[chunk]), word_spans[chunk]
        words, rows = find_words(texts), spans.value_parent_indices().to_numpy()
        start_words, end_words = (
            words.bounds[rows] + offsets.to_numpy()
            for offsets in spans.flatten().flatten()
        )
        end_bytes = np.minimum(
            np.append(words.starts, len(texts.values))[end_words],
            texts.bounds[rows + 1],
        )
        fields = [
            np.diff(words.bounds),
            group_spans_by_row(
                texts.bounds, rows, words.starts[start_words], end_bytes
            ),
        ]
        results.append(pa.StructArray.from_arrays(fields, ["n_words", "byte_spans"]))
    return pa.concat_arrays(results)
