"""Exact substring deduplication: remove long repeated byte sequences using suffix arrays."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.llm.anchors import WindowSearch, find_repeated_spans
from blotter.llm.spans import total_span_length, spans_or_empty, remove_spans
from blotter.llm.suffix_array import Shard, permuted_lcp, suffix_array
from blotter.llm.tables import text_or_empty, join_findings


class SuffixSearch(WindowSearch):
    """Finds duplicate windows as suffix array neighbours sharing a prefix of at least a window."""

    on_words = False
    spares_first = False

    def find(self, block: Shard, doc_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        predecessors, lcp = permuted_lcp(block, suffix_array(block.text))
        is_repeated = lcp >= self.window
        is_repeated[predecessors[is_repeated]] = True
        run_edges = np.flatnonzero(np.diff(is_repeated, prepend=False))
        return run_edges[0::2], run_edges[1::2] - 1 + self.window


def remove_repeated_bytes(
    docs: DataFrame, search: SuffixSearch = SuffixSearch(400)
) -> DataFrame:
    """Add ``n_bytes``, the ``removed`` byte spans, their total ``n_removed``, and ``kept_bytes``.

    A byte is removed if it is in a window of UTF-8 bytes that also occurs elsewhere in the input,
    in the same text or another. All occurrences are removed, including the first, and they may
    overlap. Windows never cross document boundaries. Removal can split a multi-byte character, so
    ``kept_bytes`` is binary.

    Ids are ignored and may be null. A duplicate row counts as another occurrence of its text.
    """

    def build_result(finding: Column) -> Column:
        spans = spans_or_empty(finding["spans"])
        return F.struct(
            F.octet_length(text_or_empty()).cast("long").alias("n_bytes"),
            spans.alias("removed"),
            total_span_length(spans).alias("n_removed"),
            remove_spans(text_or_empty(), spans).alias("kept_bytes"),
        )

    return join_findings(docs, find_repeated_spans(docs, search), build_result)
