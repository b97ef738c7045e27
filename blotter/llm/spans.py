"""Column expressions for spans: zero-based, half-open intervals as ``start``/``end`` structs."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS_SCHEMA = "array<struct<start: int, end: int>>"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``. Spark otherwise recomputes it in lambdas."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def spans_or_empty(spans: Column) -> Column:
    """Replace a null span array with an empty array."""
    return F.coalesce(spans, F.array().cast(SPANS_SCHEMA))


def union_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans and return them in sorted order.

    Starts and ends are sorted independently. A gap occurs wherever an end precedes the next start.
    """

    def merge(starts: Column, ends: Column) -> Column:
        new_starts = F.filter(
            starts, lambda start, i: (i == 0) | (F.get(ends, i - 1) < start)
        )
        new_ends = F.filter(
            ends, lambda end, i: F.nvl(end < F.get(starts, i + 1), F.lit(True))
        )
        return F.zip_with(
            new_starts,
            new_ends,
            lambda a, b: F.struct(a.alias("start"), b.alias("end")),
        )

    starts = F.sort_array(spans["start"])
    ends = F.sort_array(spans["end"])
    return let(starts, lambda s: let(ends, lambda e: merge(s, e)))


def total_span_length(spans: Column) -> Column:
    """Return the total length of spans that have already been merged."""
    zero = F.lit(0).cast("long")
    return F.aggregate(spans, zero, lambda acc, span: acc + span["end"] - span["start"])


def remove_spans(text: Column, spans: Column) -> Column:
    """Remove merged byte spans from the text and return the remaining UTF-8 bytes."""

    def concat_gaps(content: Column) -> Column:
        starts = F.array_prepend(spans["end"], 0)
        ends = F.array_append(spans["start"], F.length(content))
        gaps = F.zip_with(starts, ends, lambda a, b: F.substring(content, a + 1, b - a))
        # array_join only accepts strings. The casts reinterpret the bytes without changing them.
        return F.array_join(gaps.cast("array<string>"), "").cast("binary")

    return let(text.cast("binary"), concat_gaps)
