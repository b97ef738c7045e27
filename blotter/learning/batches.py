"""Train and evaluate classifiers independently on many small batches.

A large table has millions of batches, too many to run a Spark ML fit for each. Batch size is
bounded, so each batch is fitted within a single task. Ranking the reports range-partitions them,
which leaves most batches in one partition. Only those at partition boundaries are shuffled again.
"""

from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions.splitting import TRAIN_PERCENT, split_bucket
from blotter.functions.text import tokens
from blotter.learning.batch_fits import Counts, fit_predict_batch
from blotter.learning.classifiers import Bayes, Classifier
from blotter.learning.corpus import LABEL_COL, TEXT_COL
from blotter.operators.ranking import with_rank
from blotter.storage import create_small_df

MAX_BATCH_SIZE = 250_000

_CONFUSION_KEYS = ("batch_size", "model_no", "label_code", "predicted_code")
_SCHEMA = ", ".join(f"{name} bigint" for name in (*_CONFUSION_KEYS, "n"))


def pooled_confusion(
    reports: DataFrame,
    key_cols: Sequence[str],
    batch_sizes: Sequence[int],
    classifiers: Sequence[Classifier],
) -> DataFrame:
    """Sum the holdout confusion counts over all ``n_batches``, per batch size and ``model_no``.

    Batches are consecutive reports in key order, each with its own vocabulary and label encoding.
    To make counts additive, all but a batch's two most frequent classes are collapsed into class 2.
    Whether each prediction is correct is preserved, so accuracy and the top-two-class metrics are exact.
    """
    if not all(0 < size <= MAX_BATCH_SIZE for size in batch_sizes):
        raise ValueError(
            f"batches must fit in a task: use 1 to {MAX_BATCH_SIZE:,} reports"
        )
    spark = reports.sparkSession
    n_reports = reports.count()
    # Training is expensive relative to input size, so Spark must not coalesce small partitions.
    n_partitions = max(
        spark.sparkContext.defaultParallelism, n_reports // MAX_BATCH_SIZE
    )
    projected = reports.select(*key_cols, LABEL_COL, TEXT_COL)
    ranked = with_rank(
        projected, key_cols, "position", start=0, n_ranges=n_partitions, bounds=True
    )
    labelled = ranked.filter(F.col(LABEL_COL).isNotNull())
    # Batches nest within those of any multiple of their size. Such sizes share a span (the largest
    # multiple), so the reports are partitioned only once for all of them.
    span_by_size = {
        size: max(n for n in batch_sizes if n % size == 0) for size in batch_sizes
    }
    partial_counts = []
    for span_size in sorted(set(span_by_size.values())):
        sizes = [size for size in span_by_size if span_by_size[size] == span_size]
        partitioned = _partition_by_span(labelled, span_size, n_reports, n_partitions)
        partial_counts.append(
            _evaluate_spans(partitioned, key_cols, sizes, classifiers)
        )
    # Emit a row for every batch size and model, even if no report has a category.
    zero_rows = [
        (size, i, 2, -1, 0) for size in span_by_size for i in range(len(classifiers))
    ]
    n_batches = F.expr(f"({n_reports}L + batch_size - 1) DIV batch_size AS n_batches")
    grouped = reduce(
        DataFrame.union, partial_counts, create_small_df(spark, zero_rows, _SCHEMA)
    ).groupBy(*_CONFUSION_KEYS)
    return grouped.agg(F.sum("n").alias("n"), n_batches)


def accuracy_by_batch_size(
    reports: DataFrame,
    key_cols: Sequence[str],
    batch_sizes: Sequence[int] = (1_000, 5_000, 25_000),
) -> DataFrame:
    """Return naive Bayes holdout accuracy per batch size, training on each batch independently."""
    return (
        pooled_confusion(reports, key_cols, batch_sizes, [Bayes()])
        .groupBy(F.col("batch_size").cast("int"), "n_batches")
        .agg(
            F.expr("sum(n) AS n_test"),
            F.expr("sum(if(label_code = predicted_code, n, 0)) AS n_correct"),
        )
        .withColumn("accuracy", F.try_divide("n_correct", "n_test"))
    )


def _partition_by_span(
    ranked: DataFrame, span_size: int, n_reports: int, n_partitions: int
) -> DataFrame:
    """Co-locate each span's reports in order, skipping the shuffle for spans already co-located."""
    target_rows = n_reports // n_partitions + 1
    start = F.col("position") - F.col("position") % span_size
    stop = F.least(start + span_size, F.lit(n_reports))
    # A hot key skews its range partition, so redistribute rows beyond twice the target size.
    max_stop = F.least("range_stop", F.col("range_start") + 2 * target_rows)
    is_local = (start >= F.col("range_start")) & (stop <= max_stop)
    local, to_shuffle = (
        ranked.filter(c).drop("range_start", "range_stop")
        for c in (is_local, ~is_local)
    )
    shuffled = to_shuffle.repartitionById(
        n_partitions, (start / target_rows).cast("int")
    )
    return local.union(shuffled.sortWithinPartitions("position"))


def _evaluate_spans(
    df: DataFrame,
    key_cols: Sequence[str],
    sizes: Sequence[int],
    classifiers: Sequence[Classifier],
) -> DataFrame:
    """Compute per-partition confusion counts for each batch size. The largest is the span size."""

    def evaluate_partition(
        record_batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        confusion = Counter()
        for span in _iter_span_tables(record_batches, max(sizes)):
            confusion.update(_iter_confusion_keys(span, sizes, classifiers))
        columns = (
            np.array([(*key, n) for key, n in confusion.items()], np.int64)
            .reshape(-1, 5)
            .T
        )
        yield pa.record_batch(list(columns), [*_CONFUSION_KEYS, "n"])

    is_train = split_bucket(key_cols) < TRAIN_PERCENT
    reports = df.select(
        "position",
        LABEL_COL,
        tokens(TEXT_COL).alias(TEXT_COL),
        is_train.alias("trains"),
    )
    return reports.mapInArrow(evaluate_partition, _SCHEMA)


def _iter_span_tables(
    record_batches: Iterable[pa.RecordBatch], span_size: int
) -> Iterator[pa.Table]:
    """Yield one table per span from a partition's reports, which must be ordered by position."""

    def iter_slices() -> Iterator[pa.RecordBatch]:
        for batch in record_batches:
            _, starts = np.unique(
                batch["position"].to_numpy() // span_size, return_index=True
            )
            yield from (
                batch[start:stop] for start, stop in pairwise([*starts, len(batch)])
            )

    for _, slices in groupby(
        iter_slices(), lambda batch: batch["position"][0].as_py() // span_size
    ):
        yield pa.Table.from_batches(slices)


def _iter_confusion_keys(
    span: pa.Table, sizes: Sequence[int], classifiers: Sequence[Classifier]
) -> Iterator[tuple[int, int, int, int]]:
    """Yield a confusion matrix key for each test report in a span, per size and classifier."""
    row_ids = np.arange(len(span)).repeat(
        pc.list_value_length(span[TEXT_COL]).to_numpy()
    )
    pairs = row_ids << 32 | _ordinal_encode(pc.list_flatten(span[TEXT_COL]))
    pairs, counts = np.unique(pairs, return_counts=True)
    terms = pairs % (1 << 32)
    offsets = pairs.searchsorted(np.arange(len(span) + 1) << 32)
    categories = _ordinal_encode(span[LABEL_COL])
    is_train = span["trains"].to_numpy()
    for size in sizes:
        _, starts = np.unique(span["position"].to_numpy() // size, return_index=True)
        for start, stop in pairwise([*starts, len(span)]):
            rows = slice(start, stop)
            entries = slice(offsets[start], offsets[stop])
            features = Counts(
                terms[entries],
                counts[entries],
                offsets[start : stop + 1] - offsets[start],
            )
            results = fit_predict_batch(
                features, categories[rows], is_train[rows], classifiers
            )
            for model_no, (y_true, y_pred) in enumerate(results):
                labels = np.where(np.isin(y_true, (0, 1)), y_true, 2).tolist()
                is_top_two_or_correct = np.isin(y_pred, (0, 1)) | (y_pred == y_true)
                predicted = np.where(
                    is_top_two_or_correct, np.minimum(y_pred, 2), -1
                ).tolist()
                yield from (
                    (size, model_no, *pair)
                    for pair in zip(labels, predicted, strict=True)
                )


def _ordinal_encode(values: pa.ChunkedArray) -> np.ndarray:
    return pc.index_in(values, values.unique().sort()).to_numpy()
