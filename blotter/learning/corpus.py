"""Build classifier training examples from labelled reports.

Reports are read once and identical texts are deduplicated into weighted rows. All downstream steps
use those rows, so a text that makes up a third of the table costs no more than any other.
Vocabulary, document frequencies and label codes are fitted on the training set only.
"""

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import Literal

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.feature import ElementwiseProduct, HashingTF, VectorSlicer
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.splitting import TRAIN_PERCENT, split_bucket
from blotter.functions.vectors import sparse_vector_entries
from blotter.operators.bag_of_words import (
    HASH_BUCKETS,
    MIN_DOC_FREQ,
    bucket_doc_frequencies,
    distinct_texts,
    fit_vocabulary,
    build_count_vectorizer,
    vocabulary_terms,
)
from blotter.session import run_concurrently
from blotter.storage import materialize

TEXT_COL = "descript"
LABEL_COL = "category"
# Fold ID of the held-out test set. Training folds are numbered from 0.
TEST_FOLD = -1
# A model has a parameter per class and term, and must fit in a single process's memory.
MAX_CLASSES = 5_000

type Weighting = Literal["counts", "tfidf"]


@dataclass(frozen=True)
class Features:
    """Pipeline stages that map ``tokens`` to a vector of length ``size``, and their vocabulary."""

    stages: Sequence[Transformer]
    size: int
    terms: Sequence[str] = ()

    def add_to(self, texts: DataFrame) -> DataFrame:
        """Add a ``features`` vector column computed from ``tokens``."""
        return PipelineModel(list(self.stages)).transform(texts)


@dataclass(frozen=True)
class Examples:
    """Distinct (``features``, ``label_code``) pairs, with their report count as ``weight``."""

    rows: DataFrame
    n_features: int
    n_classes: int
    n_distinct: int
    total_weight: int
    total_squared_weight: float
    n_cells: int


@dataclass(frozen=True)
class Corpus:
    """Reports split into folds, with the labels and features fitted on the training set.

    ``vectors`` has each distinct text's category, ``fold``, ``features``, code and ``weight``.
    """

    reports: DataFrame
    vectors: DataFrame
    labels: list[str]
    features: Features
    n_train: int
    n_test: int
    n_folds: int

    @property
    def spark(self) -> SparkSession:
        """The Spark session that the reports belong to."""
        return self.reports.sparkSession

    @property
    def held_out(self) -> DataFrame:
        """The test set, with one row per report."""
        return self.reports.filter(F.col("fold") == TEST_FOLD).drop("fold")

    @property
    def is_usable(self) -> bool:
        """Whether there is enough data to train and evaluate a classifier."""
        return self.features.size > 0 and self.n_test > 0 and len(self.labels) > 1

    @cached_property
    def training(self) -> Examples:
        """The examples from all training folds."""
        return self.examples_without(TEST_FOLD)

    def examples_without(self, fold: int) -> Examples:
        """Return the examples from all training folds except ``fold``."""
        train_df = self.vectors.filter(~F.col("fold").isin(TEST_FOLD, fold))
        rows = materialize(
            train_df.groupBy("features", "label_code").agg(
                F.sum("weight").alias("weight")
            )
        )
        sum_exprs = [
            f"coalesce(sum({e}), 0)"
            for e in ("weight", "pow(weight, 2)", "size(terms)")
        ]
        terms, _ = sparse_vector_entries("features")
        stats = (
            rows.withColumn("terms", terms).selectExpr("count(*)", *sum_exprs).first()
        )
        return Examples(rows, max(self.features.size, 1), len(self.labels), *stats)


def label_code(labels: Sequence[str]) -> Column:
    """Encode a report's category as its index in ``labels``, or -1 if it is not listed."""
    return (
        (F.array_position(_labels_literal(labels), F.col(LABEL_COL)) - 1)
        .cast("int")
        .alias("label_code")
    )


def decode_label(labels: Sequence[str], code_col: str) -> Column:
    """Map the label code in ``code_col`` back to its category."""
    return F.get(_labels_literal(labels), F.col(code_col).cast("int"))


def split_reports(
    reports: DataFrame,
    key_cols: Sequence[str],
    n_folds: int = 1,
    train_percent: int = TRAIN_PERCENT,
) -> DataFrame:
    """Return the key, category, text and assigned ``fold`` of each labelled report."""
    folds = [
        bucket % n_folds if bucket < train_percent else TEST_FOLD
        for bucket in range(100)
    ]
    fold = F.get(F.expr(f"array({', '.join(map(str, folds))})"), split_bucket(key_cols))
    return reports.filter(F.col(LABEL_COL).isNotNull()).select(
        *key_cols, LABEL_COL, TEXT_COL, fold.alias("fold")
    )


def build_corpus(
    reports: DataFrame,
    key_cols: Sequence[str],
    weighting: Weighting = "counts",
    n_folds: int = 1,
    train_percent: int = TRAIN_PERCENT,
) -> Corpus:
    """Split reports into folds by key, then fit the label encoding and text features."""
    split_df = split_reports(reports, key_cols, n_folds, train_percent)
    texts = materialize(distinct_texts(split_df, TEXT_COL, ["fold", LABEL_COL]))
    fit_features = {"counts": count_features, "tfidf": _fit_tfidf_features}[weighting]
    (class_sizes, n_test), features = run_concurrently(
        reports.sparkSession,
        lambda: _count_reports_by_class(texts),
        lambda: fit_features(texts.filter(F.col("fold") != TEST_FOLD)),
    )
    labels = sorted(class_sizes, key=lambda label: (-class_sizes[label], label))
    vectors = features.add_to(texts).select(
        LABEL_COL, "fold", "features", label_code(labels), "weight"
    )
    return Corpus(
        split_df, vectors, labels, features, sum(class_sizes.values()), n_test, n_folds
    )


def _labels_literal(labels: Sequence[str]) -> Column:
    # A single JSON literal is much faster to build and plan than thousands of separate literals.
    return F.from_json(F.lit(json.dumps(list(labels))), "array<string>")


def _count_reports_by_class(texts: DataFrame) -> tuple[dict[str, int], int]:
    """Return the training report count per category and the total test report count."""
    train_label = F.when(F.col("fold") != TEST_FOLD, F.col(LABEL_COL))
    counts = texts.groupBy(train_label).agg(F.sum("weight"))
    # Allow one extra row for the test set and another to detect too many classes.
    class_sizes = dict(counts.limit(MAX_CLASSES + 2).collect())
    n_test = class_sizes.pop(None, 0)
    if len(class_sizes) > MAX_CLASSES:
        raise ValueError(f"at most {MAX_CLASSES:,} categories are supported")
    return class_sizes, n_test


def count_features(texts: DataFrame) -> Features:
    """Fit word count features on the output of ``distinct_texts``."""
    terms = vocabulary_terms(fit_vocabulary(texts))
    return Features([build_count_vectorizer(terms)], len(terms), terms)


def _fit_tfidf_features(texts: DataFrame) -> Features:
    """Fit hashed TF-IDF features without Spark's ``IDF``, which doesn't support weighted rows.

    Rare buckets always have zero weight, so dropping them shrinks the model with identical results.
    """
    doc_freqs = sorted(
        bucket_doc_frequencies(texts).filter(F.col("df") >= MIN_DOC_FREQ).collect()
    )
    if not doc_freqs:
        return Features([build_count_vectorizer([])], 0)
    (n_texts,) = texts.agg(F.sum("weight")).first()
    idf_weights = Vectors.dense(
        [math.log((n_texts + 1) / (freq + 1)) for _, freq in doc_freqs]
    )
    stages = [
        HashingTF(inputCol="tokens", outputCol="buckets", numFeatures=HASH_BUCKETS),
        VectorSlicer(
            inputCol="buckets",
            outputCol="common",
            indices=[idx for idx, _ in doc_freqs],
        ),
        ElementwiseProduct(
            inputCol="common", outputCol="features", scalingVec=idf_weights
        ),
    ]
    return Features(stages, len(doc_freqs))
