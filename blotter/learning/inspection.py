"""Expose features and model parameters as flat tables for inspection and downstream tools."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions.text import tokens
from blotter.functions.vectors import sparse_vector_entries, explode_vector
from blotter.learning.classifiers import Classifier
from blotter.learning.corpus import (
    LABEL_COL,
    TEST_FOLD,
    TEXT_COL,
    Corpus,
    count_features,
    decode_label,
    split_reports,
)
from blotter.operators.bag_of_words import distinct_texts
from blotter.operators.counting import count_by, group_total
from blotter.operators.encoding import frequency_codes
from blotter.operators.relational import join_summary
from blotter.session import run_concurrently
from blotter.storage import create_small_df


def build_feature_table(reports: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return each labelled report's ``side``, ``label_code`` and word counts as ``index:count``.

    No model is fitted, so label codes stay in a DataFrame and there is no limit on categories.
    """
    split_df = split_reports(reports, key_cols)
    train_df = split_df.filter(F.col("fold") != TEST_FOLD)
    features, codes = run_concurrently(
        reports.sparkSession,
        lambda: count_features(distinct_texts(train_df, TEXT_COL)),
        lambda: frequency_codes(count_by(train_df, LABEL_COL), LABEL_COL).drop("n"),
    )
    encoded_df = join_summary(split_df, codes, [LABEL_COL])
    vectors = features.add_to(encoded_df.withColumn("tokens", tokens(TEXT_COL)))
    indices, counts = sparse_vector_entries("features")
    entries_df = vectors.withColumns(
        {"indexes": indices.cast("array<string>"), "counts": counts.cast("array<int>")}
    )
    entry_strings = F.expr(
        "zip_with(indexes, counts, (index, n) -> concat(index, ':', string(n)))"
    )
    return entries_df.select(
        *key_cols,
        F.when(F.col("fold") == TEST_FOLD, "test").otherwise("train").alias("side"),
        F.col("code").cast("int").alias("label_code"),
        F.array_join(entry_strings, " ").alias("features"),
    )


def category_confusion(corpus: Corpus, classifier: Classifier) -> DataFrame:
    """Count test reports (``n``) by true and ``predicted`` category, using deduplicated texts."""
    test_df = corpus.vectors.filter(F.col("fold") == TEST_FOLD)
    if corpus.n_train:
        test_df = classifier.fit(corpus.training).transform(test_df)
    predicted = (
        decode_label(corpus.labels, "prediction") if corpus.n_train else F.lit(None)
    )
    grouped = test_df.groupBy(LABEL_COL, predicted.cast("string").alias("predicted"))
    return grouped.agg(F.sum("weight").alias("n"))


def bayes_parameters(corpus: Corpus, smoothing: float = 1) -> DataFrame:
    """Compute naive Bayes parameters from a word count corpus, one row per category and term."""
    terms = create_small_df(
        corpus.spark, enumerate(corpus.features.terms), "index int, term string"
    )
    train_df = corpus.vectors.filter(F.col("fold") != TEST_FOLD)
    counts = (
        train_df.select("label_code", "weight", explode_vector("features"))
        .groupBy("label_code", "index")
        .agg(F.expr("sum(weight * bigint(value)) AS n"))
    )
    n_terms = corpus.features.size
    category = decode_label(corpus.labels, "label_code")
    prior = (F.sum("weight") + smoothing) / (
        corpus.n_train + smoothing * len(corpus.labels)
    )
    smoothed_total = group_total(counts, ["label_code"]) + smoothing * n_terms
    likelihood = F.try_divide(F.col("n") + smoothing, smoothed_total)
    return (
        train_df.groupBy("label_code")
        .agg(category.alias(LABEL_COL), F.log(prior).alias("log_prior"))
        .withColumn("index", F.explode(F.sequence(F.lit(0), F.lit(n_terms - 1))))
        .join(F.broadcast(terms), "index")
        .join(counts, ["label_code", "index"], "left")
        .fillna(0, "n")
        .select(
            LABEL_COL,
            "term",
            "n",
            F.log(likelihood).alias("log_likelihood"),
            "log_prior",
        )
    )
