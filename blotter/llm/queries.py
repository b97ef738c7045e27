"""Queries that run each operator with its production settings on a directory of tables.

The directory contains ``documents`` and, for some queries, ``labels`` or ``benchmark``. Each query
returns one row per document, with digests instead of text so that runs are cheap to compare.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.decontamination import find_contamination
from blotter.llm.mixing import cyclic_weights, plan_mix
from blotter.llm.near_duplicates import group_near_duplicates
from blotter.llm.quality import QualityModel, score_quality, train_quality
from blotter.llm.repeated_bytes import remove_repeated_bytes
from blotter.llm.repeated_lines import remove_repeated_lines
from blotter.llm.repeated_passages import remove_repeated_passages
from blotter.llm.sharding import assign_shards
from blotter.llm.tables import read_documents, text_or_empty
from blotter.llm.toxicity import score_toxicity, train_toxicity
from blotter.llm.training import assign_fold
from blotter.llm.winnowing import with_fingerprints
from blotter.sources.tables import read_with_inferred_schema

N_SHARDS = 40
SOURCE_WEIGHTS = (5, 2, 1)
# (number of folds, fold held out from training) for each classifier.
TOXICITY_HOLDOUT = (5, 0)
QUALITY_HOLDOUT = (3, 1)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose five-word shingle sets have a Jaccard similarity of at least 75%."""
    return group_near_duplicates(read_documents(spark, data_dir))


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all occurrences of every 400-byte substring that appears more than once."""
    return remove_repeated_bytes(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every 50-word passage that also appears in an earlier document."""
    # Normalise whitespace, skipping single spaces because they need no replacement.
    normalised_text = F.regexp_replace("kept_text", r"\s(?:\s+|(?<! ))", " ")
    return remove_repeated_passages(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(F.trim(normalised_text), 256).alias("kept_sha256"),
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every line within edit distance 2 of an earlier line."""
    return remove_repeated_lines(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_lines",
        "n_removed",
        F.sha2("kept_text", 256).alias("kept_sha256"),
        "removed",
    )


def fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute winnowing fingerprints that detect any match of at least 12 words."""
    return with_fingerprints(read_documents(spark, data_dir)).select(
        "doc_id", "fingerprint"
    )


def shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the documents to 40 shards of nearly equal byte size."""
    checksum = F.crc32(text_or_empty()).alias("text_crc32")
    docs = read_documents(spark, data_dir).select("doc_id", "text", checksum)
    law_col = F.lit("bytes").alias("law")
    grown_shard_col = F.lit(None).cast("int").alias("grown_shard")
    sharded = assign_shards(docs, N_SHARDS)
    return sharded.select(
        "doc_id", "size", "text_crc32", law_col, "shard", "slot", grown_shard_col
    )


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, with a fifth of the labels held out."""
    docs = read_documents(spark, data_dir)
    held_out = _is_held_out(*TOXICITY_HOLDOUT)
    model = train_toxicity(
        docs, read_with_inferred_schema(spark, data_dir, "labels").filter(~held_out)
    )
    return _select_predictions(score_toxicity(docs, model), held_out)


def quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality, with a third of the labels held out."""
    docs = read_documents(spark, data_dir)
    scored = score_quality(docs, build_quality_model(docs, data_dir))
    return _select_predictions(scored, _is_held_out(*QUALITY_HOLDOUT))


def contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match benchmark 13-grams and flag documents where they cover at least 5% of the words."""
    benchmark = read_with_inferred_schema(spark, data_dir, "benchmark")
    return find_contamination(read_documents(spark, data_dir), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix the sources with cyclic weights 5, 2, 1, 5, ..., targeting the corpus word count."""
    plan = build_mix_plan(read_documents(spark, data_dir))
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "portions"
    )


def build_quality_model(docs: DataFrame, data_dir: str) -> QualityModel | None:
    """Train a quality model on ``docs`` using the training labels in ``data_dir``."""
    labels = read_with_inferred_schema(docs.sparkSession, data_dir, "labels")
    return train_quality(docs, labels.filter(~_is_held_out(*QUALITY_HOLDOUT)))


def build_mix_plan(docs: DataFrame) -> DataFrame:
    """Build the mix plan for ``docs`` using the production source weights."""
    return plan_mix(docs, cyclic_weights(docs, SOURCE_WEIGHTS))


def _is_held_out(n_folds: int, fold: int) -> Column:
    return assign_fold("doc_id", n_folds).eqNullSafe(fold)


def _select_predictions(scored: DataFrame, held_out: Column) -> DataFrame:
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)
