"""Term counts and TF-IDF weights as human-readable, long-format tables.

Terms are counted within each document's row. Only the vocabulary and the document frequencies
need a shuffle, and both are bounded in size, so they are joined back with a broadcast.
"""

from collections.abc import Sequence

from pyspark.ml.feature import CountVectorizerModel, HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions.text import tokens
from blotter.functions.vectors import explode_vector
from blotter.operators.ranking import top_ranked, with_rank
from blotter.storage import materialize

VOCABULARY_SIZE = 10_000
HASH_BUCKETS = 10_000
# Below this document frequency, terms are dropped and hash buckets get zero weight.
MIN_DOC_FREQ = 5


def distinct_texts(
    df: DataFrame, text_col: str, by: Sequence[Column | str] = ()
) -> DataFrame:
    """Deduplicate texts per group, returning their ``tokens`` and row count as ``weight``.

    Reports mostly use standard wording, so deduplicating leaves far fewer texts to tokenize.
    """
    docs_df = df.groupBy(*by, text_col).agg(F.count("*").alias("weight"))
    return docs_df.withColumn("tokens", tokens(text_col)).drop(text_col)


def fit_vocabulary(
    docs_df: DataFrame,
    vocab_size: int = VOCABULARY_SIZE,
    min_doc_freq: int = MIN_DOC_FREQ,
) -> DataFrame:
    """Return the most frequent terms in ``distinct_texts`` output, with a 0-based ``term_index``.

    Ties are broken in code-point order, whereas ``CountVectorizer`` depends on partitioning.
    """
    terms_df = _frequent_terms(docs_df, min_doc_freq)
    return top_ranked(
        terms_df, [F.desc("n_occurrences"), "term"], vocab_size, "term_index", start=0
    )


def fit_vocabularies(docs_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Fit one vocabulary per group, as in ``fit_vocabulary``, for any number of groups."""
    terms_df = _frequent_terms(docs_df, MIN_DOC_FREQ, by)
    order_by = [F.desc("n_occurrences"), "term"]
    ranked_df = with_rank(terms_df, order_by, "term_index", by, start=0)
    return ranked_df.filter(F.col("term_index") < VOCABULARY_SIZE)


def vocabulary_terms(vocab_df: DataFrame) -> list[str]:
    """Collect the terms of a fitted vocabulary in index order."""
    return [term for _, term in sorted(vocab_df.select("term_index", "term").collect())]


def build_count_vectorizer(terms: Sequence[str]) -> CountVectorizerModel:
    """Build a pipeline stage that converts ``tokens`` to a ``features`` count vector."""
    # Vectors need at least one element. The empty string is never a token, so its count stays 0.
    return CountVectorizerModel.from_vocabulary(
        list(terms) or [""], "tokens", "features"
    )


def term_counts(df: DataFrame, text_col: str, key_cols: Sequence[str]) -> DataFrame:
    """Return ``term_index``, ``term``, ``n`` and ``n_texts`` for each row's vocabulary terms."""
    vocab_df = materialize(fit_vocabulary(distinct_texts(df, text_col)))
    vectorizer = build_count_vectorizer(vocabulary_terms(vocab_df))
    vectors_df = vectorizer.transform(
        df.select(*key_cols, tokens(text_col).alias("tokens"))
    )
    counts_df = _explode_counts(vectors_df, key_cols, "term_index")
    return counts_df.join(F.broadcast(vocab_df), "term_index").select(
        *key_cols, "term_index", "term", "n", "n_texts"
    )


def term_tfidf(df: DataFrame, text_col: str, key_cols: Sequence[str]) -> DataFrame:
    """Compute the TF-IDF ``weight`` of each vocabulary term in each row's text."""
    tfidf = F.col("n") * _inverse_doc_frequency("n_texts", df.count())
    return term_counts(df, text_col, key_cols).select(
        *key_cols, "term_index", "term", tfidf.alias("weight")
    )


def bucket_counts(
    df: DataFrame, text_col: str, key_cols: Sequence[str], n_buckets: int = HASH_BUCKETS
) -> DataFrame:
    """Return the token count ``n`` for each row and hash bucket ``bucket_no``."""
    return _hash_tokens(
        df.select(*key_cols, tokens(text_col).alias("tokens")), key_cols, n_buckets
    )


def bucket_doc_frequencies(
    docs_df: DataFrame, n_buckets: int = HASH_BUCKETS
) -> DataFrame:
    """Compute each hash bucket's document frequency ``df`` from ``distinct_texts`` output."""
    hashed_df = _hash_tokens(docs_df, ["weight"], n_buckets)
    return hashed_df.groupBy("bucket_no").agg(F.sum("weight").alias("df"))


def bucket_tfidf(
    df: DataFrame,
    text_col: str,
    key_cols: Sequence[str],
    n_buckets: int = HASH_BUCKETS,
    min_doc_freq: int = MIN_DOC_FREQ,
) -> DataFrame:
    """Compute the ``tf``, ``df`` and TF-IDF ``weight`` columns for each row and hash bucket."""
    doc_freq_df = bucket_doc_frequencies(distinct_texts(df, text_col), n_buckets)
    tfidf = F.col("n") * _inverse_doc_frequency("df", df.count())
    return (
        bucket_counts(df, text_col, key_cols, n_buckets)
        .join(F.broadcast(doc_freq_df), "bucket_no")
        .select(
            *key_cols,
            "bucket_no",
            F.col("n").alias("tf"),
            "df",
            F.when(F.col("df") >= min_doc_freq, tfidf).otherwise(0.0).alias("weight"),
        )
    )


def _frequent_terms(
    docs_df: DataFrame, min_doc_freq: int, by: Sequence[str] = ()
) -> DataFrame:
    # Append each text's distinct tokens so one explode yields both term and document frequencies.
    exploded_df = docs_df.select(
        *by,
        "weight",
        F.size("tokens").alias("length"),
        F.posexplode(F.concat("tokens", F.array_distinct("tokens"))).alias(
            "position", "term"
        ),
    )
    counts_df = exploded_df.groupBy(*by, "term").agg(
        F.expr("sum(weight) FILTER (WHERE position < length)").alias("n_occurrences"),
        F.expr("sum(weight) FILTER (WHERE position >= length)").alias("n_texts"),
    )
    return counts_df.filter(F.col("n_texts") >= min_doc_freq)


def _hash_tokens(
    docs_df: DataFrame, keep_cols: Sequence[str], n_buckets: int
) -> DataFrame:
    hashing_tf = HashingTF(
        inputCol="tokens", outputCol="features", numFeatures=n_buckets
    )
    return _explode_counts(hashing_tf.transform(docs_df), keep_cols, "bucket_no")


def _explode_counts(
    vectors_df: DataFrame, keep_cols: Sequence[str], index_col: str
) -> DataFrame:
    exploded_df = vectors_df.select(*keep_cols, explode_vector("features"))
    return exploded_df.select(
        *keep_cols,
        F.col("index").alias(index_col),
        F.col("value").cast("int").alias("n"),
    )


def _inverse_doc_frequency(doc_freq_col: str, n_docs: int) -> Column:
    return F.log((n_docs + 1) / (F.col(doc_freq_col) + 1))
