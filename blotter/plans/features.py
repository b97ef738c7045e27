"""Feature engineering and feature selection queries for incidents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.splitting import split_bucket, split_side
from blotter.functions.text import tokens, without_stop_words
from blotter.learning.corpus import LABEL_COL, TEXT_COL
from blotter.learning.inspection import build_feature_table
from blotter.operators import bag_of_words, encoding
from blotter.operators.counting import value_counts
from blotter.operators.feature_scores import best_features, chi2_scores
from blotter.operators.relational import repartition_small_scan
from blotter.schema import COORDINATES, INCIDENT_KEY
from blotter.sources.tables import read_incidents


def _read_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(
        read_incidents(spark, data_dir).select(*INCIDENT_KEY, LABEL_COL, TEXT_COL)
    )


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each incident's hash bucket and its assignment in the 70/30 train/test split."""
    bucket = split_bucket(INCIDENT_KEY).alias("bucket_no")
    bucketed = read_incidents(spark, data_dir).select(*INCIDENT_KEY, bucket)
    return bucketed.withColumn("side", split_side(F.col("bucket_no")))


def min_max_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale both coordinates of each incident to [0, 1]."""
    scaled = encoding.min_max_scale(read_incidents(spark, data_dir), COORDINATES)
    return scaled.selectExpr(*INCIDENT_KEY, "x AS x_scaled", "y AS y_scaled")


def label_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's count and label index, starting at 0 for the most frequent."""
    codes = encoding.frequency_codes(
        value_counts(read_incidents(spark, data_dir), LABEL_COL), LABEL_COL
    )
    return codes.selectExpr(LABEL_COL, "n", "int(code) AS label_code")


def categorical_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode six categorical columns as indices ordered by descending frequency."""
    columns = (
        "dates",
        "day_of_week",
        "pd_district",
        "resolution",
        "address",
        "category",
    )
    return encoding.encode_by_frequency(
        read_incidents(spark, data_dir), columns, INCIDENT_KEY
    )


def chi2_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the chi-squared score of each scaled coordinate against the category."""
    return chi2_scores(read_incidents(spark, data_dir), categorical=())


def chi2_categorical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score encoded weekday, district, resolution and address against category by chi-squared."""
    return chi2_scores(read_incidents(spark, data_dir), numeric=())


def select_k_best(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the top four of the six candidate features by chi-squared score."""
    return best_features(chi2_scores(read_incidents(spark, data_dir)), k=4)


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each description into tokens with 1-based positions, including stop words."""
    token_cols = F.posexplode(tokens(TEXT_COL, stop_words=())).alias(
        "position", "token"
    )
    exploded = _read_descriptions(spark, data_dir).select(*INCIDENT_KEY, token_cols)
    return exploded.selectExpr(*INCIDENT_KEY, "position + 1 AS token_no", "token")


def remove_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove stop words from each description and count the tokens kept and removed."""
    return (
        _read_descriptions(spark, data_dir)
        .withColumn("words", tokens(TEXT_COL, stop_words=()))
        .withColumn("kept", without_stop_words("words"))
        .selectExpr(
            *INCIDENT_KEY,
            "array_join(kept, ' ') AS filtered",
            "size(kept) AS n_kept",
            "size(words) - size(kept) AS n_removed",
        )
    )


def vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10,000 most frequent terms with a document frequency of at least five."""
    texts = bag_of_words.distinct_texts(read_incidents(spark, data_dir), TEXT_COL)
    terms = bag_of_words.fit_vocabulary(texts)
    return terms.selectExpr(
        "term", "term_index", "n_occurrences", "n_texts AS n_incidents"
    )


def term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each vocabulary term per description (bag of words)."""
    incidents = _read_descriptions(spark, data_dir)
    return bag_of_words.term_counts(incidents, TEXT_COL, INCIDENT_KEY).drop("n_texts")


def tf_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute TF-IDF weights for the vocabulary terms in each description."""
    return bag_of_words.term_tfidf(
        _read_descriptions(spark, data_dir), TEXT_COL, INCIDENT_KEY
    )


def hashed_tf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each description's term frequencies using feature hashing with 10,000 buckets."""
    return bag_of_words.bucket_counts(
        _read_descriptions(spark, data_dir), TEXT_COL, INCIDENT_KEY
    )


def hashed_tf_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute TF-IDF weights from the hashed term frequencies."""
    return bag_of_words.bucket_tfidf(
        _read_descriptions(spark, data_dir), TEXT_COL, INCIDENT_KEY
    )


def text_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build classifier input for labelled incidents: split, label index and term counts."""
    return build_feature_table(_read_descriptions(spark, data_dir), INCIDENT_KEY)
