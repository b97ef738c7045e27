"""Log the test-set predictions of each batch's models in the format that evaluation jobs read."""

from functools import partial
from itertools import accumulate, batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from blotter.learning.classifiers import DEFAULT_CLASSIFIERS, Logistic, fit_all
from blotter.learning.corpus import (
    LABEL_COL,
    TEST_FOLD,
    TEXT_COL,
    build_corpus,
    split_reports,
)
from blotter.learning.models import predict_holdout
from blotter.operators.encoding import frequency_codes
from blotter.operators.evaluation import top_k_by_confidence
from blotter.operators.ranking import with_rank
from blotter.operators.relational import join_summary, union_all
from blotter.schema import MODEL_NAMES
from blotter.session import MAX_CONCURRENT_JOBS, map_concurrently, run_concurrently
from blotter.sources.envelopes import RECORD_KEY
from blotter.sources.tables import SCHEMAS
from blotter.storage import materialize, read_output, write_partitions
from blotter.streaming.batches import Batches, Lines, on_whole_batches

LOG_TABLE = "past_predictions.parquet"
LOG_SCHEMA = f"{SCHEMAS['past_predictions']}, line_id bigint, record_key string"
LOGGED_MODELS = (*MODEL_NAMES, "lr_tfidf")


def store_predictions(batches: Batches) -> None:
    """Fit four classifiers on each trainable batch and log their test-set predictions.

    The log is the ``past_predictions`` table, so the output directory can serve as the data
    directory for evaluation queries. ``label_codes`` maps each batch's codes to categories, and
    ``top_predictions`` holds each model's ten highest-confidence predictions of the most frequent
    category.
    """
    # Reserve one ID per feed record and model, so IDs are independent of trigger boundaries.
    record_offsets = accumulate(
        batches.sizes.values(), initial=batches.n_records_before
    )
    first_ids = {
        batch_id: len(LOGGED_MODELS) * offset
        for batch_id, offset in zip(batches.ids, record_offsets, strict=False)
    }
    for batch_ids in batched(batches.pending(LOG_TABLE), MAX_CONCURRENT_JOBS):
        results = map_concurrently(
            batches.trigger.spark, partial(_predict_batch, batches), batch_ids
        )
        predictions_by_batch = {
            batch_id: predictions.withColumn("first_id", F.lit(first_ids[batch_id]))
            for batch_id, predictions in zip(batch_ids, results, strict=True)
            if predictions is not None
        }
        if predictions_by_batch:
            label_codes = materialize(
                _build_label_codes(batches, list(predictions_by_batch))
            )
            _write_predictions(
                union_all(predictions_by_batch.values()),
                label_codes,
                batches.trigger.output,
            )


def log_predictions(
    lines: Lines, output: str, interval: str | None = None
) -> StreamingQuery:
    """Run ``store_predictions`` on the feed."""
    return on_whole_batches(
        lines, (LABEL_COL, TEXT_COL), store_predictions, output, interval
    )


def read_predictions(spark: SparkSession, output: str) -> DataFrame:
    """Read the predictions logged so far."""
    return read_output(spark, output, LOG_TABLE, LOG_SCHEMA)


def _write_predictions(
    predictions: DataFrame, label_codes: DataFrame, output: str
) -> None:
    ranked = with_rank(
        predictions, [*RECORD_KEY, "model_name"], "number", ["batch_id"], start=0
    )
    with_ids = ranked.selectExpr(
        "* EXCEPT (first_id, number)", "first_id + number AS prediction_id"
    )
    prediction_log = join_summary(with_ids, label_codes, ["batch_id", LABEL_COL])
    top_predictions = top_k_by_confidence(
        prediction_log, RECORD_KEY, ["batch_id", "model_name"]
    )
    write_partitions(label_codes, output, "label_codes")
    write_partitions(top_predictions, output, "top_predictions")
    # Write the log last because it marks a batch as complete.
    write_partitions(prediction_log.drop("predicted"), output, LOG_TABLE)


def _predict_batch(batches: Batches, batch_id: int) -> DataFrame | None:
    corpus = build_corpus(batches.one(batch_id), RECORD_KEY)
    if not corpus.features.size or len(corpus.labels) < 2:
        return None

    def predict_with_term_counts() -> DataFrame:
        models = fit_all(DEFAULT_CLASSIFIERS, corpus.training)
        return predict_holdout(corpus, dict(zip(MODEL_NAMES, models, strict=True)))

    def predict_with_tfidf() -> DataFrame:
        tfidf_corpus = build_corpus(corpus.reports, RECORD_KEY, "tfidf")
        return predict_holdout(
            tfidf_corpus, {LOGGED_MODELS[-1]: Logistic().fit(tfidf_corpus.training)}
        )

    predictions = union_all(
        run_concurrently(corpus.spark, predict_with_term_counts, predict_with_tfidf)
    )
    return materialize(predictions.withColumn("batch_id", F.lit(batch_id).cast("long")))


def _build_label_codes(batches: Batches, batch_ids: list[int]) -> DataFrame:
    """Encode each batch's labels by descending training frequency, with test-only labels last."""
    reports_with_folds = union_all(
        split_reports(batches.one(batch_id), RECORD_KEY).withColumn(
            "batch_id", F.lit(batch_id).cast("long")
        )
        for batch_id in batch_ids
    )
    train_counts = reports_with_folds.groupBy("batch_id", LABEL_COL).agg(
        F.count_if(F.col("fold") != TEST_FOLD).alias("n")
    )
    label_codes = frequency_codes(train_counts, LABEL_COL, ["batch_id"])
    return label_codes.select(
        "batch_id", LABEL_COL, F.col("code").cast("int").alias("label_code")
    )
