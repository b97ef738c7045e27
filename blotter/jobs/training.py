"""Train classifiers on a table of reports, for model comparison or inference."""

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame

from blotter.learning.classifiers import DEFAULT_CLASSIFIERS, Classifier
from blotter.learning.corpus import TEXT_COL, build_corpus
from blotter.learning.models import (
    RATIO_SCHEMA,
    load_model,
    predict,
    save_model,
    save_models,
    train_and_score,
    train_model,
)
from blotter.operators.bag_of_words import MIN_DOC_FREQ
from blotter.storage import create_small_df, write_table

REPORT_SCHEMA = f"model_name string, n_train bigint, n_test bigint, {RATIO_SCHEMA}"


def train_classifiers(
    reports: DataFrame,
    key_cols: Sequence[str],
    output: str,
    classifiers: Sequence[Classifier] = DEFAULT_CLASSIFIERS,
) -> DataFrame:
    """Train each classifier, save it under ``models`` and write its holdout scores to ``report``.

    All metrics in a row of ``report`` come from the exact model that was saved.
    """
    corpus = build_corpus(reports, key_cols)
    if not corpus.features.size:
        raise ValueError(
            f"no word occurs in {MIN_DOC_FREQ} training reports: nothing can be learned"
        )
    models = train_and_score(corpus, classifiers)
    save_models(corpus.spark, models, output)
    rows = [
        (model.name, corpus.n_train, corpus.n_test, *model.scores.ratios)
        for model in models
    ]
    return write_table(
        create_small_df(corpus.spark, rows, REPORT_SCHEMA), output, "report"
    )


def publish_model(
    reports: DataFrame, key_cols: Sequence[str], classifier: Classifier, output: str
) -> PipelineModel | None:
    """Train on all labelled reports with no holdout, then save, reload and return the model."""
    model = train_model(build_corpus(reports, key_cols, train_percent=100), classifier)
    if model is None:
        return None
    save_model(model, output, classifier.name)
    return load_model(output, classifier.name)


def label_reports(
    reports: DataFrame, key_cols: Sequence[str], model: PipelineModel, output: str
) -> DataFrame:
    """Write each report's predicted category and confidence to ``suggestions``."""
    predictions = predict(model, reports.select(*key_cols, TEXT_COL)).select(
        *key_cols, "predicted", "confidence"
    )
    return write_table(predictions, output, "suggestions")
