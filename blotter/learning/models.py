"""Assemble, apply, save and evaluate pipelines that map raw text to a category name.

A corpus with no training reports has no model. This is represented by ``None`` throughout, and
produces null predictions and null scores.
"""

from collections.abc import Mapping, Sequence
from threading import BoundedSemaphore
from typing import NamedTuple

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.feature import IndexToString, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.text import tokens, tokens_sql
from blotter.learning.classifiers import Classifier, fit_all
from blotter.learning.corpus import TEST_FOLD, TEXT_COL, Corpus, decode_label
from blotter.operators.evaluation import confusion, compute_model_metrics
from blotter.session import map_concurrently
from blotter.storage import glob_paths, write_marker

# Batches, searches and folds all run concurrently, so their parallelism multiplies. Each trial
# keeps a full grid of models in driver memory until they are scored, so limit trials globally.
CONCURRENT_TRIALS = 3
_TRIAL_SLOTS = BoundedSemaphore(CONCURRENT_TRIALS)


class Scores(NamedTuple):
    """Model metrics on ``n`` reports. ``pair_*`` cover the two most common training categories."""

    n: int = 0
    accuracy: float | None = None
    weighted_f1: float | None = None
    pair_precision: float | None = None
    pair_recall: float | None = None
    pair_f1: float | None = None

    @property
    def ratios(self) -> tuple[float | None, ...]:
        """The five metrics, in ``RATIO_SCHEMA`` order."""
        return self[1:]


RATIO_SCHEMA = ", ".join(f"{name} double" for name in Scores._fields[1:])


class TrainedModel(NamedTuple):
    """A fitted pipeline with its classifier name and holdout scores."""

    name: str
    model: PipelineModel | None = None
    scores: Scores = Scores()


def assemble_pipeline(corpus: Corpus, model: Transformer) -> PipelineModel:
    """Combine a fitted classifier with its tokenizer, feature stages and label decoder."""
    tokenizer = SQLTransformer(
        statement=f"SELECT *, {tokens_sql(TEXT_COL)} AS tokens FROM __THIS__"
    )
    decoder = IndexToString(
        inputCol="prediction", outputCol="predicted", labels=corpus.labels
    )
    return PipelineModel([tokenizer, *corpus.features.stages, model, decoder])


def train_model(corpus: Corpus, classifier: Classifier) -> PipelineModel | None:
    """Fit a classifier on the training split of a corpus."""
    return (
        assemble_pipeline(corpus, classifier.fit(corpus.training))
        if corpus.n_train
        else None
    )


def train_and_score(
    corpus: Corpus, classifiers: Sequence[Classifier]
) -> list[TrainedModel]:
    """Fit and score several classifiers. The corpus must have training reports."""
    models = fit_all(classifiers, corpus.training)
    scores = fold_scores(corpus, models)
    return [
        TrainedModel(classifier.name, assemble_pipeline(corpus, model), score)
        for classifier, model, score in zip(classifiers, models, scores, strict=True)
    ]


def predict(model: PipelineModel | None, reports: DataFrame) -> DataFrame:
    """Add ``predicted``, ``predicted_code``, ``confidence`` and ``probability`` (by label code).

    Rows are scored independently, so this needs no shuffle and also works on streaming DataFrames.
    """
    if model is None:
        return reports.selectExpr(
            "*",
            "string(NULL) AS predicted",
            "int(NULL) AS predicted_code",
            "CAST(NULL AS array<double>) AS probability",
            "double(NULL) AS confidence",
        )
    predictions = model.transform(reports).select(
        *reports.columns,
        "predicted",
        F.col("prediction").cast("int").alias("predicted_code"),
        vector_to_array(F.col("probability")).alias("probability"),
    )
    return predictions.withColumn("confidence", F.array_max("probability"))


def predict_holdout(corpus: Corpus, models: Mapping[str, Transformer]) -> DataFrame:
    """Return one prediction row per test report and ``model_name``.

    Adds the same columns as ``predict``, except ``confidence``. The reports are read and
    vectorised once for all classifiers.
    """
    reports = corpus.held_out
    df = corpus.features.add_to(reports.withColumn("tokens", tokens(TEXT_COL)))
    for name, model in models.items():
        prediction = F.struct(
            F.lit(name).alias("model_name"),
            F.col("prediction").cast("int").alias("predicted_code"),
            vector_to_array(F.col("probability")).alias("probability"),
        )
        df = model.transform(df).select(*df.columns, prediction.alias(f"_by_{name}"))
    predictions = df.select(
        *reports.columns, F.inline(F.array(*[f"_by_{name}" for name in models]))
    )
    return predictions.withColumn(
        "predicted", decode_label(corpus.labels, "predicted_code")
    )


def save_model(model: PipelineModel | None, output: str, name: str) -> None:
    """Replace the saved model with this name. Does nothing if ``model`` is ``None``.

    Versions alternate between two directories. The new version goes to the inactive one and its
    version marker is written last, so a failure at any point leaves the current model active.
    """
    if model is not None:
        version = (_current_version(output, name) or 0) + 1
        slot_dir = f"{output}/models/{name}/{version % 2}"
        model.write().overwrite().save(slot_dir)
        write_marker(SparkSession.active(), f"{slot_dir}/_version-{version}")


def save_models(
    spark: SparkSession, trained: Sequence[TrainedModel], output: str
) -> None:
    """Save several models concurrently, each under its own name."""
    map_concurrently(
        spark, lambda entry: save_model(entry.model, output, entry.name), trained
    )


def model_path(output: str, name: str) -> str | None:
    """Return the Spark ML directory of the model's current version, or ``None`` if not saved."""
    version = _current_version(output, name)
    return version and f"{output}/models/{name}/{version % 2}"


def load_model(output: str, name: str) -> PipelineModel:
    """Load a saved model. Its only required input column is ``descript``."""
    if (path := model_path(output, name)) is None:
        raise FileNotFoundError(f"no model {name!r} is stored in {output}")
    return PipelineModel.load(path)


def fold_confusion(
    corpus: Corpus, models: Sequence[Transformer], fold: int = TEST_FOLD
) -> DataFrame:
    """Compute confusion counts for several fitted classifiers, by ``model_no``, in one pass."""
    df = corpus.vectors.filter(F.col("fold") == fold)
    for model_no, model in enumerate(models):
        df = model.transform(df).selectExpr(
            *df.columns, f"int(prediction) AS code_{model_no}"
        )
    code_cols = ", ".join(f"code_{model_no}" for model_no in range(len(models)))
    predictions = df.selectExpr(
        "label_code",
        "weight",
        f"posexplode(array({code_cols})) AS (model_no, predicted_code)",
    )
    return confusion(predictions, ["model_no"], "weight")


def fold_scores(
    corpus: Corpus, models: Sequence[Transformer], fold: int = TEST_FOLD
) -> list[Scores]:
    """Score fitted classifiers on a fold. Categories unseen in training count as misclassified."""
    metrics = compute_model_metrics(fold_confusion(corpus, models, fold), ["model_no"])
    by_model = {
        row[0]: row[1:] for row in metrics.select("model_no", *Scores._fields).collect()
    }
    return [Scores(*by_model.get(model_no, ())) for model_no in range(len(models))]


def evaluate_on_fold(
    corpus: Corpus, classifiers: Sequence[Classifier], fold: int = TEST_FOLD
) -> list[Scores]:
    """Fit the classifiers on the training reports outside a fold, and score them on that fold."""
    with _TRIAL_SLOTS:
        examples = (
            corpus.training if fold == TEST_FOLD else corpus.examples_without(fold)
        )
        if not examples.n_distinct:
            return [Scores()] * len(classifiers)
        return fold_scores(corpus, fit_all(classifiers, examples), fold)


def _current_version(output: str, name: str) -> int | None:
    markers = glob_paths(SparkSession.active(), f"{output}/models/{name}/*/_version-*")
    return max((int(marker.rpartition("-")[2]) for marker in markers), default=None)
