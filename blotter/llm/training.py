"""Classifier training utilities: bounded sampling of labelled texts and logistic regression."""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.learning.optimise import minimise
from blotter.llm.tables import store
from blotter.storage import create_small_df

_SAMPLING_HASH_RANGE = 1 << 48


@dataclass(frozen=True)
class SampleLimits:
    """Maximum number of documents and bytes per class in a training sample."""

    documents: int = 2_000
    bytes: int = 16 << 20


class LabelledSample(NamedTuple):
    """Full texts with binary labels and sample weights (labelled texts represented by each)."""

    texts: pa.Array
    labels: np.ndarray
    weights: np.ndarray


class LogisticModel(NamedTuple):
    """A fitted logistic regression."""

    slopes: np.ndarray
    intercept: float

    def probability(self, features: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row."""
        return sigmoid((features * self.slopes).sum(axis=1) + self.intercept)


def assign_fold(id_col: str, n_folds: int) -> Column:
    """Assign each document a fold using the CRC-32 of its id as a string, modulo ``n_folds``."""
    return F.crc32(F.col(id_col).cast("string")) % n_folds


def draw_labelled_sample(
    docs: DataFrame, labels: DataFrame, label_col: str, limits: SampleLimits
) -> LabelledSample:
    """Sample distinct texts from each class by hash, so results are reproducible across clusters.

    Labels other than 0 and 1 are ignored, as are empty texts and texts larger than the byte limit.
    """
    sampling_hash = F.pmod(F.xxhash64("text"), F.lit(_SAMPLING_HASH_RANGE)).alias(
        "draw"
    )
    labels_df = labels.select("doc_id", F.col(label_col).cast("int").alias("label"))
    labels_df = labels_df.filter("label IN (0, 1)")
    sizes_df = docs.select(
        "doc_id", sampling_hash, F.octet_length("text").alias("size")
    )
    eligible_df = sizes_df.filter(F.col("size").between(1, limits.bytes)).join(
        labels_df, "doc_id"
    )
    distinct_df = store(
        eligible_df.groupBy("label", "draw", "size").agg(
            F.min("doc_id").alias("doc_id")
        )
    )
    counts = dict(distinct_df.groupBy("label").count().collect())
    fractions = [
        min(1.0, (2 * limits.documents + 100) / counts.get(label, 1))
        for label in (0, 1)
    ]
    candidates_df = distinct_df.filter(
        F.col("draw") < F.lit(fractions)[F.col("label")] * _SAMPLING_HASH_RANGE
    )
    selected = []
    n_documents = [0, 0]
    n_bytes = [0, 0]
    for label, text_hash, size, doc_id in sorted(candidates_df.collect()):
        if (
            n_documents[label] < limits.documents
            and n_bytes[label] + size <= limits.bytes
        ):
            selected.append((doc_id, text_hash, label))
            n_documents[label] += 1
            n_bytes[label] += size
    selected_df = create_small_df(
        docs.sparkSession, selected, "doc_id long, draw long, label long"
    )
    sample_df = docs.select("doc_id", sampling_hash, "text").join(
        F.broadcast(selected_df), ["doc_id", "draw"]
    )
    table = sample_df.select("draw", "label", "text").distinct().toArrow()
    table = table.sort_by([("draw", "ascending"), ("label", "ascending")])
    sample_labels = table["label"].to_numpy()
    weights = np.array(
        [counts.get(label, 0) / max(n_documents[label], 1) for label in (0, 1)]
    )
    return LabelledSample(
        table["text"].combine_chunks(), sample_labels, weights[sample_labels]
    )


def fit_logistic(
    features: np.ndarray, labels: np.ndarray, weights: np.ndarray, penalty: float = 1.0
) -> LogisticModel:
    """Fit a weighted logistic regression with an L2 penalty on the standardised coefficients."""
    mean, std = column_mean_and_std(features)
    design_matrix = np.column_stack([(features - mean) / std, np.ones(len(features))])
    weights, penalties = weights / weights.mean(), np.append(
        np.full(len(mean), penalty), 1e-3
    )

    def loss_and_gradient(theta: np.ndarray) -> tuple[float, np.ndarray]:
        logits = design_matrix @ theta
        loss = (
            weights @ (np.logaddexp(0, logits) - labels * logits)
            + penalties @ theta**2 / 2
        )
        return (
            loss,
            (weights * (sigmoid(logits) - labels)) @ design_matrix + penalties * theta,
        )

    theta = minimise(loss_and_gradient, np.zeros(design_matrix.shape[1]))
    return LogisticModel(theta[:-1] / std, theta[-1] - theta[:-1] @ (mean / std))


def column_mean_and_std(features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each column's mean and standard deviation. Constant columns get a deviation of 1."""
    std = features.std(axis=0)
    return features.mean(axis=0), np.where(std > 1e-9, std, 1.0)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function in a numerically stable form that avoids overflow."""
    return np.exp(-np.logaddexp(0, -logits))
