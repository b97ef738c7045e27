"""Document quality scoring with a linear-chain conditional random field (CRF) over lines.

The CRF labels each line good or bad from its own features and from the features and labels of the
adjacent lines. A document's score is derived from the expected fraction of its bytes in good lines
under the CRF marginals.

Training labels are document-level only. Every line of a good document is labelled good. In a bad
document, a per-line classifier first relabels lines that look good, such as a licence below spam.
"""

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.crf import LinearChainCRF, fit_crf
from blotter.llm.line_features import LineFeatures, extract_line_features
from blotter.llm.tables import filter_documents, with_struct_fields
from blotter.llm.texts import (
    lengths_to_bounds,
    flatten,
    bounds_to_row_indices,
    slices_by_size,
)
from blotter.llm.training import (
    LogisticModel,
    LabelledSample,
    SampleLimits,
    fit_logistic,
    draw_labelled_sample,
    column_mean_and_std,
)


class QualityModel(NamedTuple):
    """Feature scaling parameters, the CRF, and a monotonic calibration from good share to score."""

    centre: np.ndarray
    scale: np.ndarray
    chain: LinearChainCRF
    calibration: LogisticModel | None = None

    def good_lines(self, lines: LineFeatures) -> np.ndarray:
        """Return the marginal probability that each line is good."""
        features = _build_context_features(lines, self.centre, self.scale)
        # Round off batch-dependent floating-point noise so that identical texts get the same score.
        return self.chain.marginals(features, lines.opens).ones.round(8)


def train_quality(
    docs: DataFrame, labels: DataFrame, bound: SampleLimits = SampleLimits()
) -> QualityModel | None:
    """Train on ``labels.quality``, where 1 is good. Return None if either class is missing."""
    return fit_quality(draw_labelled_sample(docs, labels, "quality", bound))


def score_quality(docs: DataFrame, model: QualityModel | None) -> DataFrame:
    """Add ``line_scores`` for lines with words, their byte-weighted ``good_share``, and ``score``.

    All values are in [0, 1] and depend only on the text, so ids may be null. A text with no words
    scores 0. If ``model`` is None, every other text scores 1.
    """

    @F.arrow_udf("line_scores array<double>, good_share double, score double")
    def score_udf(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [_score_texts(model, texts[chunk]) for chunk in slices_by_size(texts)]
        )

    return with_struct_fields(docs, score_udf("text"))


def drop_low_quality(
    docs: DataFrame, model: QualityModel | None, threshold: float = 0.5
) -> DataFrame:
    """Return the documents that score at least ``threshold``, with their columns unchanged."""
    return filter_documents(
        docs, partial(score_quality, model=model), F.col("score") >= threshold
    )


def fit_quality(sample: LabelledSample) -> QualityModel | None:
    """Fit the CRF and its calibration to a sample. Return None if either class is missing."""
    if not len(sample.labels):
        return None
    batches = [
        extract_line_features(flatten(sample.texts[chunk]))
        for chunk in slices_by_size(sample.texts)
    ]
    n_lines = np.concatenate([np.diff(batch.bounds) for batch in batches])
    features = np.vstack([batch.features for batch in batches])
    lines = LineFeatures(
        features,
        np.concatenate([batch.lengths for batch in batches]),
        lengths_to_bounds(n_lines),
    )
    weak_labels = np.repeat(sample.labels, n_lines)
    if len(np.unique(weak_labels)) < 2:
        return None
    mean, std = column_mean_and_std(features)
    labels = _refine_line_labels(lines, weak_labels)
    crf = fit_crf(_build_context_features(lines, mean, std), labels, lines.opens)
    model = QualityModel(mean, std, crf)
    good_shares = _good_byte_fraction(lines, model.good_lines(lines))
    has_words = n_lines > 0
    calibration = fit_logistic(
        good_shares[has_words, None],
        sample.labels[has_words],
        sample.weights[has_words],
        0.01,
    )
    return model._replace(calibration=calibration)


def _refine_line_labels(lines: LineFeatures, weak_labels: np.ndarray) -> np.ndarray:
    """Relabel lines that a per-line model predicts as good, except each bad document's worst."""
    balanced_weights = (
        lines.lengths / np.bincount(weak_labels, lines.lengths)[weak_labels]
    )
    line_scores = fit_logistic(
        lines.features, weak_labels, balanced_weights
    ).probability(lines.features)
    doc_indices = bounds_to_row_indices(lines.bounds)
    min_scores = np.ones(len(lines.bounds))
    np.minimum.at(min_scores, doc_indices, line_scores)
    return weak_labels | (line_scores > np.maximum(0.5, min_scores[doc_indices]))


def _build_context_features(
    lines: LineFeatures, mean: np.ndarray, std: np.ndarray
) -> np.ndarray:
    """Stack standardised features of each line and its neighbours, neighbour flags, and a bias."""
    scaled = (lines.features - mean) / std
    has_prev = ~lines.opens[:, None]
    has_next = np.roll(has_prev, -1)
    prev_features = np.roll(scaled, 1, axis=0) * has_prev
    next_features = np.roll(scaled, -1, axis=0) * has_next
    return np.hstack(
        [
            scaled,
            prev_features,
            next_features,
            has_prev,
            has_next,
            np.ones_like(has_prev),
        ]
    )


def _good_byte_fraction(lines: LineFeatures, line_scores: np.ndarray) -> np.ndarray:
    sum_by_doc = partial(
        np.bincount,
        bounds_to_row_indices(lines.bounds),
        minlength=len(lines.bounds) - 1,
    )
    return sum_by_doc(line_scores * lines.lengths) / np.maximum(
        sum_by_doc(lines.lengths), 1
    )


def _score_texts(model: QualityModel | None, texts: pa.Array) -> pa.Array:
    lines = extract_line_features(flatten(texts))
    line_scores = model.good_lines(lines) if model else np.ones(len(lines.lengths))
    good_shares = _good_byte_fraction(lines, line_scores)
    scores = (
        model.calibration.probability(good_shares[:, None]) if model else good_shares
    )
    fields = [
        pa.ListArray.from_arrays(lines.bounds.astype(np.int32), line_scores),
        good_shares,
        np.where(np.diff(lines.bounds) > 0, scores, 0.0),
    ]
    return pa.StructArray.from_arrays(fields, ["line_scores", "good_share", "score"])
