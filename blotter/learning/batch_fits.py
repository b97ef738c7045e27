"""In-memory versions of the three classifiers for a single-task batch, matching their Spark fits."""

from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from blotter.learning.classifiers import (
    TIE_TOLERANCE,
    Bayes,
    Classifier,
    Forest,
    Logistic,
)
from blotter.learning.forest_tasks import (
    LEAF,
    Bins,
    Block,
    Nodes,
    TermIndex,
    choose_thresholds,
    grow_trees,
    predict_probabilities,
)
from blotter.learning.logistic_tasks import LogisticLoss
from blotter.learning.optimise import minimise
from blotter.operators.bag_of_words import MIN_DOC_FREQ, VOCABULARY_SIZE


class Counts(NamedTuple):
    """Term counts in CSR format. The sorted term indices of row i start at ``bounds[i]``."""

    terms: np.ndarray
    counts: np.ndarray
    bounds: np.ndarray

    @property
    def rows(self) -> np.ndarray:
        """The row index of each stored count."""
        return np.arange(len(self.bounds) - 1).repeat(np.diff(self.bounds))

    def pick(self, row_mask: np.ndarray, vocab_index: np.ndarray) -> "Counts":
        """Select the rows in ``row_mask`` and reindex their terms, dropping those mapped to -1."""
        terms, rows = vocab_index[self.terms], self.rows
        selected = np.flatnonzero(row_mask[rows] & (terms >= 0))
        selected = selected[np.lexsort((terms[selected], rows[selected]))]
        starts = rows[selected].searchsorted(np.flatnonzero(row_mask))
        return Counts(
            terms[selected], self.counts[selected], np.append(starts, len(selected))
        )

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Given (class, term) weights, return the weighted sum of counts per (class, row)."""
        rows, n_rows = self.rows, len(self.bounds) - 1
        return np.array(
            [np.bincount(rows, w[self.terms] * self.counts, n_rows) for w in weights]
        )

    def totals(self, weights: np.ndarray, n_terms: int) -> np.ndarray:
        """Given (class, row) weights, return the weighted sum of counts per (class, term)."""
        rows, counts = self.rows, self.counts
        return np.array(
            [np.bincount(self.terms, w[rows] * counts, n_terms) for w in weights]
        )

    def lists(self) -> tuple[pa.ListArray, pa.ListArray]:
        """Return each row's terms and counts as Arrow list arrays."""
        offsets = self.bounds.astype(np.int32)
        return tuple(
            pa.ListArray.from_arrays(offsets, arr) for arr in (self.terms, self.counts)
        )


class TrainingSet(NamedTuple):
    """Deduplicated examples, weighted by their report counts and sorted by ascending weight."""

    words: Counts
    labels: np.ndarray
    weights: np.ndarray
    n_terms: int

    @property
    def by_class(self) -> np.ndarray:
        """The weights as a (class, example) matrix."""
        return (np.arange(self.labels.max() + 1)[:, None] == self.labels) * self.weights

    def examples(self, **constants: int) -> pa.RecordBatch:
        """Return the examples in the input format of Spark fit tasks, plus constant columns."""
        columns = {
            name: np.full(len(self.labels), value) for name, value in constants.items()
        }
        columns["terms"], columns["counts"] = self.words.lists()
        return pa.record_batch(
            columns | {"label_code": self.labels, "weight": self.weights}
        )


class _CachedSampleBlock(Block):
    """A block that caches each tree's bootstrap sample for reuse at every depth."""

    def __init__(self, examples: pa.RecordBatch, bins: Bins, n_classes: int, seed: int):
        super().__init__(examples, bins, n_classes, seed)
        samples = map(super().bootstrap, self.trees)
        self._samples = [
            sample.astype(np.min_scalar_type(sample.max())) for sample in samples
        ]

    def bootstrap(self, tree: int) -> np.ndarray:
        return self._samples[tree - self.trees.start]


def fit_predict_batch(
    features: Counts,
    categories: np.ndarray,
    is_train: np.ndarray,
    classifiers: Sequence[Classifier],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Fit each classifier and yield the true and predicted label codes for the test set.

    Terms and categories must be encoded in code-point order. Categories unseen in training get
    code -1. If the training set is empty, every prediction is -2.
    """
    class_counts = np.bincount(categories, is_train)
    labels = _rank_by_frequency(class_counts, class_counts > 0)[categories]
    is_train_entry = is_train[features.rows]
    n_terms = features.terms.max(initial=0) + 1
    is_frequent = np.bincount(features.terms, is_train_entry, n_terms) >= MIN_DOC_FREQ
    vocab_index = _rank_by_frequency(
        np.bincount(features.terms, is_train_entry * features.counts, n_terms),
        is_frequent,
    )
    vocab_index[vocab_index >= VOCABULARY_SIZE] = -1
    y_true = labels[~is_train]
    test_features = features.pick(~is_train, vocab_index)
    if is_train.all() or not is_train.any():
        yield from [(y_true, np.full(len(y_true), -2))] * len(classifiers)
        return
    training = _deduplicate_examples(
        features.pick(is_train, vocab_index),
        labels[is_train],
        max(vocab_index.max() + 1, 1),
    )
    for classifier in classifiers:
        fit_predict_fns = {
            Logistic.name: _fit_predict_logistic,
            Bayes.name: _fit_predict_bayes,
            Forest.name: _fit_predict_forest,
        }
        yield y_true, fit_predict_fns[classifier.name](
            classifier, training, test_features
        )


def _rank_by_frequency(counts: np.ndarray, is_eligible: np.ndarray) -> np.ndarray:
    """Rank eligible counts from 0, largest first, with ties in input order. Others get -1."""
    order = np.argsort(-counts, kind="stable")
    ranks = np.full(len(counts), -1)
    ranks[order[is_eligible[order]]] = np.arange(np.count_nonzero(is_eligible))
    return ranks


def _deduplicate_examples(
    features: Counts, labels: np.ndarray, n_terms: int
) -> TrainingSet:
    terms, counts = tuple(features.terms.tolist()), tuple(features.counts.tolist())
    labelled_bounds = zip(
        labels.tolist(), pairwise(features.bounds.tolist()), strict=True
    )
    example_counts = Counter(
        (label, terms[a:b], counts[a:b]) for label, (a, b) in labelled_bounds
    )
    weights, labels, terms, counts = zip(
        *sorted((n, *example) for example, n in example_counts.items()), strict=True
    )
    terms, counts = pa.array(terms, pa.list_(pa.int64())), pa.array(
        counts, pa.list_(pa.float64())
    )
    deduped = Counts(
        terms.values.to_numpy(), counts.values.to_numpy(), terms.offsets.to_numpy()
    )
    return TrainingSet(deduped, np.array(labels), np.array(weights), n_terms)


def _fit_predict_bayes(
    settings: Bayes, training: TrainingSet, tested: Counts
) -> np.ndarray:
    weights_by_class = training.by_class
    totals = (
        training.words.totals(weights_by_class, training.n_terms) + settings.smoothing
    )
    scores = tested.times(np.log(totals / totals.sum(axis=1, keepdims=True)))
    scores = scores + np.log(
        weights_by_class.sum(axis=1, keepdims=True) + settings.smoothing
    )
    return (scores >= scores.max(axis=0) - TIE_TOLERANCE).argmax(axis=0)


def _fit_predict_logistic(
    settings: Logistic, training: TrainingSet, tested: Counts
) -> np.ndarray:
    dof = max(training.weights.sum() - 1, 1)
    loss = LogisticLoss(training.examples(), training.n_terms, settings.reg_param, dof)
    coefficients, intercepts = loss.parameters(
        minimise(loss, loss.start(), settings.max_iter)
    )
    return (tested.times(coefficients.T) + intercepts[:, None]).argmax(axis=0)


def _fit_predict_forest(
    settings: Forest, training: TrainingSet, tested: Counts
) -> np.ndarray:
    features = training.words
    n_classes = training.labels.max() + 1
    thresholds = choose_thresholds(
        features.terms, features.counts, training.weights[features.rows]
    )
    bins = Bins(thresholds, training.n_terms)
    examples = training.examples(block=0, first_tree=0, stop_tree=settings.n_trees)
    block = _CachedSampleBlock(examples, bins, n_classes, settings.seed)

    def find_best_splits(depth: int, splits: Nodes, frontier: Nodes) -> pa.Table:
        split_stats = block.test_tallies(depth, splits, frontier)
        return pa.concat_tables(stats.best(frontier.tallies) for stats in split_stats)

    roots = pa.table(next(block.root_tallies()))
    nodes = grow_trees(
        roots, find_best_splits, settings.n_trees, settings.max_depth, n_classes
    )
    leaves = nodes.pick(nodes.test == LEAF)
    return predict_probabilities(
        TermIndex(*tested.lists(), bins), nodes.splits(), leaves
    ).argmax(axis=1)
