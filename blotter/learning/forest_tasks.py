"""Task-level random forest logic: route a partition's texts through trees and aggregate counts.

A node's *path* is 1 at the root, and ``2 * path`` and ``2 * path + 1`` at its children. A split
*test* checks whether a term's count exceeds its threshold at index ``t``, and has the ID
``term * MAX_BINS + t``. Texts that pass go right. Terms are sparse, so routing visits only texts
that contain the term. A text's routing *state* in a tree is the last split where it went right.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

MAX_BINS = 32
LEAF = -1
# Number of (tree, text) pairs per batch of trees, sized to fit in the CPU cache.
PAIRS_AT_A_TIME = 50_000
# Number of (text, class) probabilities accumulated per batch, also sized for the CPU cache.
SHARES_AT_A_TIME = 15_000
# A smaller decrease in Gini impurity is treated as floating-point error.
MIN_GAIN = 1e-12
# Caps model size: a forest stores a count per node and class, and is sent to every executor.
MAX_TALLIES = 1 << 27


class Bins(NamedTuple):
    """Sorted split thresholds for all terms, each encoded as ``term << 32 | count``."""

    edges: np.ndarray
    n_terms: int

    def n_exceeded(self, terms: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Return how many of its term's thresholds each count exceeds."""
        base_keys = terms.astype(np.int64) << 32
        keys = base_keys | np.ceil(counts).astype(np.int64)
        return self.edges.searchsorted(keys) - self.edges.searchsorted(base_keys)


def choose_thresholds(
    terms: np.ndarray, counts: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Compute bin ``edges`` for the given terms from all their training counts and frequencies.

    Candidates are the midpoints between consecutive counts, starting from 0. If a term has too
    many, keep the lowest, then those at evenly spaced quantiles, then evenly spaced candidates.
    """
    keys, inverse = np.unique(
        terms.astype(np.int64) << 32 | counts.astype(np.int64), False, True
    )
    weights = np.bincount(inverse, weights)
    max_edges = MAX_BINS - 1
    edges = (np.maximum(np.append(0, keys[:-1]), keys >> 32 << 32) + keys) // 2
    _, starts, sizes = np.unique(keys >> 32, return_index=True, return_counts=True)
    keep_mask = np.repeat(sizes <= max_edges, sizes)
    for start, size in zip(
        starts[sizes > max_edges], sizes[sizes > max_edges], strict=True
    ):
        cumulative = np.cumsum(weights[start : start + size - 1])
        quantiles = 1 + cumulative.searchsorted(
            cumulative[-1] * np.arange(1, max_edges) / max_edges
        )
        candidates = dict.fromkeys(
            [0, *quantiles, *np.arange(max_edges) * size // max_edges]
        )
        keep_mask[start + np.array(list(candidates)[:max_edges])] = True
    return edges[keep_mask]


class Nodes(NamedTuple):
    """Nodes sorted by tree and path. ``tallies`` holds each node's bootstrap class counts."""

    tree: np.ndarray
    path: np.ndarray
    test: np.ndarray
    tallies: np.ndarray

    def pick(self, indexer: np.ndarray | slice) -> "Nodes":
        """Select nodes by boolean mask, index array or slice."""
        return Nodes(*(values[indexer] for values in self))

    def of(self, trees: range) -> "Nodes":
        """Select the nodes of the given trees, renumbering those trees from 0."""
        selected = self.pick(slice(*self.tree.searchsorted([trees.start, trees.stop])))
        return selected._replace(tree=selected.tree - trees.start)

    def splits(self) -> "Nodes":
        """Return the internal nodes without their class counts, which routing doesn't need."""
        return self._replace(tallies=self.tallies[:, :0]).pick(self.test != LEAF)


class Tallies(NamedTuple):
    """Counts of sampled reports that ``passed``, sorted by frontier node, candidate test and class."""

    node: np.ndarray
    test: np.ndarray
    label: np.ndarray
    passed: np.ndarray

    @classmethod
    def added_up(cls, keys: Sequence[np.ndarray], passed: np.ndarray) -> "Tallies":
        """Sum the ``passed`` counts by (node, test, class) key."""
        shape = [int(column.max(initial=0)) + 1 for column in keys]
        flat_keys, inverse = np.unique(
            np.ravel_multi_index(keys, shape), return_inverse=True
        )
        return cls(
            *np.unravel_index(flat_keys, shape),
            np.bincount(inverse, passed).astype(float),
        )

    def best(self, class_sizes: np.ndarray) -> pa.Table:
        """Filter fully aggregated counts to each node's split test with the highest Gini gain."""
        node, passed = self.node, self.passed
        is_test_start = np.diff(node << 32 | self.test, prepend=-1) != 0
        test_idx = np.cumsum(is_test_start) - 1
        node_of_test = node[is_test_start]
        nodes, node_idx = np.unique(node_of_test, return_inverse=True)
        counts = class_sizes[nodes].astype(float)
        size = counts.sum(axis=1)[node_idx]
        sum_sq = np.square(counts).sum(axis=1)[node_idx]
        right_size = np.bincount(test_idx, passed)
        right_sum_sq = np.bincount(test_idx, passed * passed)
        sum_sq_delta = np.bincount(
            test_idx, passed * (2 * counts[node_idx[test_idx], self.label] - passed)
        )
        child_score = right_sum_sq / right_size + (sum_sq - sum_sq_delta) / np.maximum(
            size - right_size, 1
        )
        gain = (child_score - sum_sq / size) / size
        best_idx = np.lexsort((-gain, node_of_test))[node_of_test.searchsorted(nodes)]
        keep_mask = np.isin(test_idx, best_idx[gain[best_idx] > MIN_GAIN])
        return pa.table([column[keep_mask] for column in self], self._fields)


class TermIndex:
    """An inverted index from each split test to the task's texts that pass it."""

    def __init__(self, terms: pa.ListArray, counts: pa.ListArray, bins: Bins):
        self.n_texts = len(terms)
        flat_terms = terms.flatten().to_numpy()
        n_passed = bins.n_exceeded(flat_terms, counts.flatten().to_numpy())
        entry, threshold = _enumerate_ranges(np.zeros_like(n_passed), n_passed)
        tests = flat_terms[entry] * MAX_BINS + threshold
        order = np.argsort(tests, kind="stable")
        self.tests = tests[order]
        self.texts = np.repeat(np.arange(len(terms)), terms.value_lengths().to_numpy())[
            entry[order]
        ]
        self.starts = np.cumsum(
            np.bincount(tests + 1, minlength=bins.n_terms * MAX_BINS + 1)
        )
        self.by_test = _to_binary_array(self.texts, self.starts)
        self.by_term = _to_binary_array(self.texts, self.starts[::MAX_BINS])

    def portions(self, trees: range) -> Iterator[range]:
        """Split the trees into batches that are routed together."""
        batch_size = PAIRS_AT_A_TIME // (self.n_texts + 1) + 1
        return (
            trees[start : start + batch_size]
            for start in range(0, len(trees), batch_size)
        )

    def pairs(
        self, postings: pa.Array, indices: np.ndarray, trees: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return flat (tree, text) indices for the selected posting lists, and each list's length.

        ``trees`` gives the tree for each selected list.
        """
        _, offsets, data = postings.take(indices).buffers()
        bounds = (
            np.frombuffer(offsets, np.int64, len(indices) + 1) // self.texts.itemsize
        )
        texts = np.frombuffer(data, self.texts.dtype, bounds[-1])
        lengths = bounds[1:] - bounds[:-1]
        return (
            texts + (trees * self.n_texts).repeat(lengths) if trees.any() else texts
        ), lengths

    def route(
        self, n_trees: int, splits: Nodes, targets: Nodes
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each (tree, text) pair's state, and each state's index in ``targets`` or -1."""

        def get_state(nodes: Nodes) -> np.ndarray:
            # States below n_trees mean no right branch yet in that tree. Split states follow them.
            ancestor = nodes.path // (nodes.path & -nodes.path) // 2
            split_idx = (splits.tree << 32 | splits.path).searchsorted(
                nodes.tree << 32 | ancestor
            )
            return np.where(ancestor == 0, nodes.tree, n_trees + split_idx)

        n_states = n_trees + len(splits.path)
        next_state = np.arange(n_states, dtype=np.min_scalar_type(n_states))
        states = next_state[:n_trees].repeat(self.n_texts)
        prev_state = get_state(splits).astype(states.dtype)
        _, levels = np.frexp(splits.path)
        order = np.argsort(levels, kind="stable")
        pairs, lengths = self.pairs(
            self.by_test, splits.test[order], splits.tree[order]
        )
        required_state = prev_state[order].repeat(lengths)
        bounds = np.append(0, np.cumsum(lengths))
        for start, stop in pairwise(np.cumsum(np.bincount(levels))):
            level_splits = order[start:stop]
            span = slice(bounds[start], bounds[stop])
            next_state[prev_state[level_splits]] = n_trees + level_splits
            (matched,) = (states.take(pairs[span]) == required_state[span]).nonzero()
            states[pairs[span].take(matched)] = next_state.take(
                required_state[span].take(matched)
            )
        target_of_state = np.full(n_states, -1)
        target_of_state[get_state(targets)] = np.arange(len(targets.path))
        return states, target_of_state


class Block:
    """One task's training examples, sorted by ascending weight, and its range of trees."""

    def __init__(self, examples: pa.RecordBatch, bins: Bins, n_classes: int, seed: int):
        self.number = examples["block"][0].as_py()
        self.trees = range(
            examples["first_tree"][0].as_py(), examples["stop_tree"][0].as_py()
        )
        self.index = TermIndex(examples["terms"], examples["counts"], bins)
        self.labels = examples["label_code"].to_numpy()
        self.weights = examples["weight"].to_numpy()
        self.n_terms = bins.n_terms
        self.n_classes = n_classes
        self.seed = seed
        self._random = np.random.default_rng(seed)

    def bootstrap(self, tree: int) -> np.ndarray:
        """Return each example's bootstrap count: the sum of one Poisson(1) draw per report."""
        rng = self._seeded(tree, 0, self.number)
        # Most examples have weight 1. Distributing their total uniformly is equivalent but faster.
        n_singletons = self.weights.searchsorted(2)
        sampled_idx = rng.integers(n_singletons, size=rng.poisson(n_singletons))
        sample_counts = np.bincount(sampled_idx, minlength=len(self.weights))
        sample_counts[n_singletons:] = rng.poisson(self.weights[n_singletons:])
        return sample_counts

    def deal_terms(self, tree: int, depth: int, n_nodes: int) -> np.ndarray:
        """Sample feature subsets, identical across blocks, for round-robin assignment to nodes."""
        subset_size = math.isqrt(self.n_terms - 1) + 1
        shape = (min(n_nodes, self.n_terms // subset_size), subset_size)
        return self._seeded(tree, 1 + depth).choice(self.n_terms, shape, replace=False)

    def root_tallies(self) -> Iterator[dict[str, np.ndarray]]:
        """Yield the class counts of each tree's bootstrap sample."""
        counts = np.array(
            [np.bincount(self.labels, self.bootstrap(tree)) for tree in self.trees]
        )
        tree, label = counts.nonzero()
        yield {
            "tree": tree + self.trees.start,
            "label": label,
            "drawn": counts[tree, label],
        }

    def test_tallies(
        self, depth: int, splits: Nodes, frontier: Nodes
    ) -> Iterator[Tallies]:
        """Count the sampled reports that pass each candidate test, by frontier node and class."""
        for trees in self.index.portions(self.trees):
            counts = self._tally(trees, depth, splits.of(trees), frontier.of(trees))
            yield counts._replace(
                node=counts.node + frontier.tree.searchsorted(trees.start)
            )

    def _tally(
        self, trees: range, depth: int, splits: Nodes, frontier: Nodes
    ) -> Tallies:
        # Assign each node one of its tree's feature subsets.
        n_nodes = np.bincount(frontier.tree, minlength=len(trees))
        tree_subsets = [
            self.deal_terms(tree, depth, n)
            for tree, n in zip(trees, n_nodes, strict=True)
        ]
        subsets = np.concatenate(tree_subsets)
        n_subsets = np.array([len(s) for s in tree_subsets])
        tree_of_subset = np.arange(len(trees)).repeat(n_subsets)
        _, rank = _enumerate_ranges(np.zeros_like(n_nodes), n_nodes)
        subset_of_node = (
            tree_of_subset.searchsorted(frontier.tree) + rank % n_subsets[frontier.tree]
        )

        # A text's routing state identifies its current node, and so that node's feature subset.
        index = self.index
        states, node_of_state = index.route(len(trees), splits, frontier)
        subset_ids = np.arange(len(subsets) + 1, dtype=np.min_scalar_type(len(subsets)))
        subset_of_state = subset_ids[np.append(subset_of_node, -1)[node_of_state]]

        # Count a text for a sampled term only if the term is in its node's feature subset.
        terms = subsets.ravel()
        subset_id = subset_ids[:-1].repeat(subsets.shape[1])
        pairs, lengths = index.pairs(index.by_term, terms, tree_of_subset[subset_id])
        (matched,) = (
            subset_of_state.take(states.take(pairs)) == subset_id.repeat(lengths)
        ).nonzero()
        sample_counts = self._drawn(trees).take(pairs.take(matched))
        (in_bag,) = (sample_counts > 0).nonzero()
        matched = matched[in_bag]
        stops = np.cumsum(lengths)
        n_matched = np.diff(matched.searchsorted(stops), prepend=0)
        entry = matched + (index.starts[(terms + 1) * MAX_BINS] - stops).repeat(
            n_matched
        )

        node = node_of_state.take(states.take(pairs.take(matched)))
        keys = (node, index.tests[entry], self.labels[index.texts[entry]])
        return Tallies.added_up(keys, sample_counts[in_bag])

    def _seeded(self, *stream_key: int) -> np.random.Generator:
        self._random.bit_generator.state = _initial_rng_state(self.seed, *stream_key)
        return self._random

    def _drawn(self, trees: range) -> np.ndarray:
        samples = [self.bootstrap(tree) for tree in trees]
        return np.concatenate(samples) if len(trees) > 1 else samples[0]


class SampledBlock(Block):
    """A block that reads precomputed bootstrap samples, which is faster than resampling per level.

    The example rows are followed by one row per tree, with only the ``sample`` column set.
    """

    def __init__(self, rows: pa.RecordBatch, bins: Bins, n_classes: int, seed: int):
        n_examples = rows["sample"].null_count
        super().__init__(rows[:n_examples], bins, n_classes, seed)
        self._samples = rows["sample"][n_examples:]

    @staticmethod
    def pack(drawn: np.ndarray) -> bytes:
        """Compress a sample to about two bits per example, appending rare counts >= 255 in full."""
        compressed = pa.compress(
            np.minimum(drawn, 255).astype(np.uint8), "zstd", asbytes=True
        )
        return len(compressed).to_bytes(8) + compressed + drawn[drawn >= 255].tobytes()

    def bootstrap(self, tree: int) -> np.ndarray:
        packed = self._samples[tree - self.trees.start].as_py()
        end = 8 + int.from_bytes(packed[:8])
        clipped = np.frombuffer(
            pa.decompress(packed[8:end], len(self.weights), "zstd"), np.uint8
        )
        overflow = np.frombuffer(packed[end:], np.int64)
        sample_counts = clipped.astype(np.min_scalar_type(overflow.max(initial=0)))
        sample_counts[clipped == 255] = overflow
        return sample_counts


def grow_trees(
    root_counts: pa.Table,
    find_best_splits: Callable[[int, Nodes, Nodes], pa.Table],
    n_trees: int,
    max_depth: int,
    n_classes: int,
) -> Nodes:
    """Grow all trees level by level from the (tree, label, bootstrap count) rows of their roots.

    ``find_best_splits`` takes the depth, the existing splits and the frontier of splittable nodes.
    For each split found, it returns the ``node``, ``test`` and ``passed`` count per ``label``.
    """
    _check_size(n_trees, n_classes)
    tree, label, counts = (column.to_numpy() for column in root_counts.columns)
    # A node's class counts never exceed its root's, so the roots determine the smallest safe dtype.
    tallies = np.zeros(
        (n_trees, n_classes), np.min_scalar_type(int(counts.max(initial=0)))
    )
    tallies[tree, label] = counts
    nodes = Nodes(
        np.arange(n_trees), np.ones(n_trees, np.int64), np.full(n_trees, LEAF), tallies
    )
    for depth in range(max_depth):
        level_idx = np.flatnonzero(nodes.path >> depth == 1)
        impure = level_idx[np.count_nonzero(nodes.tallies[level_idx], axis=1) > 1]
        if not len(impure):
            break
        nodes = _split_nodes(
            nodes, impure, find_best_splits(depth, nodes.splits(), nodes.pick(impure))
        )
    return nodes


def predict_probabilities(index: TermIndex, splits: Nodes, leaves: Nodes) -> np.ndarray:
    """Return each text's leaf class probabilities, averaged over all trees."""
    totals = np.zeros((index.n_texts, leaves.tallies.shape[1]))
    batch_size = SHARES_AT_A_TIME // totals.shape[1] + 1
    for trees in index.portions(range(leaves.tree[-1] + 1)):
        tree_leaves = leaves.of(trees)
        states, leaf_of_state = index.route(len(trees), splits.of(trees), tree_leaves)
        probs = _normalize_rows(tree_leaves.tallies)[leaf_of_state]
        states = states.reshape(len(trees), -1)
        for start in range(0, len(totals), batch_size):
            batch_totals = totals[start : start + batch_size]
            for tree_states in states[:, start : start + batch_size]:
                batch_totals += probs.take(tree_states, axis=0)
    return _normalize_rows(totals)


def _split_nodes(nodes: Nodes, candidates: np.ndarray, best_splits: pa.Table) -> Nodes:
    """Apply the best splits by setting each split node's test and adding its two children."""
    node = candidates[best_splits["node"].to_numpy()]
    test = nodes.test.copy()
    test[node] = best_splits["test"].to_numpy()

    split_idx, parent_idx = np.unique(node, return_inverse=True)
    _check_size(len(test) + 2 * len(split_idx), nodes.tallies.shape[1])
    parents = nodes.pick(split_idx)
    right_counts = np.zeros_like(parents.tallies)
    right_counts[parent_idx, best_splits["label"].to_numpy()] = best_splits[
        "passed"
    ].to_numpy()
    left = parents._replace(
        path=2 * parents.path, tallies=parents.tallies - right_counts
    )
    right = parents._replace(path=2 * parents.path + 1, tallies=right_counts)

    merged = Nodes(
        *map(np.concatenate, zip(nodes._replace(test=test), left, right, strict=True))
    )
    return merged.pick(np.lexsort((merged.path, merged.tree)))


@lru_cache(maxsize=4_096)
def _initial_rng_state(*seed: int) -> dict:
    """Return the initial RNG state for a seed.

    Cached because seeding is slower than sampling a small batch, and all batches use these seeds.
    """
    return np.random.default_rng(seed).bit_generator.state


def _check_size(n_nodes: int, n_classes: int) -> None:
    if n_nodes * n_classes > MAX_TALLIES:
        raise ValueError(
            f"{n_nodes:,} nodes of {n_classes:,} classes: use fewer or lower trees"
        )


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """Divide each row by its sum. All-zero rows, from empty bootstrap samples, stay zero."""
    sums = matrix.sum(axis=1, keepdims=True)
    return matrix / np.where(sums > 0, sums, 1)


def _to_binary_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Wrap array slices as binary values, which Arrow copies in bulk rather than per element."""
    buffers = [None, pa.py_buffer(bounds * values.itemsize), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def _enumerate_ranges(
    starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand ranges into parallel arrays of range indices and values."""
    lengths = stops - starts
    range_idx = np.repeat(np.arange(len(lengths)), lengths)
    return (
        range_idx,
        np.arange(len(range_idx)) + (stops - np.cumsum(lengths))[range_idx],
    )
