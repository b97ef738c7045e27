"""Tests for the random forest, using a dense brute-force search and Spark ML as references."""

import numpy as np
import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import functions as F

from blotter.learning import forest, forest_tasks
from blotter.learning.corpus import build_corpus
from blotter.learning.forest import fit_forest
from blotter.learning.forest_tasks import LEAF, MAX_BINS, Block, choose_thresholds
from blotter.learning.models import fold_scores, load_model, predict
from blotter.plans import classification
from blotter.schema import INCIDENT_KEY
from blotter.sources.tables import read_incidents
from tests.support import add_parquet_file, collect_sorted_tuples


def make_blocks(examples, seed):
    bins = forest.fit_bins(examples)
    table = forest._partition_into_blocks(examples, n_trees=1).toArrow()
    block_tables = [
        table.filter(table["block"].to_numpy() == block_id)
        for block_id in np.unique(table["block"])
    ]
    batches = [
        block_table.combine_chunks().to_batches()[0] for block_table in block_tables
    ]
    return [Block(batch, bins, examples.n_classes, seed) for batch in batches], batches


def dense_counts(batches, n_terms):
    rows = [row for batch in batches for row in batch.to_pylist()]
    counts = np.zeros((len(rows), n_terms))
    for row_counts, row in zip(counts, rows, strict=True):
        row_counts[row["terms"]] = row["counts"]
    return counts


def get_split_threshold(model, split_id):
    edges = model.bins.edges
    return edges[edges >> 32 == split_id // MAX_BINS][split_id % MAX_BINS] % (1 << 32)


def weighted_gini(class_counts):
    return class_counts.sum() - np.square(class_counts).sum() / max(
        class_counts.sum(), 1
    )


def assert_same_nodes(actual_model, expected_model):
    for actual, expected in zip(actual_model.nodes, expected_model.nodes, strict=True):
        np.testing.assert_array_equal(actual, expected)


@pytest.mark.parametrize("block_examples", [100_000, 90])
def test_each_node_selects_best_candidate_split(corpus, monkeypatch, block_examples):
    monkeypatch.setattr(forest, "BLOCK_EXAMPLES", block_examples)
    monkeypatch.setattr(forest, "FEW_BLOCKS", 1)
    examples = corpus.training
    n_trees = 6
    max_depth = 5
    model = fit_forest(examples, n_trees, max_depth, seed=3)
    nodes = model.nodes
    blocks, batches = make_blocks(examples, seed=3)
    counts = dense_counts(batches, examples.n_features)
    one_hot = np.eye(examples.n_classes)[
        np.concatenate([block.labels for block in blocks])
    ]

    for tree in range(n_trees):
        tree_nodes = nodes.pick(nodes.tree == tree)
        nodes_by_path = {
            path: (split_id, class_counts)
            for _, path, split_id, class_counts in zip(*tree_nodes, strict=True)
        }
        weights_by_path = {
            1: np.concatenate([block.bootstrap(tree) for block in blocks])
        }
        for depth in range(max_depth):
            impure_paths = [
                path
                for path in weights_by_path
                if np.count_nonzero(weights_by_path[path] @ one_hot) > 1
            ]
            feature_subsets = blocks[0].deal_terms(tree, depth, len(impure_paths))
            child_weights = {}
            for node_index, path in enumerate(impure_paths):
                weights, (split_id, class_counts) = (
                    weights_by_path[path],
                    nodes_by_path[path],
                )
                np.testing.assert_array_equal(class_counts, weights @ one_hot)
                impurity = {LEAF: weighted_gini(class_counts)}
                for term in feature_subsets[node_index % len(feature_subsets)]:
                    for threshold in range(int(counts[:, term].max())):
                        right_counts = (
                            weights * (counts[:, term] > threshold)
                        ) @ one_hot
                        split_impurity = weighted_gini(right_counts) + weighted_gini(
                            class_counts - right_counts
                        )
                        impurity[term, threshold] = split_impurity
                split = (
                    LEAF
                    if split_id == LEAF
                    else (split_id // MAX_BINS, get_split_threshold(model, split_id))
                )
                assert impurity[split] == pytest.approx(min(impurity.values()))
                if split_id != LEAF:
                    goes_right = counts[:, split[0]] > split[1]
                    child_weights |= {
                        2 * path: weights * ~goes_right,
                        2 * path + 1: weights * goes_right,
                    }
            weights_by_path = child_weights
    assert len(nodes.path) > 10 * n_trees


def test_probabilities_are_mean_of_leaf_distributions(corpus):
    model = fit_forest(corpus.training, 8, 4, seed=0)
    nodes_by_key = {
        (tree, path): rest for tree, path, *rest in zip(*model.nodes, strict=True)
    }

    def get_leaf_distribution(tree, counts, path=1):
        split_id, class_counts = nodes_by_key[tree, path]
        if split_id == LEAF:
            return class_counts / class_counts.sum()
        goes_right = counts[split_id // MAX_BINS] > get_split_threshold(model, split_id)
        return get_leaf_distribution(tree, counts, 2 * path + goes_right)

    for row in model.transform(corpus.vectors).collect():
        expected = np.mean(
            [get_leaf_distribution(tree, row.features.toArray()) for tree in range(8)],
            axis=0,
        )
        np.testing.assert_allclose(row.probability, expected)
        assert row.prediction == np.argmax(row.probability)


def test_bootstrap_mean_and_variance_match_example_weights(corpus):
    (block,), _ = make_blocks(corpus.training, seed=0)
    samples = np.array([block.bootstrap(tree) for tree in range(4_000)])
    assert block.weights.max() > 20
    np.testing.assert_allclose(samples.mean(axis=0), block.weights, rtol=0.1)
    np.testing.assert_allclose(samples.var(axis=0), block.weights, rtol=0.2)


def test_truncated_forest_matches_smaller_fitted_forest(corpus):
    full_model = fit_forest(corpus.training, 12, 4, seed=1)
    for n_trees, max_depth in ((5, 2), (12, 0)):
        expected = fit_forest(corpus.training, n_trees, max_depth, seed=1)
        assert_same_nodes(full_model.truncated(n_trees, max_depth), expected)


def test_forest_is_independent_of_partitioning(
    spark, corpus, tiny_dir, many_partitions, monkeypatch
):
    expected = fit_forest(corpus.training, 10, 3, seed=0)
    monkeypatch.setattr(forest, "MIN_PAIRS_PER_TASK", 1)
    repartitioned = build_corpus(
        read_incidents(spark, tiny_dir).repartition(5), INCIDENT_KEY
    )
    assert_same_nodes(fit_forest(repartitioned.training, 10, 3, seed=0), expected)


def test_splits_on_term_frequency(spark):
    reports = spark.range(300).selectExpr(
        "id",
        "string(id % 3) AS category",
        "repeat('knock ', int(1 + id % 3 * 20)) AS descript",
    )
    corpus = build_corpus(reports, ["id"])
    assert (
        fold_scores(corpus, [fit_forest(corpus.training, 5, 4, seed=0)])[0].accuracy
        == 1
    )


def test_splits_on_term_counts_above_max_bins(spark, tmp_path, output):
    reports = [
        {
            "incident_id": n,
            "category": "AB"[n % 2],
            "descript": "knock " * (40 << n % 2),
        }
        for n in range(600)
    ]
    add_parquet_file(tmp_path, "incidents", reports)
    predictions = classification.rf_counts(spark, str(tmp_path), output)
    assert (
        predictions.filter("category = predicted").count() == predictions.count() > 100
    )
    reloaded = predict(load_model(output, "rf"), read_incidents(spark, str(tmp_path)))
    assert set(collect_sorted_tuples(predictions)) < set(
        collect_sorted_tuples(reloaded.select(predictions.columns))
    )
    accuracies = [
        row.accuracy
        for row in classification.sweep_rf_depth(spark, str(tmp_path)).collect()
    ]
    assert accuracies[0] < 0.6 and accuracies[1:] == [1] * 4
    assert {
        row.accuracy
        for row in classification.sweep_rf_trees(spark, str(tmp_path)).collect()
    } == {1}


def test_thresholds_include_heavily_weighted_counts():
    counts = np.arange(1, 501)
    weights = np.where(np.isin(counts, [200, 201]), 10_000, 1)
    edges = choose_thresholds(np.zeros(500), counts, weights)
    assert len(edges) == MAX_BINS - 1 and {0, 200, 201} < set(edges) and edges[-1] > 400


def test_raises_when_forest_exceeds_size_limit(corpus, monkeypatch):
    monkeypatch.setattr(forest_tasks, "MAX_TALLIES", 12 * len(corpus.labels))
    with pytest.raises(ValueError, match="fewer or lower trees"):
        fit_forest(corpus.training, 10, 2, seed=0)


def test_accuracy_is_close_to_spark_ml(spark, small_dir):
    corpus = build_corpus(read_incidents(spark, small_dir), INCIDENT_KEY)
    exploded_df = corpus.training.rows.withColumn(
        "copy", F.expr("explode(sequence(1, weight))")
    )
    spark_rf = RandomForestClassifier(
        labelCol="label_code", numTrees=300, maxDepth=5, seed=0
    )
    models = [
        fit_forest(corpus.training, 300, 5, seed=0),
        spark_rf.fit(exploded_df.repartition(8)),
    ]
    actual, expected = fold_scores(corpus, models)
    assert actual.accuracy == pytest.approx(expected.accuracy, abs=0.05)


def test_precomputed_bootstrap_matches_on_demand_for_large_weights(spark):
    reports = spark.range(3_000).selectExpr(
        "id",
        "string(id % 2) AS category",
        "concat('w', least(id DIV 9, 40)) AS descript",
    )
    examples = build_corpus(reports, ["id"]).training
    (block,), _ = make_blocks(examples, seed=2)
    table = forest._with_bootstrap_samples(
        forest._partition_into_blocks(examples, 5), 2, seed=2
    ).toArrow()
    (batch,) = table.combine_chunks().to_batches()
    sampled_block = forest_tasks.SampledBlock(
        batch, forest.fit_bins(examples), 2, seed=2
    )
    assert block.bootstrap(0).max() > 255
    for tree in range(5):
        np.testing.assert_array_equal(
            sampled_block.bootstrap(tree), block.bootstrap(tree)
        )


def test_block_shuffles_one_row_per_active_node(spark, monkeypatch):
    reports = spark.range(600).selectExpr(
        "id",
        "string(id % 3) AS category",
        "concat('w', id % 7, ' v', id % 9) AS descript",
    )
    original_best_tests = forest._best_tests
    row_counts = []

    def spy_best_tests(histograms_df, *args):
        row_counts.append(histograms_df.count())
        return original_best_tests(histograms_df, *args)

    monkeypatch.setattr(forest, "_best_tests", spy_best_tests)
    fit_forest(build_corpus(reports, ["id"]).training, 4, 1, seed=0)
    assert row_counts == [4]
