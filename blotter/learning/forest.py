"""A random forest for sparse word counts.

``RandomForestClassifier`` doesn't suit this data. It expands every six-word text into a dense
array of 10,000 bins, samples a weighted row as a unit rather than per report, and produces trees
that depend on the partitioning. This is the same model without those drawbacks: bootstrap
samples, Gini splits over a random subset of sqrt(n_terms) features, and 32 learned bins.

All trees grow together, with one Spark job per level. Each task aggregates its examples and emits
one row per node. These partial counts are then summed by node to select the best splits. Only the
thresholds and nodes are collected to the driver, and their size is checked as they grow.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml import Model
from pyspark.ml.functions import array_to_vector
from pyspark.ml.util import (
    DefaultParamsWriter,
    MLReadable,
    MLReader,
    MLWritable,
    MLWriter,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from blotter.functions.placement import explode_salts, salt_for_key
from blotter.functions.vectors import sparse_vector_entries, explode_vector
from blotter.learning.corpus import Examples
from blotter.learning.forest_tasks import (
    LEAF,
    Bins,
    Block,
    Nodes,
    SampledBlock,
    Tallies,
    TermIndex,
    choose_thresholds,
    grow_trees,
    predict_probabilities,
)
from blotter.session import run_concurrently
from blotter.storage import materialize

MAX_DEPTH = 20
BLOCK_EXAMPLES = 100_000
# Up to this many blocks, one task can aggregate all counts for a node, which saves a shuffle.
FEW_BLOCKS = 100
# Number of nodes per aggregation group (the ``lane`` column).
LANE_NODES = 256
# Replicate a small dataset across tasks only if each gets this many (tree, example) pairs.
MIN_PAIRS_PER_TASK = 300_000

_ROOT_SCHEMA = "tree bigint, label bigint, drawn double"
_TALLY_SCHEMA = (
    "block bigint, lane bigint, node bigint, "
    "test array<int>, label array<int>, passed array<double>"
)
_BEST_SCHEMA = "node bigint, test bigint, label bigint, passed double"


class ForestModel(Model, MLWritable, MLReadable):
    """A pipeline stage that computes ``probability`` and ``prediction`` from sparse ``features``."""

    def __init__(self, nodes: Nodes, bins: Bins):
        super().__init__()
        self.nodes = nodes
        self.bins = bins

    def truncated(self, n_trees: int, max_depth: int) -> "ForestModel":
        """Return the exact forest that these smaller settings would produce, without refitting."""
        nodes = self.nodes.pick(
            (self.nodes.tree < n_trees) & (self.nodes.path < 2 << max_depth)
        )
        test = np.where(nodes.path < 1 << max_depth, nodes.test, LEAF)
        return ForestModel(nodes._replace(test=test), self.bins)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        splits = self.nodes.splits()
        leaves = self.nodes.pick(self.nodes.test == LEAF)
        bins = self.bins

        @F.arrow_udf("array<double>")
        def predict_proba(terms: pa.Array, counts: pa.Array) -> pa.Array:
            return _to_list_array(
                predict_probabilities(TermIndex(terms, counts, bins), splits, leaves)
            )

        scored_df = dataset.withColumn(
            "probability", predict_proba(*sparse_vector_entries("features"))
        )
        prediction = F.expr(
            "double(array_position(probability, array_max(probability)) - 1)"
        )
        return scored_df.withColumns(
            {
                "prediction": prediction,
                "probability": array_to_vector(F.col("probability")),
            }
        )

    def write(self) -> MLWriter:
        return _ForestWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _ForestReader()


def fit_forest(
    examples: Examples, n_trees: int, max_depth: int, seed: int
) -> ForestModel:
    """Fit a forest. The result depends on the examples and the seed, not on the cluster."""
    if n_trees < 1 or not 0 <= max_depth <= MAX_DEPTH:
        raise ValueError(
            f"a forest needs at least one tree and a depth from 0 to {MAX_DEPTH}"
        )
    n_classes = examples.n_classes
    n_blocks = _count_blocks(examples)
    bins, blocks = run_concurrently(
        examples.rows.sparkSession,
        lambda: fit_bins(examples),
        lambda: materialize(
            _with_bootstrap_samples(
                _partition_into_blocks(examples, n_trees), n_classes, seed
            )
        ),
    )

    def map_blocks(
        count_fn: Callable[[Block], Iterator[dict]], schema: str
    ) -> DataFrame:
        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            if batch_list := list(batches):
                block = SampledBlock(
                    pa.concat_batches(batch_list), bins, n_classes, seed
                )
                yield from map(pa.record_batch, count_fn(block))

        return blocks.mapInArrow(process_partition, schema)

    def find_best_splits(depth: int, splits: Nodes, frontier: Nodes) -> pa.Table:
        targets = frontier._replace(tallies=frontier.tallies[:, :0])

        def compute_split_counts(block: Block) -> Iterator[dict]:
            return (
                _pack_counts(counts, block.number)
                for counts in block.test_tallies(depth, splits, targets)
            )

        return _best_tests(
            map_blocks(compute_split_counts, _TALLY_SCHEMA), frontier.tallies, n_blocks
        ).toArrow()

    root_counts = (
        map_blocks(Block.root_tallies, _ROOT_SCHEMA)
        .groupBy("tree", "label")
        .sum("drawn")
        .toArrow()
    )
    return ForestModel(
        grow_trees(root_counts, find_best_splits, n_trees, max_depth, n_classes), bins
    )


def fit_bins(examples: Examples) -> Bins:
    """Compute each term's split thresholds from its distinct count values across all examples."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if batch_list := list(batches):
            columns = (
                column.to_numpy() for column in pa.concat_batches(batch_list).columns
            )
            yield pa.record_batch({"edge": choose_thresholds(*columns)})

    entries = examples.rows.select(explode_vector("features"), "weight")
    value_weights = entries.groupBy("index", "value").sum("weight").repartition("index")
    edges = value_weights.mapInArrow(process_partition, "edge bigint").toArrow()["edge"]
    return Bins(np.sort(edges.to_numpy()), examples.n_features)


def _count_blocks(examples: Examples) -> int:
    return math.ceil(examples.n_distinct / BLOCK_EXAMPLES)


def _partition_into_blocks(examples: Examples, n_trees: int) -> DataFrame:
    """Create one deterministically sorted partition per block of examples and slice of trees.

    With more blocks than cores, every task handles all trees and no example is replicated.
    """
    n_blocks = _count_blocks(examples)
    n_cores = examples.rows.sparkSession.sparkContext.defaultParallelism
    n_pairs = n_trees * examples.n_distinct // n_blocks
    n_slices = max(1, min(n_cores // n_blocks, n_trees, n_pairs // MIN_PAIRS_PER_TASK))
    terms, counts = sparse_vector_entries("features")
    key_cols = ["label_code", "terms", "counts"]
    return (
        examples.rows.withColumns({"terms": terms, "counts": counts})
        .withColumn("block", salt_for_key(key_cols, n_blocks))
        .select("block", "weight", *key_cols, explode_salts(n_slices).alias("slice"))
        .repartitionById(n_blocks * n_slices, F.expr(f"block * {n_slices} + slice"))
        .sortWithinPartitions("weight", *key_cols)
        .selectExpr(
            "* EXCEPT (slice)",
            f"slice * {n_trees} DIV {n_slices} AS first_tree",
            f"(slice + 1) * {n_trees} DIV {n_slices} AS stop_tree",
        )
    )


def _with_bootstrap_samples(blocks: DataFrame, n_classes: int, seed: int) -> DataFrame:
    """Append one bootstrap sample row per tree to each partition, as ``SampledBlock`` expects."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if batch_list := list(batches):
            block = Block(
                pa.concat_batches(batch_list),
                Bins(np.empty(0, np.int64), 0),
                n_classes,
                seed,
            )
            rows = [
                {"sample": SampledBlock.pack(block.bootstrap(tree))}
                for tree in block.trees
            ]
            yield from (batch.cast(arrow_schema) for batch in batch_list)
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    with_sample_df = blocks.withColumn("sample", F.lit(None).cast("binary"))
    schema = with_sample_df.schema.toNullable()
    arrow_schema = to_arrow_schema(schema)
    return with_sample_df.mapInArrow(process_partition, schema)


def _best_tests(
    tallies: DataFrame, class_sizes: np.ndarray, n_blocks: int
) -> DataFrame:
    """Return each node's split test with the highest Gini gain and its right-child class counts."""

    def merge_counts(rows: pa.Table) -> pa.Table:
        return pa.table(
            _pack_counts(_sum_packed_counts(rows), rows["block"][0].as_py())
        )

    def select_best_splits(rows: pa.Table) -> pa.Table:
        return _sum_packed_counts(rows).best(class_sizes)

    # Partial aggregation leaves each node at most one count per candidate test and class.
    while n_blocks > FEW_BLOCKS:
        n_blocks = math.ceil(n_blocks / (FEW_BLOCKS + 1))
        grouped = tallies.withColumn("block", F.col("block") % n_blocks).groupBy(
            "lane", "block"
        )
        tallies = grouped.applyInArrow(merge_counts, _TALLY_SCHEMA)
    return tallies.groupBy("lane").applyInArrow(select_best_splits, _BEST_SCHEMA)


def _pack_counts(tallies: Tallies, block: int) -> dict:
    """Pack counts into one row per node, which is much cheaper to shuffle than one per count."""
    starts = np.flatnonzero(np.diff(tallies.node, prepend=-1))
    node = tallies.node[starts]
    offsets = np.append(starts, len(tallies.node)).astype(np.int32)
    return {
        "block": np.full(len(node), block),
        "lane": node // LANE_NODES,
        "node": node,
        "test": pa.ListArray.from_arrays(offsets, tallies.test.astype(np.int32)),
        "label": pa.ListArray.from_arrays(offsets, tallies.label.astype(np.int32)),
        "passed": pa.ListArray.from_arrays(offsets, tallies.passed),
    }


def _sum_packed_counts(rows: pa.Table) -> Tallies:
    node = rows["node"].to_numpy().repeat(pc.list_value_length(rows["test"]).to_numpy())
    test, label, passed = (
        pc.list_flatten(rows[name]).to_numpy() for name in Tallies._fields[1:]
    )
    return Tallies.added_up((node, test, label), passed)


def _to_list_array(matrix: np.ndarray) -> pa.ListArray:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


class _ForestWriter(MLWriter):
    def __init__(self, model: ForestModel):
        super().__init__()
        self.model = model

    def saveImpl(self, path: str) -> None:
        nodes = self.model.nodes
        table = pa.table(
            nodes._replace(
                tallies=_to_list_array(nodes.tallies.astype(float))
            )._asdict()
        )
        bins = pa.table(
            {name: [value] for name, value in self.model.bins._asdict().items()}
        )
        spark = self.sparkSession
        run_concurrently(
            spark,
            lambda: spark.createDataFrame(table)
            .coalesce(1)
            .write.parquet(f"{path}/data"),
            lambda: spark.createDataFrame(bins)
            .coalesce(1)
            .write.parquet(f"{path}/bins"),
            lambda: DefaultParamsWriter.saveMetadata(self.model, path, spark),
        )


class _ForestReader(MLReader):
    def load(self, path: str) -> ForestModel:
        stored = self.sparkSession.read.parquet(f"{path}/data").toArrow()
        table = stored.sort_by([("tree", "ascending"), ("path", "ascending")])
        tallies = (
            table["tallies"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(len(table), -1)
        )
        nodes = Nodes(
            *(table[name].to_numpy() for name in ("tree", "path", "test")), tallies
        )
        edges, n_terms = self.sparkSession.read.parquet(f"{path}/bins").first()
        return ForestModel(nodes, Bins(np.array(edges, np.int64), n_terms))
