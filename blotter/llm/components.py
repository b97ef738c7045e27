"""Connected components using union-find within partitions and graph contraction across them."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.tables import store

EDGES_PER_TASK = 1_000_000


def connected_components(
    edges: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Given edges ``(a, b)``, map each ``node`` to ``root``, the smallest id in its component.

    Each task runs union-find on a bounded partition of the edges. If tasks assign different roots
    to a node, those roots are connected in a contracted graph, which is solved recursively.
    """
    return _find_components_recursive(edges, links_per_task, level=0)


def union_find(n_nodes: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the smallest node connected to each of ``range(n_nodes)`` by edges ``(a, b)``."""
    parent = np.arange(n_nodes)
    while len(a):
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        a, b = parent[a], parent[b]
        roots_differ = a != b
        a, b = a[roots_differ], b[roots_differ]
    return parent


def _find_components_recursive(
    edges: DataFrame, links_per_task: int, level: int
) -> DataFrame:
    edges = store(edges.select("a", "b"))
    n_tasks = edges.count() // links_per_task + 1
    # Partition each edge by one endpoint, re-randomised at every level, so that paths shrink by a
    # constant factor. Unlike hash partitioning, range partitioning can split a skewed node's edges.
    partition_key = F.least(
        F.xxhash64("a", F.lit(level)), F.xxhash64("b", F.lit(level))
    )
    partitioned = (
        edges.repartitionByRange(n_tasks, partition_key, "a", "b")
        if n_tasks > 1
        else edges.coalesce(1)
    )
    local_roots = store(
        partitioned.mapInArrow(_union_find_partition, "node long, root long")
    )
    if n_tasks == 1:
        return local_roots
    min_roots = store(local_roots.groupBy("node").agg(F.min("root").alias("lowest")))
    conflicts = local_roots.join(min_roots, "node").filter("root != lowest")
    contracted = conflicts.selectExpr("root AS a", "lowest AS b").distinct()
    global_roots = _find_components_recursive(
        contracted, links_per_task, level + 1
    ).withColumnRenamed("node", "lowest")
    root = F.coalesce("root", "lowest").alias("root")
    return store(min_roots.join(global_roots, "lowest", "left").select("node", root))


def _union_find_partition(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if batches := list(batches):
        endpoints = np.concatenate(
            [col.to_numpy() for col in pa.Table.from_batches(batches).columns]
        )
        nodes, node_indices = np.unique(endpoints, return_inverse=True)
        roots = union_find(len(nodes), *np.split(node_indices, 2))
        yield pa.record_batch({"node": nodes, "root": nodes[roots]})
