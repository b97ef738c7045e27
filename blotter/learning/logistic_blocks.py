"""Distributed logistic regression that keeps parameter vectors and gradients on the executors.

Every L-BFGS iterate is the initial point plus a linear combination of the previous gradients. The
executors store an orthonormal basis of that subspace, adding one vector per gradient. Coordinates
in this basis preserve norms and inner products, so the driver can take the same optimiser steps
using only short coordinate vectors.

The examples are shuffled once. A union of co-partitioned RDDs concatenates matching partitions in
order, so each task receives its vector first and then streams its stored rows.
"""

import math
import pickle
from collections.abc import Callable, Iterator, Sequence
from itertools import islice
from operator import add
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame

from blotter.learning.logistic_tasks import Objective
from blotter.learning.optimise import max_loss_evaluations, points_at_iterations
from blotter.storage import get_shared_dir

# Maximum number of vectors that one task emits when replicating or sums when reducing.
FAN_OUT = 32


class _BasisVector(NamedTuple):
    """A loss value, its gradient's coordinates, and the unit vector for the last coordinate."""

    value: float
    coordinates: list[float]
    unit: np.ndarray


def fit_blocks(
    rows: DataFrame,
    n_blocks: int,
    n_terms: int,
    penalty: float,
    dof: float,
    max_iters: Sequence[int],
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Run distributed L-BFGS once, returning slopes and intercepts at each ascending limit."""
    get_shared_dir(rows.sparkSession)
    batches = _partition_into_blocks(rows, n_blocks)

    def sum_over_batches(func: Callable[[pa.RecordBatch], np.ndarray]) -> np.ndarray:
        return batches.values().map(func).treeReduce(add)

    labels, weights = zip(
        *rows.groupBy("label_code").sum("weight").collect(), strict=True
    )
    class_sizes = np.bincount(labels, weights)
    # Split the penalty evenly, since every block adds it to its partial loss.
    objective = Objective(
        sum_over_batches, class_sizes, n_terms, penalty / n_blocks, dof
    )
    chunks = batches.flatMapValues(objective.lay_out).persist(
        StorageLevel.MEMORY_AND_DISK
    )
    try:
        loss = _SubspaceLoss(
            objective, chunks, n_blocks, 1 + max_loss_evaluations(max_iters[-1])
        )
        iterates = points_at_iterations(loss, loss.start(), max_iters)
        return [
            objective.parameters(*loss.point(coords).values().collect())
            for coords in iterates
        ]
    finally:
        chunks.unpersist()


class _SubspaceLoss:
    """Total loss over all blocks, with points and gradients expressed in basis coordinates."""

    def __init__(
        self, objective: Objective, chunks: RDD, n_blocks: int, max_basis_size: int
    ):
        self.objective = objective
        self.chunks = chunks
        self.n_blocks = n_blocks
        self.context = chunks.context
        self.axes = []
        self.most_axes = max_basis_size

    def start(self) -> np.ndarray:
        """Seed the basis with the objective's initial point and return its coordinates."""
        seed_rdd = self.context.parallelize([(0, self.objective)], 1).partitionBy(1)
        return self._locate(
            seed_rdd.mapValues(lambda objective: np.append(0, objective.start()))
        )[1]

    def point(self, coords: np.ndarray) -> RDD:
        """Reconstruct the parameter vector from its coordinates, as a single-row RDD."""
        coefs = coords[: len(self.axes)]

        def combine_basis(rows: Iterator[tuple]) -> Iterator[tuple]:
            components = (
                coef * axis.unit for (_, axis), coef in zip(rows, coefs, strict=False)
            )
            for first in islice(components, 1):
                yield 0, sum(components, first)

        return self._chained(self.axes, combine_basis)

    def __call__(self, coords: np.ndarray) -> tuple[float, np.ndarray]:
        objective = self.objective

        def evaluate_block(rows: Iterator[tuple]) -> Iterator[tuple]:
            for block_id, point in islice(rows, 1):
                yield block_id, np.append(
                    *objective.loss(point, (chunk for _, chunk in rows))
                )

        partials = self._chained(
            [_replicate_vector(self.point(coords), self.n_blocks), self.chunks],
            evaluate_block,
        )
        return self._locate(_sum_vectors(partials, self.n_blocks))

    def _locate(self, loss_and_vector: RDD) -> tuple[float, np.ndarray]:
        """Extend the basis from a ``[loss, *vector]`` row and return the loss and coordinates."""
        new_axis = self._chained([loss_and_vector, *self.axes], _next_basis_vector)
        new_axis.persist(StorageLevel.MEMORY_AND_DISK).checkpoint()
        try:
            ((value, coords),) = new_axis.values().map(lambda axis: axis[:2]).collect()
        finally:
            new_axis.unpersist()
        self.axes.append(new_axis)
        return value, np.pad(coords, (0, self.most_axes - len(coords)))

    def _chained(self, rdds: list[RDD], func: Callable[[Iterator], Iterator]) -> RDD:
        return self.context.union(rdds).mapPartitions(func, preservesPartitioning=True)


def _next_basis_vector(rows: Iterator[tuple]) -> Iterator[tuple[int, _BasisVector]]:
    """Orthonormalise the first row's vector against the stored basis (modified Gram-Schmidt)."""
    for key, loss_and_vector in islice(rows, 1):
        residual, coords = loss_and_vector[1:].copy(), []
        for _, axis in rows:
            coords.append(float(axis.unit @ residual))
            residual -= coords[-1] * axis.unit
        norm = float(np.linalg.norm(residual))
        yield key, _BasisVector(
            loss_and_vector[0], [*coords, norm], residual / (norm or 1)
        )


def _partition_into_blocks(rows: DataFrame, n_blocks: int) -> RDD:
    """Distribute the rows round-robin as ``(block_id, batch)`` pairs, one partition per block."""

    def serialise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (pa.record_batch({"part": [pickle.dumps(batch)]}) for batch in batches)

    def assign_blocks(partition_id: int, records: Iterator[tuple]) -> Iterator[tuple]:
        return (
            (i % n_blocks, pickle.loads(data))
            for i, (data,) in enumerate(records, partition_id)
        )

    serialised = rows.mapInArrow(serialise, "part binary").rdd
    return serialised.mapPartitionsWithIndex(assign_blocks).partitionBy(n_blocks)


def _replicate_vector(vector: RDD, n_partitions: int) -> RDD:
    """Replicate a single-row RDD to each of ``n_partitions`` partitions using a fan-out tree."""
    if n_partitions == 1:
        return vector
    n_groups = math.ceil(n_partitions / FAN_OUT)

    def replicate_row(row: tuple) -> Iterator[tuple]:
        return (
            (block_id, row[1]) for block_id in range(row[0], n_partitions, n_groups)
        )

    return (
        _replicate_vector(vector, n_groups)
        .flatMap(replicate_row)
        .partitionBy(n_partitions)
    )


def _sum_vectors(vectors: RDD, n_partitions: int) -> RDD:
    """Sum one vector per partition into a single-row RDD using a tree reduction."""
    if n_partitions == 1:
        return vectors
    n_groups = math.ceil(n_partitions / FAN_OUT)
    partial_sums = vectors.map(lambda row: (row[0] % n_groups, row[1])).reduceByKey(
        add, n_groups
    )
    return _sum_vectors(partial_sums, n_groups)
