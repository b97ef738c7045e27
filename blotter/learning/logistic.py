"""Logistic regression training that collects only the fitted models on the driver.

In each iteration, every task emits a gradient as large as the model. That is only worthwhile if a
task has far more term counts than the model has parameters, so the examples are partitioned into
blocks of bounded size rather than across all cores. The optimiser steps match Spark ML's, but Spark
ML would collect each gradient on the driver. A single block needs no communication, so its task
runs the optimiser locally. Penalties, folds and batches then run concurrently to use the cores.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.linalg import DenseMatrix, DenseVector
from pyspark.ml.wrapper import JavaWrapper
from pyspark.sql import DataFrame

from blotter.functions.vectors import sparse_vector_entries
from blotter.learning.corpus import Examples
from blotter.learning.logistic_blocks import fit_blocks
from blotter.learning.logistic_tasks import LogisticLoss
from blotter.learning.optimise import points_at_iterations

# Maximum number of examples plus term counts per block. Each uses about 50 bytes of task memory.
BLOCK_CELLS = 10_000_000
# A task that fits a model locally holds about 30 copies of its parameters in memory.
MAX_TASK_PARAMETERS = 1_000_000


def fit_logistic(
    examples: Examples, reg_param: float, max_iters: Sequence[int]
) -> list[LogisticRegressionModel]:
    """Fit one model per iteration limit in ``max_iters``, regularised by ``reg_param``."""
    # Spark uses reliability weights, not frequency weights, which inflates every feature's variance
    # by the same factor. Scaling the penalty to compensate gives the model of the unmerged reports.
    n = examples.total_weight
    dof = max(n - examples.total_squared_weight / n, 0)
    penalty = reg_param * (dof / max(n - 1, 1))
    params = {"family": "multinomial", "labelCol": "label_code", "weightCol": "weight"}
    estimators = [
        LogisticRegression(regParam=penalty, maxIter=limit, **params)
        for limit in max_iters
    ]
    n_blocks = math.ceil((examples.n_distinct + examples.n_cells) / BLOCK_CELLS)
    terms, counts = sparse_vector_entries("features")
    rows = examples.rows.withColumns({"terms": terms, "counts": counts}).drop(
        "features"
    )
    n_terms = examples.n_features
    sorted_iters = sorted(set(max_iters))
    if n_blocks > 1 or examples.n_classes * n_terms > MAX_TASK_PARAMETERS:
        solutions = fit_blocks(rows, n_blocks, n_terms, penalty, dof, sorted_iters)
    else:
        solutions = _fit_block(rows, n_terms, penalty, dof, sorted_iters)
    by_max_iter = dict(zip(sorted_iters, solutions, strict=True))
    return [
        _to_spark_model(estimator, *by_max_iter[estimator.getMaxIter()])
        for estimator in estimators
    ]


def _fit_block(
    rows: DataFrame, n_terms: int, penalty: float, dof: float, max_iters: Sequence[int]
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Run L-BFGS once in one task, returning slopes and intercepts at each ascending limit."""

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        loss = LogisticLoss(pa.concat_batches(list(batches)), n_terms, penalty, dof)
        for slopes, intercepts in map(
            loss.parameters, points_at_iterations(loss, loss.start(), max_iters)
        ):
            yield pa.record_batch(
                {"slopes": [slopes.ravel()], "intercepts": [intercepts]}
            )

    schema = "slopes array<double>, intercepts array<double>"
    result = rows.coalesce(1).mapInArrow(fit_partition, schema).toArrow()
    return list(
        zip(result["slopes"].to_numpy(), result["intercepts"].to_numpy(), strict=True)
    )


def _to_spark_model(
    estimator: LogisticRegression, slopes: np.ndarray, intercepts: np.ndarray
) -> LogisticRegressionModel:
    """Wrap the parameters in a native Spark ML model that any Spark application can load."""
    n_classes = len(intercepts)
    java_model = JavaWrapper._new_java_obj(
        "org.apache.spark.ml.classification.LogisticRegressionModel",
        estimator.uid,
        DenseMatrix(n_classes, slopes.size // n_classes, slopes.ravel()),
        DenseVector(intercepts - intercepts.mean()),
        n_classes,
        True,
    )
    return estimator._copyValues(LogisticRegressionModel(java_model))
