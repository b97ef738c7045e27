"""SparkSession setup and helpers for running independent Spark jobs concurrently."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SPARK_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Use RocksDB because streaming deduplication state can outgrow the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Every trigger plans the same few hundred stages. These settings enable codegen cache reuse.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Capturing the Python call site of each column expression costs several JVM calls.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

MAX_CONCURRENT_JOBS = 8


def start_session(config_overrides: dict[str, str] | None = None) -> SparkSession:
    """Get or create the SparkSession, leaving the master and resources to ``spark-submit``."""
    config = {**SPARK_CONFIG, **(config_overrides or {})}
    return SparkSession.builder.appName("blotter").config(map=config).getOrCreate()


def run_concurrently[R](spark: SparkSession, *actions: Callable[[], R]) -> list[R]:
    """Run independent actions concurrently and return their results in input order.

    Model fits and small writes spend much of their time between Spark jobs, so running them
    concurrently improves executor utilization. Each action inherits the caller's job group and is
    cancelled with it.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)


def map_concurrently[T, R](
    spark: SparkSession, action: Callable[[T], R], items: Iterable[T]
) -> list[R]:
    """Apply an action to every item using ``run_concurrently``."""
    return run_concurrently(spark, *(partial(action, item) for item in items))
