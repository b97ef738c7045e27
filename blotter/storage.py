"""Storage helpers for intermediate results and output tables.

A job overwrites only its own named tables under its output directory. Intermediate results are
checkpointed to ``spark.checkpoint.dir``, so they survive executor loss.
"""

import tempfile
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def get_shared_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors, setting it on the context if needed.

    Only a local session may leave it unconfigured, in which case a temporary directory is used.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="blotter-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def resolve_output_dir(spark: SparkSession, output: str | None) -> str:
    """Return ``output`` if set, otherwise a unique path under the shared directory."""
    return output or f"{get_shared_dir(spark).rstrip('/')}/blotter-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared directory, preserving its partitioning."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame within a ``with`` block, keeping lineage to recompute lost partitions."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def collect_bounded(rows: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect rows a model needs in memory, raising ``ValueError`` if they exceed ``limit``."""
    collected = rows.limit(limit + 1).collect()
    if len(collected) > limit:
        raise ValueError(f"at most {limit:,} {description} are supported")
    return collected


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow to avoid Python worker tasks."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    arrow_table = pa.Table.from_pylist(records, to_arrow_schema(struct_type))
    return spark.createDataFrame(arrow_table, struct_type).coalesce(1)


def write_table(
    rows: DataFrame, output: str, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite an entire output table and return a DataFrame that reads it back."""
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.partitionBy(*partition_by).parquet(f"{output}/{name}")
    stored = rows.sparkSession.read.schema(rows.schema).parquet(f"{output}/{name}")
    return stored.select(*rows.columns)


def write_partitions(
    rows: DataFrame, output: str, name: str, by: Sequence[str] = ("batch_id",)
) -> None:
    """Overwrite only the partitions present in ``rows``, so retries are idempotent."""
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(*by).parquet(f"{output}/{name}")


def read_output(spark: SparkSession, output: str, name: str, schema: str) -> DataFrame:
    """Read a streaming job's output table, or return an empty DataFrame if it doesn't exist yet."""
    path = f"{output}/{name}"
    if not is_folder(spark, path):
        return create_small_df(spark, [], schema)
    return (
        spark.read.schema(schema)
        .parquet(path)
        .select(*StructType.fromDDL(schema).names)
    )


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a directory, on any file system that Spark can read."""
    file_system, hadoop_path = _locate(spark, path)
    return file_system.isDirectory(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a file."""
    file_system, hadoop_path = _locate(spark, path)
    return file_system.isFile(hadoop_path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    file_system, hadoop_path = _locate(spark, pattern)
    return [
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or ()
    ]


def write_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file. Only its name matters, so readers never see a partial write."""
    file_system, hadoop_path = _locate(spark, path)
    file_system.create(hadoop_path).close()


def _locate(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
