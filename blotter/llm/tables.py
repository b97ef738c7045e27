"""Helpers to read a corpus, checkpoint intermediate tables and join results back to documents."""

from collections.abc import Callable
from itertools import count
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.sources.tables import read_with_inferred_schema
from blotter.storage import materialize

ROW_KEY_SCHEMA = "struct<doc_id: long, tag: long>"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_CONF_LOCK = Lock()


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus, including ``doc_id``, ``text``, ``source`` and any additional columns."""
    return read_with_inferred_schema(spark, data_dir, "documents")


def store(df: DataFrame) -> DataFrame:
    """Checkpoint the DataFrame to the shared directory and clean up its upstream shuffle files.

    Checkpoint an aggregate before joining it back to its source rows. Spark then reshuffles both
    sides, which is the only kind of join where it splits a skewed key across multiple tasks.
    """
    conf = df.sparkSession.conf
    with _CONF_LOCK:
        previous_value = conf.get(_SHUFFLE_CLEANUP_CONF, None)
        conf.set(_SHUFFLE_CLEANUP_CONF, "true")
        try:
            # The setting is read when the query plan is created.
            planned_df = df.select("*")
        finally:
            conf.unset(_SHUFFLE_CLEANUP_CONF)
            if previous_value is not None:
                conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
    return materialize(planned_df)


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text"), F.lit(""))


def row_key() -> Column:
    """Build a row key from ``doc_id`` and a hash of ``text``. Never null, even for null inputs."""
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("tag")
    )


def temp_column_name(df: DataFrame) -> str:
    """Return a temporary column name that does not collide with an existing column."""
    existing_names = {name.lower() for name in df.columns}
    return next(name for i in count() if (name := f"_work{i}") not in existing_names)


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Evaluate a struct once and add each of its fields as a column."""
    temp_name = temp_column_name(df)
    struct_df = df.withColumn(temp_name, struct_col)
    fields = struct_df.schema[temp_name].dataType.names
    return struct_df.withColumns(
        {field: F.col(temp_name)[field] for field in fields}
    ).drop(temp_name)


def join_findings(
    docs: DataFrame,
    findings: DataFrame,
    build_result: Callable[[Column], Column],
    join_key: Column | None = None,
) -> DataFrame:
    """Left join ``findings`` to the documents and add the fields of ``build_result(finding)``.

    ``finding`` is the row whose ``key`` matches the document's join key, as a struct, or null if
    there is no match.
    """
    key_name = temp_column_name(docs)
    keyed_df = docs.withColumn(key_name, row_key() if join_key is None else join_key)
    struct_name = temp_column_name(keyed_df)
    struct_df = findings.select(F.struct("*").alias(struct_name))
    joined_df = keyed_df.join(
        struct_df, F.col(key_name) == F.col(struct_name)["key"], "left"
    )
    return with_struct_fields(joined_df, build_result(F.col(struct_name))).drop(
        key_name, struct_name
    )


def filter_documents(
    docs: DataFrame, annotate: Callable[[DataFrame], DataFrame], condition: Column
) -> DataFrame:
    """Return the original document rows whose ``annotate`` output satisfies ``condition``."""
    annotated_df = annotate(docs.select("doc_id", "text", F.struct("*").alias("row")))
    return annotated_df.filter(condition).select("row.*")


def deduplicate_by_key(df: DataFrame) -> DataFrame:
    """Keep the first row per ``key``, ordered by the JSON of its ``row`` struct minus ``text``."""
    sort_key = F.to_json(F.col("row").dropFields("text"))
    row_number = F.row_number().over(Window.partitionBy("key").orderBy(sort_key))
    return df.withColumn("copy_no", row_number).filter("copy_no = 1").drop("copy_no")
