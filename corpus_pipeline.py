"""Build training shards from raw documents: filter, deduplicate, decontaminate, mix and shard.

Each stage consumes the full output of the previous one. All but the last return whole documents
and preserve the input columns, whatever the schema. Every stage accepts an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession

from blotter.llm.decontamination import drop_contaminated
from blotter.llm.mixing import apply_mix
from blotter.llm.near_duplicates import drop_near_duplicates
from blotter.llm.quality import drop_low_quality
from blotter.llm.queries import N_SHARDS, build_mix_plan, build_quality_model
from blotter.llm.sharding import assign_shards
from blotter.llm.tables import read_documents
from blotter.sources.tables import read_with_inferred_schema
from blotter.storage import resolve_output_dir, write_table


def filter_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail the classifier or have no words. Duplicates get the same result."""
    return drop_low_quality(docs, build_quality_model(docs, data_dir))


def deduplicate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one row with the lowest ID per near-duplicate group. Rows with a null ID are kept."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents with 5% or more of their words in benchmark passages. Null texts are kept."""
    return drop_contaminated(
        docs, read_with_inferred_schema(spark, data_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sample each document up to three times to match source weights. Null counts as a source."""
    return apply_mix(docs, build_mix_plan(docs))


def shard(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add ``size``, ``shard`` and ``slot`` columns. Duplicate rows each get their own slot."""
    return assign_shards(docs, N_SHARDS)


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. Each writes a table that the next reads."""
    output = resolve_output_dir(spark, output)
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), output, name)
    return docs
