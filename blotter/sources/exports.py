"""Read CSV exports line by line, so a malformed line cannot corrupt adjacent records."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.placement import row_index_in_partition
from blotter.schema import COLUMNS, FIELDS, cast_to_schema

HEADER = ",".join(FIELDS)

_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
# Spark's CSV parser silently repairs stray and unclosed quotes, so validate the format first.
_RECORD_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{len(FIELDS) - 1}}}\z"
_TEXT_SCHEMA = ", ".join(f"{column} string" for column in COLUMNS)
_CSV_OPTIONS = {"quote": '"', "escape": '"', "charToEscapeQuoteEscaping": '"'}


def read_export_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files as raw lines, with a ``line_id`` that increases monotonically in each file.

    Large files are read in parallel. A line's ID is the byte offset of its file split plus its row
    index in the partition. This sum cannot reach the next split's offset.
    """
    return spark.read.text(path).select(
        (F.col("_metadata.file_block_start") + row_index_in_partition()).alias(
            "line_id"
        ),
        F.col("_metadata.file_path").alias("file_name"),
        F.col("value").alias("raw_line"),
    )


def parse_export_records(lines: DataFrame) -> DataFrame:
    """Parse well-formed lines into typed rows. Strings are unquoted but otherwise unchanged."""
    return cast_to_schema(export_fields(filter_valid_lines(lines)))


def filter_valid_lines(lines: DataFrame) -> DataFrame:
    """Return the well-formed lines, excluding headers."""
    return lines.filter(_has_content() & _is_well_formed())


def export_fields(lines: DataFrame) -> DataFrame:
    """Replace ``raw_line`` in the output of ``filter_valid_lines`` with nine string columns.

    Empty fields become null.
    """
    passthrough_cols = [name for name in lines.columns if name != "raw_line"]
    parsed = lines.select(
        *passthrough_cols,
        F.from_csv("raw_line", _TEXT_SCHEMA, _CSV_OPTIONS).alias("record"),
    )
    return parsed.select(*passthrough_cols, "record.*")


def get_export_rejects(lines: DataFrame) -> DataFrame:
    """Return lines with invalid quoting or the wrong field count, with a rejection ``reason``."""
    has_valid_quoting = F.col("raw_line").rlike(
        rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"
    )
    reason = F.when(has_valid_quoting, "field_count").otherwise("bad_quoting")
    return lines.filter(_has_content() & ~_is_well_formed()).withColumn(
        "reason", reason
    )


def _has_content() -> Column:
    return ~F.col("raw_line").isin("", HEADER)


def _is_well_formed() -> Column:
    return F.col("raw_line").rlike(_RECORD_PATTERN)
