"""Score sheets: small CSV files with one line per run and one column per model and metric."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.parsing import decimal_number
from blotter.schema import MODEL_NAMES

# Score sheet headers, in their usual order. "LogRecRe" matches the spelling in the source files.
HEADERS = {
    "accuracy": {"lr": "LogRegAcc", "nb": "NaiveBayesAcc", "rf": "RandomForestAcc"},
    "precision": {"lr": "LogRegPre", "nb": "NaiveBayesPre", "rf": "RandomForestPre"},
    "recall": {"lr": "LogRecRe", "nb": "NaiveBayesRe", "rf": "RandomForestRe"},
}
METRICS = tuple(HEADERS)


def read_score_sheets(spark: SparkSession, path: str) -> DataFrame:
    """Read each file as a single row, using its file path as ``sheet_id``.

    Sheets are maintained manually and their headers vary, so each is read whole with its header.
    """
    return spark.read.text(path, wholetext=True).select(
        F.col("_metadata.file_path").alias("sheet_id"), F.col("value").alias("csv_text")
    )


def parse_score_sheets(sheets: DataFrame) -> DataFrame:
    """Parse score sheets into one row per sheet, run and metric, with a column per model.

    Cells are matched by header name. Missing or non-numeric cells become null.
    """
    lines = sheets.select(
        "sheet_id", F.array_remove(F.split("csv_text", r"\r?\n"), "").alias("lines")
    )
    header = F.split(F.get("lines", 0), ",")
    header_names = [
        name for model_headers in HEADERS.values() for name in model_headers.values()
    ]
    header_positions = {
        name: F.nullifzero(F.array_position(header, name)).cast("int")
        for name in header_names
    }
    run_lines = F.slice("lines", 2, F.array_size("lines"))
    runs = (
        lines.withColumns(header_positions)
        .select(
            "sheet_id", *header_names, F.posexplode(run_lines).alias("position", "line")
        )
        .withColumns({"run_no": F.col("position") + 1, "cells": F.split("line", ",")})
    )
    metric_structs = [
        F.struct(
            F.lit(metric).alias("metric"),
            *[
                F.try_element_at("cells", F.col(name)).alias(model)
                for model, name in model_headers.items()
            ],
        )
        for metric, model_headers in HEADERS.items()
    ]
    raw_scores = runs.select("sheet_id", "run_no", F.inline(F.array(*metric_structs)))
    return raw_scores.withColumns(
        {model: decimal_number(F.col(model)) for model in MODEL_NAMES}
    )


def unpivot_score_sheets(sheets: DataFrame) -> DataFrame:
    """Unpivot score sheets to one row per sheet, run, model and metric, dropping null scores."""
    scores = parse_score_sheets(sheets).unpivot(
        ["sheet_id", "run_no", "metric"], list(MODEL_NAMES), "model_name", "score"
    )
    return scores.dropna(subset="score").select(
        "sheet_id", "run_no", "model_name", "metric", "score"
    )


def write_score_sheet(runs: DataFrame, output: str, name: str) -> None:
    """Write one score sheet from rows with ``run_no``, ``model_name`` and a column per metric."""
    pivot_exprs = [
        F.max(F.when(F.col("model_name") == model, F.col(metric))).alias(header)
        for metric, model_headers in HEADERS.items()
        for model, header in model_headers.items()
    ]
    sheet = (
        runs.groupBy("run_no")
        .agg(*pivot_exprs)
        .coalesce(1)
        .sortWithinPartitions("run_no")
    )
    sheet.drop("run_no").write.mode("overwrite").csv(f"{output}/{name}", header=True)
