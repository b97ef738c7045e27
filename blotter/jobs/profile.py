"""Profile a CSV export: shape, preview, coordinate statistics and chart tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.jobs.ingest import ingest_export
from blotter.operators.counting import (
    frequency_order,
    crosstab_shares,
    value_counts,
    with_share,
)
from blotter.operators.relational import take_ordered, union_all
from blotter.operators.summary import describe, shape
from blotter.schema import COLUMNS, COORDINATES
from blotter.session import map_concurrently, run_concurrently
from blotter.storage import materialize, write_table

# Dimensions to count by, mapped to the SQL expressions for the item and district columns.
PROFILE_DIMENSIONS = {
    "category": "category, ''",
    "address": "address, ''",
    "weekday": "day_of_week, ''",
    "resolution": "resolution, ''",
    "month": "string(month(dates)), ''",
    "category_district": "category, pd_district",
}
# Chart name -> (dimension, top-N limit). A limit of None includes all items.
CHARTS = {
    "category": ("category", None),
    "top_category": ("category", 25),
    "top_address": ("address", 15),
    "weekday": ("weekday", 15),
    "resolution": ("resolution", None),
    "month": ("month", None),
    "category_district": ("category_district", None),
}


def profile_export(lines: DataFrame, output: str) -> DataFrame:
    """Profile the lines of an export and return the union of all chart tables.

    Writes ``incidents``, ``rejects``, ``shape``, ``preview``, ``coordinates`` and one table per
    chart under ``charts``. The CSV is parsed once; downstream steps read the typed table.
    """
    incidents = ingest_export(lines, output)
    charts, *_ = run_concurrently(
        lines.sparkSession,
        lambda: _write_charts(incidents, output),
        lambda: write_table(describe(incidents, COORDINATES), output, "coordinates"),
        lambda: write_table(shape(incidents.select(*COLUMNS)), output, "shape"),
        lambda: write_table(
            take_ordered(incidents, ["file_name", "line_id"]), output, "preview"
        ),
    )
    return charts


def _write_charts(incidents: DataFrame, output: str) -> DataFrame:
    """Aggregate all dimensions in one pass and write each chart table from those counts."""
    stack_args = ", ".join(
        f"'{dim}', {exprs}" for dim, exprs in PROFILE_DIMENSIONS.items()
    )
    unpivoted = incidents.selectExpr(
        f"stack({len(PROFILE_DIMENSIONS)}, {stack_args}) AS (subject, item, district)"
    )
    counts = materialize(value_counts(unpivoted, *unpivoted.columns))

    def write_chart(chart: str) -> DataFrame:
        return write_table(_build_chart_table(counts, chart), output, f"charts/{chart}")

    return union_all(map_concurrently(incidents.sparkSession, write_chart, CHARTS))


def _build_chart_table(counts: DataFrame, chart: str) -> DataFrame:
    dimension, top_n = CHARTS[chart]
    chart_counts = counts.filter(F.col("subject") == dimension)
    if top_n:
        chart_counts = take_ordered(chart_counts, frequency_order("item"), top_n)
    if dimension == "category_district":
        shares = crosstab_shares(chart_counts, "item", "district")
    else:
        shares = with_share(chart_counts)
    return shares.select(F.lit(chart).alias("chart"), "item", "district", "n", "share")
