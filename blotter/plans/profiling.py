"""Queries that profile the incidents: table shape, coordinate statistics and value counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.parsing import parse_timestamp_ntz, time_of_day
from blotter.jobs.profile import profile_export
from blotter.operators import counting, summary
from blotter.operators.ranking import with_rank
from blotter.operators.relational import take_ordered, project
from blotter.schema import COORDINATES, INCIDENT_KEY, TEXT_COLUMNS
from blotter.sources.tables import read_with_inferred_schema, read_incidents, read_table
from blotter.storage import resolve_output_dir

# The city's police districts.
DISTRICTS = (
    "ASHQUAY",
    "BRINEGATE",
    "COLDWHARF",
    "DUNHOLLOW",
    "EMBERLEA",
    "FENWICKET",
    "GULLCREST",
    "HARROWMERE",
    "IVYSTRAND",
    "JETTYMOOR",
)


def dataset_profile(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Profile the CSV export and return the data for its seven charts."""
    return profile_export(
        read_table(spark, data_dir, "export_lines"), resolve_output_dir(spark, output)
    )


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five incidents ordered by ID."""
    return take_ordered(
        read_with_inferred_schema(spark, data_dir, "incidents"), INCIDENT_KEY
    )


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the incident columns that the classifiers don't use."""
    unused_cols = (
        "dates",
        "day_of_week",
        "pd_district",
        "resolution",
        "address",
        "x",
        "y",
    )
    return project(
        read_with_inferred_schema(spark, data_dir, "incidents"), drop=unused_cols
    )


def row_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each incident a 1-based row number, ordered by raw date string with nulls last."""
    dates = read_incidents(spark, data_dir).select(*INCIDENT_KEY, "dates")
    return with_rank(dates, [F.asc_nulls_last("dates"), *INCIDENT_KEY], "row_idx")


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row and column counts."""
    return summary.shape(read_with_inferred_schema(spark, data_dir, "incidents"))


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing values in each column."""
    return summary.missing_counts(
        read_with_inferred_schema(spark, data_dir, "incidents")
    )


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean, standard deviation, min, max and exact quartiles per coordinate."""
    return summary.describe(read_incidents(spark, data_dir), COORDINATES)


def describe_numeric_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, min, max and approximate quartiles per coordinate in a single pass."""
    return summary.describe_approx(read_incidents(spark, data_dir), COORDINATES)


def distinct_counts_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality (dictionary size) of each text column."""
    return summary.distinct_counts_approx(read_incidents(spark, data_dir), TEXT_COLUMNS)


def frequent_values_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the addresses and descriptions with a frequency above 0.5% in their column."""
    return summary.frequent_values(
        read_incidents(spark, data_dir), ["address", "descript"]
    )


def category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incidents per category, most frequent first."""
    counts = counting.value_counts(read_incidents(spark, data_dir), "category")
    return counts.orderBy(*counting.frequency_order("category"))


def resolution_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incidents per resolution, most frequent first."""
    counts = counting.value_counts(read_incidents(spark, data_dir), "resolution")
    return counts.orderBy(*counting.frequency_order("resolution"))


def descript_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and frequency rank of each description, including null."""
    return counting.ranked_counts(read_incidents(spark, data_dir), "descript")


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 25 most frequent categories."""
    return counting.top_values(read_incidents(spark, data_dir), "category", 25)


def top_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 addresses with the most incidents."""
    return counting.top_values(read_incidents(spark, data_dir), "address", 15)


def weekday_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 most frequent raw weekday values, each with its share of their total."""
    weekdays = counting.top_values(read_incidents(spark, data_dir), "day_of_week", 15)
    return counting.with_share(weekdays.drop("rank_no"))


def time_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each incident's timestamp, month and time of day, or nulls if its date is invalid."""
    occurred_at = F.col("occurred_at")
    return (
        read_incidents(spark, data_dir)
        .select(*INCIDENT_KEY, parse_timestamp_ntz(F.col("dates")).alias("occurred_at"))
        .withColumns(
            {"month_no": F.month(occurred_at), "time_of_day": time_of_day(occurred_at)}
        )
    )


def month_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incidents per calendar month, aggregated across all years."""
    return counting.value_counts(time_parts(spark, data_dir), "month_no")


def time_of_day_top(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 minutes of the day with the most incidents."""
    return counting.top_values(time_parts(spark, data_dir), "time_of_day", 20)


def category_district_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot incident counts to one row per category and one column per police district."""
    pivot_columns = {district.lower(): district for district in DISTRICTS}
    incidents = read_incidents(spark, data_dir)
    return counting.pivot_counts(
        incidents, "category", "pd_district", pivot_columns, "other_districts"
    )


def category_district_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's distribution over all observed districts, including zero counts."""
    counts = counting.value_counts(
        read_incidents(spark, data_dir), "category", "pd_district"
    )
    return counting.crosstab_shares(counts, "category", "pd_district")
