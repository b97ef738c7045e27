"""Schema for the nine fields of an incident report."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions.parsing import decimal_number, finite, parse_timestamp_ntz

# Maps field names in feeds and exports to column names, in source order.
FIELDS = {
    "Dates": "dates",
    "Category": "category",
    "Descript": "descript",
    "DayOfWeek": "day_of_week",
    "PdDistrict": "pd_district",
    "Resolution": "resolution",
    "Address": "address",
    "X": "x",
    "Y": "y",
}
COLUMNS = tuple(FIELDS.values())
INCIDENT_KEY = ("incident_id",)
COORDINATES = ("x", "y")
TEXT_COLUMNS = tuple(column for column in COLUMNS if column not in COORDINATES)

TYPED_SCHEMA = (
    "dates timestamp_ntz, category string, descript string, day_of_week string, "
    "pd_district string, resolution string, address string, x double, y double"
)

# Names used in tables and model directories for logistic regression, naive Bayes and random forest.
MODEL_NAMES = ("lr", "nb", "rf")


def cast_to_schema(reports: DataFrame) -> DataFrame:
    """Cast the timestamp and coordinate columns. Invalid values become null."""
    dtypes = dict(reports.dtypes)
    coordinates = {
        name: (decimal_number if dtypes[name] == "string" else finite)(F.col(name))
        for name in COORDINATES
    }
    return reports.withColumns(
        {"dates": parse_timestamp_ntz(F.col("dates")), **coordinates}
    )
