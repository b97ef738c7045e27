"""DuckDB SQL equivalents of the ``profiling`` queries."""

from blotter.plans.common_sql import EXPORT_CTES, parse_timestamp_sql
from blotter.plans.profiling import DISTRICTS


def _value_counts_sql(column: str, table: str = "incidents") -> str:
    return f"SELECT {column}, count(*) AS n FROM {table} WHERE {column} IS NOT NULL GROUP BY ALL"


def _top(column: str, k: int, table: str = "incidents") -> str:
    return f"""
    SELECT *, (row_number() OVER (ORDER BY n DESC, {column}))::int AS rank_no
    FROM ({_value_counts_sql(column, table)}) QUALIFY rank_no <= {k}
    """


DATASET_PROFILE = f"""
WITH {EXPORT_CTES},
dated AS (SELECT month(dates)::varchar AS month_no FROM exported),
placed AS (SELECT category, pd_district FROM exported WHERE category || pd_district IS NOT NULL),
bars(chart, item, n) AS (
    SELECT 'category', * FROM ({_value_counts_sql("category", "exported")})
    UNION ALL SELECT 'resolution', * FROM ({_value_counts_sql("resolution", "exported")})
    UNION ALL SELECT 'month', * FROM ({_value_counts_sql("month_no", "dated")})
    UNION ALL SELECT 'top_category', category, n FROM ({_top("category", 25, "exported")})
    UNION ALL SELECT 'top_address', address, n FROM ({_top("address", 15, "exported")})
    UNION ALL SELECT 'weekday', day_of_week, n FROM ({_top("day_of_week", 15, "exported")})
),
grid AS (
    SELECT category AS item, unnest((SELECT list(DISTINCT pd_district) FROM placed)) AS district
    FROM (SELECT DISTINCT category FROM placed)
)
SELECT chart, item, '' AS district, n, n / sum(n) OVER (PARTITION BY chart) AS share FROM bars
UNION ALL
SELECT 'category_district', item, district, count(category),
       count(category) / sum(count(category)) OVER (PARTITION BY item)
FROM grid LEFT JOIN placed ON item = category AND district = pd_district
GROUP BY item, district
"""

PREVIEW = "SELECT * FROM incidents ORDER BY incident_id LIMIT 5"

PROJECT_COLUMNS = "SELECT incident_id, category, descript FROM incidents"

ROW_INDEX = """
SELECT incident_id, dates, row_number() OVER (ORDER BY dates NULLS LAST, incident_id) AS row_idx
FROM incidents
"""

TABLE_SHAPE = """
SELECT count(*) AS n_rows, (SELECT count(*)::int FROM (DESCRIBE incidents)) AS n_columns
FROM incidents
"""

NULL_COUNTS = """
SELECT column_name, n_rows - n_present AS n_missing, n_rows
FROM (UNPIVOT (SELECT count(*) AS n_rows, count(COLUMNS(* EXCLUDE (x, y))),
                      count(*) FILTER (NOT isnan(x)) AS x, count(*) FILTER (NOT isnan(y)) AS y
               FROM incidents)
      ON COLUMNS(* EXCLUDE (n_rows)) INTO NAME column_name VALUE n_present)
"""

DESCRIBE_NUMERIC = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, count(*) AS n, avg({name}) AS mean, stddev_samp({name}) AS std,
           min({name}) AS min_value, quantile_cont({name}, 0.25) AS q25,
           quantile_cont({name}, 0.5) AS q50, quantile_cont({name}, 0.75) AS q75,
           max({name}) AS max_value
    FROM incidents WHERE isfinite({name})
    """ for name in ("x", "y"))

CATEGORY_COUNTS = _value_counts_sql("category")

RESOLUTION_COUNTS = _value_counts_sql("resolution")

DESCRIPT_COUNTS = """
SELECT descript, count(*) AS n, row_number() OVER (ORDER BY n DESC, descript NULLS FIRST) AS rank_no
FROM incidents GROUP BY descript
"""

TOP_CATEGORIES = _top("category", 25)

TOP_ADDRESSES = _top("address", 15)

WEEKDAY_SHARES = f"""
SELECT day_of_week, n, n / sum(n) OVER () AS share FROM ({_top("day_of_week", 15)})
"""

TIME_PARTS = f"""
SELECT incident_id, {parse_timestamp_sql("dates")} AS occurred_at, month(occurred_at)::int AS month_no,
       strftime(occurred_at, '%H:%M') AS time_of_day
FROM incidents
"""

MONTH_COUNTS = _value_counts_sql("month_no", f"({TIME_PARTS})")

TIME_OF_DAY_TOP = _top("time_of_day", 20, f"({TIME_PARTS})")

CATEGORY_DISTRICT_CROSSTAB = f"""
SELECT category,
       {", ".join(f"count(*) FILTER (pd_district = '{d}') AS {d.lower()}" for d in DISTRICTS)},
       count(*) FILTER (pd_district NOT IN {DISTRICTS}) AS other_districts,
       count(*) AS n
FROM incidents WHERE category IS NOT NULL AND pd_district IS NOT NULL GROUP BY category
"""

CATEGORY_DISTRICT_SHARES = """
WITH placed AS (SELECT * FROM incidents WHERE category || pd_district IS NOT NULL),
grid AS (
    SELECT category, unnest((SELECT list(DISTINCT pd_district) FROM placed)) AS pd_district
    FROM (SELECT DISTINCT category FROM placed)
)
SELECT category, pd_district, count(incident_id) AS n,
       n / sum(n) OVER (PARTITION BY category) AS share
FROM grid LEFT JOIN placed USING (category, pd_district) GROUP BY category, pd_district
"""
