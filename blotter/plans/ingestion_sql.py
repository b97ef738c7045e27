"""DuckDB SQL equivalents of the ``ingestion`` queries."""

from blotter.plans.common_sql import (
    EXPORT_CTES,
    FEED_CTES,
    parse_number_sql,
    json_string_sql,
    parse_timestamp_sql,
)

DECODE_ENVELOPES = f"WITH {FEED_CTES} SELECT * FROM records"

DECODE_ENVELOPES_BY_POSITION = f"""
WITH {FEED_CTES}
SELECT line_id, record_key,
       {json_string_sql("v[1]")} AS dates, {json_string_sql("v[2]")} AS category,
       {json_string_sql("v[3]")} AS descript, {json_string_sql("v[4]")} AS day_of_week,
       {json_string_sql("v[5]")} AS pd_district, {json_string_sql("v[6]")} AS resolution,
       {json_string_sql("v[7]")} AS address,
       try_cast({parse_number_sql("(v[8] ->> '$')")} AS float) AS x,
       try_cast({parse_number_sql("(v[9] ->> '$')")} AS float) AS y
FROM (SELECT *, json_extract(body, '$.*') AS v FROM raw_records)
WHERE len(v) = 9
"""

FEED_REJECTS = f"""
WITH {FEED_CTES}
SELECT line_id, batch_id, reason, coalesce(length(payload), 0) AS n_chars
FROM judged_lines WHERE reason IS NOT NULL
"""

FEED_FIELD_QUALITY = f"""
WITH {FEED_CTES},
fields AS (
    SELECT batch_id, body,
           unnest(['Dates', 'Category', 'Descript', 'DayOfWeek', 'PdDistrict', 'Resolution',
                   'Address', 'X', 'Y']) AS field_name,
           unnest([dates::varchar, category, descript, day_of_week, pd_district, resolution,
                   address, x::varchar, y::varchar]) AS typed
    FROM records JOIN raw_records USING (line_id, record_key, batch_id)
)
SELECT batch_id, field_name, count(*) AS n_records,
       count(*) FILTER (coalesce(json_type(body -> field_name), 'NULL') = 'NULL') AS n_missing,
       count(*) FILTER (typed IS NULL) - n_missing AS n_invalid
FROM fields GROUP BY batch_id, field_name
"""

CONFORM_SCHEMA = f"""
SELECT * REPLACE (
    {parse_timestamp_sql("dates")} AS dates,
    CASE WHEN isfinite(x) THEN x END AS x,
    CASE WHEN isfinite(y) THEN y END AS y
) FROM incidents
"""

CSV_INGEST = f"WITH {EXPORT_CTES} SELECT * FROM exported"

CSV_REJECTS = f"""
WITH {EXPORT_CTES}
SELECT line_id, file_name, raw_line,
       CASE WHEN f IS NULL THEN 'bad_quoting' ELSE 'field_count' END AS reason
FROM export_fields WHERE f IS NULL OR len(f) <> 9
"""

_SHEET_CELLS_CTES = rf"""
sheet_lines AS (
    SELECT sheet_id,
           list_filter(regexp_split_to_array(csv_text, '\r?\n'), lambda l: l <> '') AS lines
    FROM score_sheets
),
runs AS (
    SELECT sheet_id, string_split(lines[1], ',') AS header,
           generate_subscripts(lines[2:], 1)::int AS run_no,
           string_split(unnest(lines[2:]), ',') AS cells
    FROM sheet_lines
),
named AS (
    SELECT *,
           unnest(['LogRegAcc', 'NaiveBayesAcc', 'RandomForestAcc',
                   'LogRegPre', 'NaiveBayesPre', 'RandomForestPre',
                   'LogRecRe', 'NaiveBayesRe', 'RandomForestRe']) AS heading,
           unnest(repeat(['lr', 'nb', 'rf'], 3)) AS model_name,
           unnest(repeat(['accuracy'], 3) || repeat(['precision'], 3) || repeat(['recall'], 3))
               AS metric
    FROM runs
),
sheet_cells AS (
    SELECT sheet_id, run_no, model_name, metric,
           {parse_number_sql("cells[list_position(header, heading)]")} AS score
    FROM named
)"""

METRICS_UNPIVOT = (
    f"WITH {_SHEET_CELLS_CTES} SELECT * FROM sheet_cells WHERE score IS NOT NULL"
)

METRIC_COMPARISON = f"""
WITH {_SHEET_CELLS_CTES}
SELECT sheet_id, run_no, metric,
       max(score) FILTER (model_name = 'lr') AS lr,
       max(score) FILTER (model_name = 'nb') AS nb,
       max(score) FILTER (model_name = 'rf') AS rf
FROM sheet_cells GROUP BY ALL
"""
