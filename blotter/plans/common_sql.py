"""DuckDB SQL expressions and CTEs shared by the ``*_sql`` modules."""


def parse_timestamp_sql(expr: str) -> str:
    """Build SQL that parses a strict ``yyyy-MM-dd HH:mm:ss`` timestamp (null if invalid)."""
    return rf"""CASE WHEN regexp_full_match({expr}, '\d{{4}}-\d\d-\d\d \d\d:\d\d:\d\d')
        AND NOT starts_with({expr}, '0000') THEN try_strptime({expr}, '%Y-%m-%d %H:%M:%S') END"""


def parse_number_sql(expr: str) -> str:
    """Build SQL that parses a decimal string as a double (null if invalid or non-finite)."""
    return rf"""CASE WHEN regexp_full_match({expr}, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
        AND isfinite(try_cast({expr} AS double)) THEN try_cast({expr} AS double) END"""


def split_bucket_sql(key: str) -> str:
    """Build SQL that hashes a key into a train/test split bucket from 0 to 99."""
    return f"(('0x' || md5('100:' || {key})[:8])::bigint % 100)::int"


def json_string_sql(expr: str) -> str:
    """Build SQL that extracts a JSON string value (null for any other JSON type)."""
    return f"CASE WHEN json_type({expr}) = 'VARCHAR' THEN ({expr}) ->> '$' END"


WORDS = "regexp_extract_all(lower(coalesce(descript, '')), '[a-z0-9_]+')"
TOKENS = f"list_filter({WORDS}, lambda w: w NOT IN ('http', 'https', 'amp', 'rt', 't', 'c', 'the'))"

# Defines judged_lines, raw_records and records from feed_lines.
FEED_CTES = rf"""
judged_lines AS MATERIALIZED (
    SELECT *, CASE
        WHEN regexp_full_match(coalesce(payload, ''), '[ \t\r\n]*') THEN 'blank'
        WHEN NOT json_valid(payload) THEN 'bad_json'
        WHEN json_type(payload) <> 'OBJECT' THEN 'not_object'
        WHEN len(list_filter(json_type(payload, '$.*'), lambda t: t <> 'OBJECT')) > 0
            THEN 'bad_record'
    END AS reason
    FROM (SELECT DISTINCT * FROM feed_lines)
),
raw_records AS (
    SELECT line_id, batch_id, sent_at, unnest(range(len(json_keys(payload)))) AS record_no,
           unnest(json_keys(payload)) AS record_key, unnest(json_extract(payload, '$.*')) AS body
    FROM judged_lines WHERE reason IS NULL
),
records AS (
    SELECT line_id, record_key, batch_id, sent_at,
           {parse_timestamp_sql(json_string_sql("body -> 'Dates'"))} AS dates,
           {json_string_sql("body -> 'Category'")} AS category,
           {json_string_sql("body -> 'Descript'")} AS descript,
           {json_string_sql("body -> 'DayOfWeek'")} AS day_of_week,
           {json_string_sql("body -> 'PdDistrict'")} AS pd_district,
           {json_string_sql("body -> 'Resolution'")} AS resolution,
           {json_string_sql("body -> 'Address'")} AS address,
           {parse_number_sql("(body ->> 'X')")} AS x,
           {parse_number_sql("(body ->> 'Y')")} AS y
    FROM raw_records
)"""

_CSV_FIELD = '(?:"(?:[^"]|"")*"|[^",]*)'

# Defines export_fields and exported from export_lines.
EXPORT_CTES = f"""
export_fields AS (
    SELECT *, CASE WHEN regexp_full_match(raw_line || ',', '({_CSV_FIELD},)+') THEN list_transform(
        regexp_extract_all(raw_line || ',', '({_CSV_FIELD}),', 1),
        lambda f: nullif(CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END, '')
    ) END AS f
    FROM export_lines
    WHERE raw_line <> ''
      AND raw_line <> 'Dates,Category,Descript,DayOfWeek,PdDistrict,Resolution,Address,X,Y'
),
exported AS (
    SELECT line_id, file_name, {parse_timestamp_sql("f[1]")} AS dates, f[2] AS category, f[3] AS descript,
           f[4] AS day_of_week, f[5] AS pd_district, f[6] AS resolution, f[7] AS address,
           {parse_number_sql("f[8]")} AS x, {parse_number_sql("f[9]")} AS y
    FROM export_fields WHERE len(f) = 9
)"""

# Defines chi2(grp, feature, n, score) from reports(grp, category and the six features).
CHI2_CTES = """
numbers AS (
    SELECT *
    FROM (UNPIVOT (SELECT grp, category, x, y FROM reports) ON x, y INTO NAME feature VALUE v)
    WHERE category IS NOT NULL AND isfinite(v)
),
words AS (
    SELECT *, count(*) OVER (PARTITION BY grp, feature, v) AS frequency
    FROM (UNPIVOT (SELECT grp, category, day_of_week, pd_district, resolution, address FROM reports)
          ON day_of_week, pd_district, resolution, address INTO NAME feature VALUE v)
    WHERE category IS NOT NULL
),
amounts AS (
    SELECT grp, feature, category,
           coalesce((v - min(v) OVER own) / nullif(max(v) OVER own - min(v) OVER own, 0), 0)
               AS amount
    FROM numbers WINDOW own AS (PARTITION BY grp, feature)
    UNION ALL
    SELECT grp, feature, category,
           dense_rank() OVER (PARTITION BY grp, feature ORDER BY frequency DESC, v) - 1
    FROM words
),
by_category AS (
    SELECT grp, feature, count(*) AS size, sum(amount) AS observed,
           sum(sum(amount)) OVER own * count(*) / sum(count(*)) OVER own AS expected
    FROM amounts GROUP BY grp, feature, category WINDOW own AS (PARTITION BY grp, feature)
),
chi2 AS (
    SELECT grp, feature, coalesce(sum(size), 0)::bigint AS n,
           CASE WHEN count(*) > 1 AND sum(observed) > 0
                THEN sum((observed - expected) ^ 2 / nullif(expected, 0)) END AS score
    FROM (SELECT grp,
                 unnest(['x', 'y', 'day_of_week', 'pd_district', 'resolution', 'address'])
                     AS feature
          FROM groups)
    LEFT JOIN by_category USING (grp, feature)
    GROUP BY grp, feature
)"""

# Trains one naive Bayes model per group. Defines vocabulary, classes, term_totals and
# predictions(grp, doc, category, predicted, confidence) from groups(grp, smoothing) and from
# train and test, which share the schema (grp, doc, category, descript).
NAIVE_BAYES_CTES = f"""
train_tokens AS (SELECT grp, doc, category, unnest({TOKENS}) AS term FROM train),
vocabulary AS (
    SELECT grp, term FROM train_tokens GROUP BY grp, term HAVING count(DISTINCT doc) >= 5
    QUALIFY row_number() OVER (PARTITION BY grp ORDER BY count(*) DESC, term) <= 10000
),
term_totals AS (
    SELECT grp, category, term, count(*) AS n
    FROM train_tokens JOIN vocabulary USING (grp, term) GROUP BY ALL
),
classes AS (
    SELECT grp, category, size, smoothing,
           ln((size + smoothing) / sum(size + smoothing) OVER (PARTITION BY grp)) AS log_prior,
           coalesce(n_tokens, 0) + smoothing * coalesce(n_terms, 0) AS mass
    FROM (SELECT grp, category, count(*) AS size FROM train GROUP BY ALL)
    JOIN groups USING (grp)
    LEFT JOIN (SELECT grp, count(*) AS n_terms FROM vocabulary GROUP BY grp) USING (grp)
    LEFT JOIN (SELECT grp, category, sum(n) AS n_tokens FROM term_totals GROUP BY ALL)
        USING (grp, category)
),
test_terms AS (
    SELECT grp, doc, term, count(*) AS tf
    FROM (SELECT grp, doc, unnest({TOKENS}) AS term FROM test) JOIN vocabulary USING (grp, term)
    GROUP BY ALL
),
evidence AS (
    SELECT grp, doc, category,
           sum(CASE WHEN coalesce(n, 0) + smoothing = 0 THEN '-inf'::double
                    ELSE tf * ln((coalesce(n, 0) + smoothing) / mass) END) AS log_likelihood
    FROM test_terms JOIN classes USING (grp) LEFT JOIN term_totals USING (grp, category, term)
    GROUP BY ALL
),
class_scores AS (
    SELECT *, max(score) OVER (PARTITION BY grp, doc) AS top
    FROM (SELECT grp, doc, category, size, log_prior + coalesce(log_likelihood, 0) AS score
          FROM (SELECT grp, doc FROM test) JOIN classes USING (grp)
          LEFT JOIN evidence USING (grp, doc, category))
),
predictions AS (
    SELECT grp, doc, category, predicted, confidence
    FROM test LEFT JOIN (
        SELECT grp, doc,
               first(category ORDER BY size DESC, category) FILTER (score >= top - 1e-11)
                   AS predicted,
               1 / sum(CASE WHEN score = top THEN 1 ELSE exp(score - top) END) AS confidence
        FROM class_scores GROUP BY grp, doc
    ) USING (grp, doc)
)"""

# Defines judged, per_class, pairs and scores from past_predictions.
PREDICTION_METRICS_CTES = """
judged AS (
    SELECT DISTINCT prediction_id, batch_id, model_name, label_code, predicted_code
    FROM past_predictions WHERE label_code IS NOT NULL AND predicted_code IS NOT NULL
),
per_class AS (
    SELECT batch_id, model_name, class_code,
           count(*) FILTER (label_code = class_code) AS n_true,
           count(*) FILTER (predicted_code = class_code) AS n_predicted,
           count(*) FILTER (label_code = predicted_code) AS n_correct
    FROM (SELECT *, unnest(list_distinct([label_code, predicted_code])) AS class_code FROM judged)
    GROUP BY ALL
),
pairs AS (
    SELECT batch_id, model_name,
           count(*) FILTER (label_code = 1 AND predicted_code = 1) AS tp,
           count(*) FILTER (label_code = 0 AND predicted_code = 0) AS tn,
           count(*) FILTER (label_code = 0 AND predicted_code = 1) AS fp,
           count(*) FILTER (label_code = 1 AND predicted_code = 0) AS fn,
           tp / nullif(tp + fp, 0) AS pair_precision,
           tp / nullif(tp + fn, 0) AS pair_recall,
           2 * tp / nullif(2 * tp + fp + fn, 0) AS pair_f1
    FROM judged GROUP BY batch_id, model_name
),
scores AS (
    SELECT * FROM pairs JOIN (
        SELECT batch_id, model_name, sum(n_true)::bigint AS n, sum(n_correct) / n AS accuracy,
               sum(n_true * 2 * n_correct / (n_true + n_predicted)) / n AS weighted_f1
        FROM per_class GROUP BY batch_id, model_name
    ) USING (batch_id, model_name)
)"""


def nearest_centre_sql(centres: str) -> str:
    """Build SQL for ``struct(distance, centre_id)`` of the centre in a list nearest ``(x, y)``."""
    return f"""list_min(list_transform(
        {centres}, lambda c: {{'distance': (x - c.x) * (x - c.x) + (y - c.y) * (y - c.y),
                             'centre_id': c.centre_id}}))"""


def assign_clusters_sql(points_table: str, centres_table: str) -> str:
    """Build a subquery adding the nearest ``centre_id`` and squared ``distance`` to finite points."""
    return f"""(
        SELECT * EXCLUDE (candidates), unnest({nearest_centre_sql("candidates")})
        FROM (SELECT *, (SELECT list(c) FROM {centres_table} c) AS candidates FROM {points_table})
        WHERE isfinite(x) AND isfinite(y)
    )"""
