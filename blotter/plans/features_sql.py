"""DuckDB SQL equivalents of the ``features`` queries."""

from blotter.plans.common_sql import CHI2_CTES, TOKENS, WORDS, split_bucket_sql


def _codes(column: str, table: str = "incidents") -> str:
    return f"""(
        SELECT {column}, count(*) AS n, row_number() OVER (ORDER BY n DESC, {column}) - 1 AS code
        FROM {table} WHERE {column} IS NOT NULL GROUP BY {column}
    )"""


def _scaled(column: str) -> str:
    min_expr, max_expr = (
        f"{agg}({column}) FILTER (isfinite({column})) OVER ()" for agg in ("min", "max")
    )
    return f"""CASE WHEN isfinite({column})
        THEN coalesce(({column} - {min_expr}) / nullif({max_expr} - {min_expr}, 0), 0) END AS {column}_scaled"""


def _bag_of_words_ctes(corpus_table: str) -> str:
    return f"""
    vocabulary AS (
        SELECT term, (row_number() OVER (ORDER BY count(*) DESC, term))::int - 1 AS term_index,
               count(*) AS n_occurrences, count(DISTINCT incident_id) AS n_incidents
        FROM (SELECT incident_id, unnest({TOKENS}) AS term FROM {corpus_table})
        GROUP BY term HAVING n_incidents >= 5 QUALIFY term_index < 10000
    ),
    bags AS (
        SELECT incident_id, term_index, term, n_incidents, count(*)::int AS n
        FROM (SELECT incident_id, unnest({TOKENS}) AS term FROM incidents)
        JOIN vocabulary USING (term)
        GROUP BY ALL
    )"""


_CATEGORICAL_COLUMNS = (
    "dates",
    "day_of_week",
    "pd_district",
    "resolution",
    "address",
    "category",
)
_FEATURE_SCORE_CTES = f"groups AS (SELECT 0 AS grp), reports AS (SELECT 0 AS grp, * FROM incidents), {CHI2_CTES}"

TRAIN_TEST_SPLIT = f"""
SELECT incident_id, {split_bucket_sql("incident_id")} AS bucket_no,
       CASE WHEN bucket_no < 70 THEN 'train' ELSE 'test' END AS side
FROM incidents
"""

MIN_MAX_SCALE = f"SELECT incident_id, {_scaled('x')}, {_scaled('y')} FROM incidents"

LABEL_INDEX = f"SELECT category, n, code::int AS label_code FROM {_codes('category')}"

CATEGORICAL_INDEX = f"""
SELECT incident_id, {", ".join(f"{name}_codes.code AS {name}_code" for name in _CATEGORICAL_COLUMNS)}
FROM incidents
{" ".join(f"LEFT JOIN {_codes(name)} AS {name}_codes USING ({name})" for name in _CATEGORICAL_COLUMNS)}
"""

CHI2_NUMERIC = f"WITH {_FEATURE_SCORE_CTES} SELECT feature, n, score FROM chi2 WHERE feature IN ('x', 'y')"

CHI2_CATEGORICAL = f"""
WITH {_FEATURE_SCORE_CTES} SELECT feature, n, score FROM chi2 WHERE feature NOT IN ('x', 'y')
"""

SELECT_K_BEST = f"""
WITH {_FEATURE_SCORE_CTES}
SELECT feature, score, (row_number() OVER (ORDER BY score DESC NULLS LAST, feature))::int AS rank_no
FROM chi2 QUALIFY rank_no <= 4
"""

TOKENIZE = f"""
SELECT incident_id, generate_subscripts(words, 1)::int AS token_no, unnest(words) AS token
FROM (SELECT incident_id, {WORDS} AS words FROM incidents)
"""

REMOVE_STOP_WORDS = f"""
SELECT incident_id, coalesce(array_to_string({TOKENS}, ' '), '') AS filtered,
       len({TOKENS})::int AS n_kept, len({WORDS})::int - n_kept AS n_removed
FROM incidents
"""

VOCABULARY = f"WITH {_bag_of_words_ctes('incidents')} SELECT * FROM vocabulary"

TERM_COUNTS = f"WITH {_bag_of_words_ctes('incidents')} SELECT incident_id, term_index, term, n FROM bags"

TF_IDF = f"""
WITH {_bag_of_words_ctes("incidents")}
SELECT incident_id, term_index, term,
       n * ln(((SELECT count(*) FROM incidents) + 1) / (n_incidents + 1)) AS weight
FROM bags
"""

TEXT_FEATURES = f"""
WITH labelled AS (
    SELECT * FROM incidents JOIN ({TRAIN_TEST_SPLIT}) USING (incident_id) WHERE category IS NOT NULL
),
train AS (SELECT * FROM labelled WHERE side = 'train'),
{_bag_of_words_ctes("train")},
listed AS (
    SELECT incident_id, string_agg(term_index || ':' || n, ' ' ORDER BY term_index) AS cells
    FROM bags GROUP BY incident_id
)
SELECT incident_id, side, code::int AS label_code, coalesce(cells, '') AS features
FROM labelled
LEFT JOIN {_codes("category", "train")} USING (category)
LEFT JOIN listed USING (incident_id)
"""
