"""DuckDB SQL equivalents of the ``streams`` queries, run in batch over the entire feed."""

from blotter.plans.common_sql import (
    CHI2_CTES,
    FEED_CTES,
    PREDICTION_METRICS_CTES,
    NAIVE_BAYES_CTES,
    TOKENS,
    WORDS,
    nearest_centre_sql,
    split_bucket_sql,
)

STREAM_INGEST = f"WITH {FEED_CTES} SELECT * FROM records"

STREAM_BATCH_COUNTS = f"""
WITH {FEED_CTES}
SELECT batch_id, field_name, item, count(*) AS n,
       row_number() OVER (PARTITION BY batch_id, field_name ORDER BY n DESC, item NULLS FIRST)
           AS rank_no
FROM (SELECT batch_id, unnest(['category', 'descript']) AS field_name,
             unnest([category, descript]) AS item FROM records)
GROUP BY batch_id, field_name, item
"""

STREAM_BATCH_PREVIEWS = f"""
WITH {FEED_CTES},
word_counts AS (
    SELECT *, count(*) AS n
    FROM (SELECT batch_id, line_id, record_key, unnest({TOKENS}) AS term FROM records) GROUP BY ALL
),
terms AS (
    SELECT batch_id, term,
           row_number() OVER (PARTITION BY batch_id ORDER BY sum(n) DESC, term) - 1 AS number
    FROM word_counts GROUP BY batch_id, term HAVING count(*) >= 5 QUALIFY number < 10000
),
vectors AS (
    SELECT line_id, record_key, string_agg(number || ':' || n, ' ' ORDER BY number) AS features
    FROM word_counts JOIN terms USING (batch_id, term) GROUP BY ALL
),
codes AS (
    SELECT batch_id, category,
           row_number() OVER (PARTITION BY batch_id ORDER BY count(*) DESC, category) - 1 AS code
    FROM records WHERE category IS NOT NULL GROUP BY batch_id, category
),
shown AS (
    SELECT records.*, row_number() OVER (PARTITION BY batch_id ORDER BY line_id, record_no) AS place
    FROM records JOIN raw_records USING (batch_id, line_id, record_key) QUALIFY place <= 5
)
SELECT batch_id, place::int AS row_no, line_id, record_key, category, descript,
       coalesce(array_to_string({WORDS}, ' '), '') AS words,
       coalesce(array_to_string({TOKENS}, ' '), '') AS filtered,
       coalesce(features, '') AS features, code::int AS label_code
FROM shown LEFT JOIN vectors USING (line_id, record_key) LEFT JOIN codes USING (batch_id, category)
"""

STREAM_FEATURE_SCORES = f"""
WITH {FEED_CTES},
reports AS (SELECT batch_id AS grp, * FROM records),
groups AS (SELECT DISTINCT grp FROM reports),
{CHI2_CTES}
SELECT grp AS batch_id, feature, n, score FROM chi2
"""

STREAM_RUNNING_PROFILE = f"""
WITH {FEED_CTES}
SELECT month(dates)::int AS month_no, pd_district, category, count(*) AS n FROM records GROUP BY ALL
"""

STREAM_NB_RETRAIN = f"""
WITH {FEED_CTES},
labelled AS (
    SELECT batch_id AS grp, line_id || ':' || record_key AS doc, category, descript,
           {split_bucket_sql("doc")} < 70 AS trains
    FROM records WHERE category IS NOT NULL
),
groups AS (SELECT DISTINCT grp, 1 AS smoothing FROM labelled),
train AS (SELECT * FROM labelled WHERE trains),
test AS (SELECT * FROM labelled WHERE NOT trains),
{NAIVE_BAYES_CTES},
figures AS (
    SELECT grp AS batch_id,
           (SELECT count(*) FROM train WHERE train.grp = g.grp) AS n_train,
           (SELECT count(*) FROM test WHERE test.grp = g.grp) AS n_test,
           (SELECT count(*)::int FROM vocabulary v WHERE v.grp = g.grp) AS n_terms,
           (SELECT count(*) FROM classes c WHERE c.grp = g.grp) AS n_classes,
           (SELECT avg((category = predicted)::int) FROM predictions p WHERE p.grp = g.grp) AS hits
    FROM groups g
)
SELECT batch_id, n_train, n_test, n_terms,
       CASE WHEN n_terms > 0 AND n_classes > 1 THEN hits END AS accuracy
FROM figures
"""

STREAM_SCORE_SAVED_MODEL = f"""
WITH {FEED_CTES},
groups AS (SELECT 0 AS grp, 1 AS smoothing),
train AS (
    SELECT 0 AS grp, incident_id AS doc, category, descript
    FROM incidents WHERE category IS NOT NULL
),
test AS (SELECT 0 AS grp, line_id || ':' || record_key AS doc, * FROM records),
{NAIVE_BAYES_CTES}
SELECT line_id, record_key, predicted, confidence FROM predictions JOIN test USING (doc)
"""

STREAM_MINIBATCH_KMEANS = f"""
WITH RECURSIVE {FEED_CTES},
points AS MATERIALIZED (
    SELECT dense_rank() OVER (ORDER BY batch_id) - 1 AS step, x, y
    FROM records WHERE x IS NOT NULL AND y IS NOT NULL
),
centres AS (
    SELECT 0::bigint AS step, centre_id, x, y, 0::bigint AS weight FROM start_centres
    UNION ALL
    SELECT step + 1, centre_id,
           coalesce((weight * c.x + sum(p.x)) / (weight + count(*)), c.x),
           coalesce((weight * c.y + sum(p.y)) / (weight + count(*)), c.y),
           weight + count(p.x)
    FROM centres c LEFT JOIN (
        SELECT step, x, y, unnest({nearest_centre_sql("candidates")})
        FROM points
        JOIN (SELECT step, list(c) AS candidates FROM centres c GROUP BY step) USING (step)
    ) p USING (step, centre_id)
    WHERE step <= (SELECT max(step) FROM points)
    GROUP BY step, centre_id, c.x, c.y, weight
)
SELECT centre_id, x, y, weight FROM centres QUALIFY step = max(step) OVER ()
"""

STREAM_METRICS_LOG = f"""
WITH {PREDICTION_METRICS_CTES}
SELECT batch_id, model_name, unnest(['accuracy', 'weighted_f1', 'precision', 'recall']) AS metric,
       unnest([accuracy, weighted_f1, pair_precision, pair_recall]) AS score, n AS n_rows
FROM scores
"""
