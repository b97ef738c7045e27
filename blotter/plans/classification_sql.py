"""DuckDB reference queries for ``classification``, covering the SQL-expressible naive Bayes."""

from blotter.plans.common_sql import NAIVE_BAYES_CTES, split_bucket_sql

# Splits ``reports`` (``grp`` plus the incident columns) into train and test sets, then fits and
# applies one model per group.
_HOLDOUT_CTES = f"""
labelled AS (
    SELECT grp, incident_id AS doc, category, descript, {split_bucket_sql("incident_id")} < 70 AS trains
    FROM reports WHERE category IS NOT NULL
),
train AS (SELECT * FROM labelled WHERE trains),
test AS (SELECT * FROM labelled WHERE NOT trains),
{NAIVE_BAYES_CTES}"""

_SINGLE_MODEL_CTES = f"""
groups AS (SELECT 0 AS grp, 1 AS smoothing),
reports AS (SELECT 0 AS grp, * FROM incidents),
{_HOLDOUT_CTES}"""

NB_PREDICT = f"""
WITH {_SINGLE_MODEL_CTES} SELECT doc AS incident_id, category, predicted, confidence FROM predictions
"""

NB_CONFUSION = f"""
WITH {_SINGLE_MODEL_CTES} SELECT category, predicted, count(*) AS n FROM predictions GROUP BY ALL
"""

NB_MODEL = f"""
WITH {_SINGLE_MODEL_CTES}
SELECT category, term, coalesce(n, 0) AS n, ln((coalesce(n, 0) + 1) / mass) AS log_likelihood,
       log_prior
FROM classes JOIN vocabulary USING (grp) LEFT JOIN term_totals USING (grp, category, term)
"""

MODEL_ROUNDTRIP = f"""
WITH groups AS (SELECT 0 AS grp, 1 AS smoothing),
reports AS (SELECT 0 AS grp, incident_id AS doc, category, descript FROM incidents),
train AS (SELECT * FROM reports WHERE category IS NOT NULL),
test AS (SELECT * FROM reports WHERE category IS NULL),
{NAIVE_BAYES_CTES}
SELECT doc AS incident_id, predicted, confidence FROM predictions
"""

NB_BATCH_SIZE_STUDY = f"""
WITH sizes AS (SELECT unnest([1000, 5000, 25000]) AS batch_size),
reports AS (
    SELECT [batch_size, position // batch_size] AS grp, *
    FROM (SELECT *, unnest((SELECT list(batch_size) FROM sizes)) AS batch_size
          FROM (SELECT *, row_number() OVER (ORDER BY incident_id) - 1 AS position FROM incidents))
),
groups AS (SELECT DISTINCT grp, 1 AS smoothing FROM reports),
{_HOLDOUT_CTES}
SELECT batch_size, (SELECT count(*) FROM groups g WHERE g.grp[1] = batch_size) AS n_batches,
       count(doc) AS n_test, count(*) FILTER (category = predicted) AS n_correct,
       n_correct / nullif(n_test, 0) AS accuracy
FROM sizes LEFT JOIN predictions ON grp[1] = batch_size GROUP BY batch_size
"""

SWEEP_NB_SMOOTHING = f"""
WITH groups AS (SELECT unnest(range(5))::int AS grp, grp AS smoothing),
reports AS (SELECT unnest(range(5))::int AS grp, * FROM incidents),
{_HOLDOUT_CTES},
per_class AS (
    SELECT grp, n_true, n_correct, 2 * n_correct / (n_true + coalesce(n_predicted, 0)) AS f1
    FROM (SELECT grp, category, count(*) AS n_true,
                 count(*) FILTER (category = predicted) AS n_correct
          FROM predictions WHERE predicted IS NOT NULL GROUP BY ALL)
    LEFT JOIN (SELECT grp, predicted AS category, count(*) AS n_predicted
               FROM predictions GROUP BY ALL) USING (grp, category)
)
SELECT smoothing,
       (SELECT count(*) FROM train WHERE train.grp = 0) AS n_train,
       (SELECT count(*) FROM test WHERE test.grp = 0) AS n_test,
       sum(n_correct) / sum(n_true) AS accuracy, sum(f1 * n_true) / sum(n_true) AS weighted_f1
FROM groups LEFT JOIN per_class USING (grp) GROUP BY smoothing
"""
