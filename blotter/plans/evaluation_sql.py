"""DuckDB SQL equivalents of the ``evaluation`` queries."""

from blotter.plans.common_sql import PREDICTION_METRICS_CTES

CONFUSION_MATRIX = f"""
WITH {PREDICTION_METRICS_CTES}
SELECT batch_id, model_name, label_code, predicted_code, count(*) AS n FROM judged GROUP BY ALL
"""

MULTICLASS_METRICS = f"""
WITH {PREDICTION_METRICS_CTES} SELECT batch_id, model_name, n, accuracy, weighted_f1 FROM scores
"""

PAIR_METRICS = f"WITH {PREDICTION_METRICS_CTES} SELECT * FROM pairs"

ONE_VS_REST_METRICS = f"""
WITH {PREDICTION_METRICS_CTES}
SELECT *, n_correct / nullif(n_predicted, 0) AS class_precision,
       n_correct / nullif(n_true, 0) AS class_recall,
       2 * n_correct / (n_true + n_predicted) AS class_f1
FROM per_class
"""

MODEL_REPORT = (
    f"WITH {PREDICTION_METRICS_CTES} SELECT * EXCLUDE (tp, tn, fp, fn) FROM scores"
)

METRICS_BY_BATCH = f"""
WITH {PREDICTION_METRICS_CTES}
SELECT batch_id, metric, max(n) AS n_test,
       max(score) FILTER (model_name = 'lr') AS lr,
       max(score) FILTER (model_name = 'nb') AS nb,
       max(score) FILTER (model_name = 'rf') AS rf
FROM (SELECT *, unnest(['accuracy', 'precision', 'recall']) AS metric,
             unnest([accuracy, pair_precision, pair_recall]) AS score
      FROM scores WHERE model_name IN ('lr', 'nb', 'rf'))
GROUP BY ALL
"""

PREDICTION_COUNTS = """
SELECT batch_id, model_name, predicted_code, count(DISTINCT prediction_id) AS n,
       n / sum(n) OVER (PARTITION BY batch_id, model_name) AS share
FROM past_predictions WHERE predicted_code IS NOT NULL GROUP BY batch_id, model_name, predicted_code
"""

DISTINCT_PREDICTIONS = """
SELECT DISTINCT model_name, predicted_code FROM past_predictions WHERE predicted_code IS NOT NULL
"""

FILTER_PREDICTIONS = """
SELECT DISTINCT prediction_id, batch_id, model_name, descript, category,
       ['tn', 'fp', 'fn', 'tp'][1 + 2 * label_code + predicted_code] AS outcome
FROM past_predictions WHERE label_code IN (0, 1) AND predicted_code IN (0, 1)
"""

TOP_PREDICTIONS = """
SELECT *, (row_number() OVER (
    PARTITION BY batch_id, model_name ORDER BY confidence DESC, prediction_id))::int AS rank_no
FROM (SELECT DISTINCT batch_id, model_name, prediction_id, descript, category, label_code,
             probability[1] AS confidence
      FROM past_predictions WHERE predicted_code = 0 AND isfinite(probability[1]))
QUALIFY rank_no <= 10
"""

ZIP_ROWS = """
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY model_name ORDER BY prediction_id) AS position
    FROM (SELECT DISTINCT prediction_id, model_name, label_code, predicted_code
          FROM past_predictions)
)
SELECT lr.prediction_id AS lr_id, nb.prediction_id AS nb_id, lr.label_code,
       lr.predicted_code AS lr_code, nb.predicted_code AS nb_code
FROM numbered lr JOIN numbered nb USING (position)
WHERE lr.model_name = 'lr' AND nb.model_name = 'nb'
"""
