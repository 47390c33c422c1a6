"""DuckDB SQL queries for evaluating stored models on the holdout set."""

from scorelake.plans.common_sql import expand_template, select_nan_as_null

_CLASSES = "['HIGH_RISK', 'PREMIUM_ELIGIBLE', 'STANDARD_ELIGIBLE']"
_DISPLAY_NAMES = "['High Risk', 'Premium', 'Standard']"
_PROBABILITY_COLUMNS = ("p_high_risk", "p_premium", "p_standard")

_SCORES = select_nan_as_null("holdout_scores", *_PROBABILITY_COLUMNS)

_COMPLETE_SCORES = f"""(
SELECT *, [p_high_risk, p_premium, p_standard] AS p FROM {_SCORES} WHERE list_count(p) = 3)"""

_RISK_SCORES = f"""(
SELECT model_name, p_high_risk AS score, loan_status = 'HIGH_RISK' AS positive
FROM {_SCORES} JOIN labelled_fields USING (sample_id)
WHERE p_high_risk IS NOT NULL AND loan_status IS NOT NULL)"""


def _build_labelled_predictions_query(scores: str) -> str:
    return f"""(
    SELECT sample_id, model_name, loan_status AS actual,
           {_CLASSES}[list_position(p, list_max(p))] AS predicted,
           p[1] AS score, loan_status = 'HIGH_RISK' AS positive
    FROM {scores} JOIN labelled_fields USING (sample_id)
    WHERE list_contains({_CLASSES}, loan_status))"""


def _build_class_report_query(predictions: str) -> str:
    return f"""
    SELECT model_name, class_label, support, n_predicted,
           coalesce(hits / nullif(n_predicted, 0), 0) AS precision_score,
           coalesce(hits / nullif(support, 0), 0) AS recall_score,
           2 * hits / (support + n_predicted) AS f1_score
    FROM (SELECT model_name, class_label, count(*) FILTER (actual = class_label) AS support,
                 count(*) FILTER (predicted = class_label) AS n_predicted,
                 count(*) FILTER (actual = class_label AND predicted = class_label) AS hits
          FROM (SELECT *, unnest({_CLASSES}) AS class_label FROM {predictions}) GROUP BY 1, 2)
    WHERE support + n_predicted > 0"""


def _build_average_precision_query(risk_scores: str) -> str:
    return f"""
    SELECT model_name, count(*) AS n_samples, count(*) FILTER (positive) AS n_positive,
           coalesce(avg(reached) FILTER (positive), 0) AS average_precision
    FROM (SELECT *, avg(positive::INT) OVER (PARTITION BY model_name ORDER BY score DESC) AS reached
          FROM {risk_scores})
    GROUP BY 1"""


SOFT_VOTE = f"""
WITH means AS (
    SELECT sample_id, count(*)::INT AS n_members,
           {expand_template(_PROBABILITY_COLUMNS, "sum(w * @) / sum(w) AS @")}
    FROM (SELECT *, if(model_name = 'forest', 3, 1) AS w FROM {_COMPLETE_SCORES}) GROUP BY 1
)
SELECT * EXCLUDE (best),
       CASE WHEN best - p_high_risk <= 1e-9 THEN 0 WHEN best - p_premium <= 1e-9 THEN 1
            ELSE 2 END AS predicted_class,
       {_CLASSES}[predicted_class + 1] AS predicted_label, best AS confidence
FROM (SELECT *, greatest(p_high_risk, p_premium, p_standard) AS best FROM means)
"""

CLASS_REPORT = _build_class_report_query(
    _build_labelled_predictions_query(_COMPLETE_SCORES)
)

MODEL_METRICS = f"""
WITH averages AS (
    SELECT model_name, sum(support)::BIGINT AS n_samples,
           sum(recall_score * support) / sum(support) AS accuracy,
           {expand_template(("precision", "recall", "f1"), "avg(@_score) AS macro_@")},
           {expand_template(("precision", "recall", "f1"), "wavg(@_score, support) AS weighted_@")}
    FROM ({CLASS_REPORT}) GROUP BY 1
)
SELECT *, model_name = (
    SELECT min(model_name) FROM averages
    WHERE weighted_f1 >= (SELECT max(weighted_f1) FROM averages) - 1e-12) AS is_champion
FROM averages
"""

CONFUSION_MATRIX = f"""
SELECT model_name, actual_label, predicted_label,
       count(*) FILTER (actual = actual_label AND predicted = predicted_label) AS n_samples
FROM (SELECT *, unnest({_CLASSES}) AS predicted_label
      FROM (SELECT *, unnest({_CLASSES}) AS actual_label FROM {_build_labelled_predictions_query(_COMPLETE_SCORES)}))
GROUP BY 1, 2, 3
"""

PREDICTION_CHECK = f"""
SELECT sample_id, model_name, list_position({_CLASSES}, actual) - 1 AS actual_class,
       {_DISPLAY_NAMES}[actual_class + 1] AS actual_name,
       list_position({_CLASSES}, predicted) - 1 AS predicted_class,
       {_DISPLAY_NAMES}[predicted_class + 1] AS predicted_name, actual = predicted AS is_correct
FROM {_build_labelled_predictions_query(_COMPLETE_SCORES)}
"""

PRECISION_RECALL_CURVE = f"""
SELECT DISTINCT model_name, count(*) OVER flagged AS n_flagged, score AS threshold,
       avg(positive::INT) OVER flagged AS precision_score,
       coalesce(sum(positive::INT) OVER flagged
                / nullif(sum(positive::INT) OVER (PARTITION BY model_name), 0), 1) AS recall_score
FROM {_RISK_SCORES} WINDOW flagged AS (PARTITION BY model_name ORDER BY score DESC)
UNION ALL SELECT DISTINCT model_name, 0, NULL, 1, 0 FROM {_RISK_SCORES}
"""

AVERAGE_PRECISION = _build_average_precision_query(_RISK_SCORES)

RISK_THRESHOLD_SWEEP = f"""
SELECT model_name, pct::INT AS threshold_pct,
       count(*) FILTER (score >= pct / 100 AND positive) AS n_caught,
       count(*) FILTER (score >= pct / 100 AND NOT positive) AS n_false_alarms,
       count(*) FILTER (score < pct / 100 AND positive) AS n_missed,
       count(*) FILTER (score < pct / 100 AND NOT positive) AS n_cleared
FROM (SELECT *, unnest(range(0, 101, 5)) AS pct FROM {_RISK_SCORES}) GROUP BY 1, 2
"""

VOTE_VS_MEMBERS = f"""
WITH members AS (
    FROM {_COMPLETE_SCORES} WHERE model_name IN ('forest', 'boosted')
    QUALIFY count(*) OVER (PARTITION BY sample_id) = 2
), rounded AS (
    SELECT sample_id, coalesce(model_name, 'vote') AS model_name,
           [{expand_template(_PROBABILITY_COLUMNS, "round_even(avg(@) * 1e10, 0) / 1e10")}] AS p
    FROM members GROUP BY sample_id, ROLLUP (model_name)
), checked AS {_build_labelled_predictions_query("rounded")}
SELECT model_name, n_samples, wavg(f1_score, support) AS weighted_f1,
       coalesce(max(recall_score) FILTER (class_label = 'HIGH_RISK'), 0) AS risk_recall,
       average_precision AS risk_average_precision
FROM ({_build_class_report_query("checked")}) JOIN ({_build_average_precision_query("checked")}) USING (model_name)
GROUP BY model_name, n_samples, average_precision
"""
