"""DuckDB SQL equivalents of the drift and feedback reports."""

from scorelake.plans.common_sql import (
    LOG_ENTRIES,
    FEATURE_LIST,
    SAMPLES,
    contains_keywords,
)

_UNPIVOT_FEATURES = f"UNPIVOT INCLUDE NULLS (x FOR feature IN ({FEATURE_LIST}))"

INPUT_DRIFT_REPORT = f"""
WITH logged AS (
    SELECT date_trunc('week', logged_at)::DATE AS week_start, feature, x
    FROM {LOG_ENTRIES} {_UNPIVOT_FEATURES} WHERE logged_at IS NOT NULL
), trained AS (
    SELECT feature, x FROM {SAMPLES} {_UNPIVOT_FEATURES} WHERE x IS NOT NULL
), moments AS (
    SELECT feature, avg(x) AS mean, min(x) AS low, max(x) AS high,
           if(min(x) = max(x), 1, stddev_pop(x)) AS deviation
    FROM trained GROUP BY 1
), pooled AS (
    SELECT *, 1 AS own FROM logged WHERE x IS NOT NULL
    UNION ALL
    SELECT week_start, feature, x, 0 FROM trained, (SELECT DISTINCT week_start FROM logged)
), gaps AS (
    SELECT week_start, feature,
           abs(sum(own) OVER so_far / nullif(sum(own) OVER week, 0)
               - sum(1 - own) OVER so_far / nullif(sum(1 - own) OVER week, 0)) AS gap
    FROM pooled
    WINDOW week AS (PARTITION BY week_start, feature),
           so_far AS (PARTITION BY week_start, feature ORDER BY x)
)
SELECT week_start, feature, count(x) AS n_values, count(*) - count(x) AS n_missing,
       (avg(x) - min(mean)) / min(deviation) AS mean_shift,
       sum((x < low OR x > high)::INT)::BIGINT AS n_outside, min(distance) AS ks_distance
FROM logged
LEFT JOIN moments USING (feature)
LEFT JOIN (SELECT week_start, feature, max(gap) AS distance FROM gaps GROUP BY 1, 2)
    USING (week_start, feature)
GROUP BY 1, 2
"""

LOGGED_VERDICT_FEEDBACK = f"""
WITH known AS (
    SELECT field_id, arg_max(loan_status, sample_id) = 'HIGH_RISK' AS positive
    FROM labelled_fields WHERE loan_status IS NOT NULL GROUP BY 1
), entries AS (
    SELECT logged_at::DATE AS log_day, positive,
           {contains_keywords("target_label", "RISK|REJECTED")} AS flagged,
           {contains_keywords("target_label", "APPROVED|REJECTED|ELIGIBLE|RISK|STANDARD")}
               AND positive IS NOT NULL AS judged
    FROM prediction_log LEFT JOIN known USING (field_id) WHERE logged_at IS NOT NULL
)
SELECT log_day, count(*) AS n_entries,
       count(*) FILTER (judged AND flagged AND positive) AS n_caught,
       count(*) FILTER (judged AND flagged AND NOT positive) AS n_false_alarms,
       count(*) FILTER (judged AND NOT flagged AND positive) AS n_missed,
       count(*) FILTER (judged AND NOT flagged AND NOT positive) AS n_cleared,
       count(*) FILTER (NOT judged) AS n_unjudged,
       coalesce(n_caught / nullif(n_caught + n_false_alarms, 0), 0) AS risk_precision,
       coalesce(n_caught / nullif(n_caught + n_missed, 0), 0) AS risk_recall
FROM entries GROUP BY 1
"""
