"""DuckDB SQL queries for the prediction log reports."""

from scorelake.plans.common_sql import (
    BOX_PLOT_AGGREGATES,
    LOG_ENTRIES,
    FEATURE_LIST,
    CONFIDENCE_PCT_EXPR,
    build_box_plot_query,
    decimal,
    expand_template,
    trim_whitespace,
)

DECISION_EXPR = r"""coalesce(
    upper(regexp_extract_all(target_label, '[^ \t\n\x0b\f\r]+')[-1]), 'UNKNOWN')"""

_CHART_CONFIDENCE = f"""(
SELECT *, figure * if(max(figure) OVER () <= 1, 100, 1) AS x
FROM (SELECT *, {decimal(trim_whitespace("confidence"))} AS figure FROM prediction_log))"""

PREDICTION_LOG_APPEND = f"""
SELECT * REPLACE ({expand_template(("field_id", "target_label", "confidence"), "nullif(@, '') AS @")})
FROM {LOG_ENTRIES}
"""

REVIEW_QUEUE = f"""
SELECT entry_id, field_id, target_label, {CONFIDENCE_PCT_EXPR} AS confidence_pct,
       if(confidence_pct IS NULL, 'unreadable', 'uncertain') AS reason
FROM prediction_log WHERE confidence_pct IS NULL OR confidence_pct < 60
"""

DECISION_MIX = f"""
SELECT {DECISION_EXPR} AS decision, count(*) AS n_entries,
       count(*) / sum(count(*)) OVER () AS entry_share, count(DISTINCT target_label) AS n_spellings
FROM prediction_log GROUP BY 1
"""

VERDICT_SPELLINGS = f"""
SELECT target_label, count(*) AS n_entries, count(*) / sum(count(*)) OVER () AS entry_share,
       (row_number() OVER (ORDER BY count(*) DESC, target_label))::INT AS frequency_rank,
       {DECISION_EXPR} AS decision
FROM prediction_log WHERE target_label IS NOT NULL GROUP BY target_label
"""

RELIABILITY_TREND = f"""
SELECT (row_number() OVER (ORDER BY entry_id))::INT AS trend_no, entry_id, logged_at,
       x AS confidence_pct, x < 75 AS in_risk_zone
FROM (FROM {_CHART_CONFIDENCE} ORDER BY entry_id DESC LIMIT 20)
"""

CONFIDENCE_DISPERSION = f"""
SELECT count(*) AS n_values, (SELECT count(*) FROM prediction_log) - count(*) AS n_unread,
       {BOX_PLOT_AGGREGATES}
FROM {build_box_plot_query(_CHART_CONFIDENCE, "")}
"""

CONFIDENCE_OUTLIERS = f"""
SELECT entry_id, field_id, target_label, x AS confidence_pct, if(x < median, 'low', 'high') AS side
FROM {build_box_plot_query(_CHART_CONFIDENCE, "")} WHERE NOT inside
"""

INFERENCE_RUN_RECORDS = f"""
SELECT entry_id, 'Inference_' || strftime(logged_at, '%H%M%S') AS run_name, {FEATURE_LIST},
       {decimal(trim_whitespace("replace(confidence, '%', '')"))} AS confidence_score,
       target_label AS verdict, 'production' AS env
FROM {LOG_ENTRIES} WHERE confidence_score IS NOT NULL
"""
