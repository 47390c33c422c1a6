"""DuckDB reference queries for the final state of the dashboard tables."""

from scorelake.plans.audit_sql import build_audit_entries_query
from scorelake.plans.common_sql import CONFIDENCE_PCT_EXPR, contains_keywords
from scorelake.plans.monitoring_sql import DECISION_EXPR

_LOG_ENTRIES = f"(SELECT *, {CONFIDENCE_PCT_EXPR} AS pct FROM prediction_log)"

HOURLY_KPIS_STREAM = f"""
SELECT date_trunc('hour', logged_at) AS hour_start, {DECISION_EXPR} AS decision, count(*) AS n_entries,
       avg(pct) AS mean_confidence, count(*) FILTER (pct < 75) AS n_risk_zone
FROM {_LOG_ENTRIES} WHERE logged_at IS NOT NULL GROUP BY 1, 2
"""

LATEST_ASSESSMENT_UPSERT = f"""
SELECT field_id, entry_id, target_label, logged_at,
       if({contains_keywords("target_label", "RISK|REJECTED")}, least(pct, 40), pct) AS score,
       CASE WHEN score >= 80 THEN 'A' WHEN score >= 60 THEN 'B' ELSE 'C' END AS grade,
       count(*) OVER (PARTITION BY field_id) AS n_assessments
FROM {_LOG_ENTRIES}
WHERE pct IS NOT NULL AND field_id IS NOT NULL
      AND {contains_keywords("target_label", "APPROVED|REJECTED|ELIGIBLE|RISK|STANDARD")}
QUALIFY entry_id = max(entry_id) OVER (PARTITION BY field_id)
"""

RELIABILITY_TREND_STREAM = f"""
SELECT field_id, max(entry_id) AS last_entry_id, list(pct ORDER BY entry_id) AS trend,
       avg(pct) AS mean_confidence, (count(*) FILTER (pct < 75))::INT AS n_risk_zone
FROM (FROM {_LOG_ENTRIES} WHERE pct IS NOT NULL AND field_id IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY field_id ORDER BY entry_id DESC) <= 20)
GROUP BY 1
"""

AUDIT_VERDICTS_STREAM = f"""
SELECT log_file, verdict, count(*) AS n_lines, avg(confidence) AS mean_confidence,
       max(line_id) AS last_line_id
FROM ({build_audit_entries_query("audit_lines")}) GROUP BY 1, 2
"""
