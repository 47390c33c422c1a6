"""DuckDB reference queries for the audit and feedback reports."""

from scorelake.plans.common_sql import decimal, contains_keywords, trim_whitespace

_IS_VERDICT = contains_keywords("c", "ELIGIBLE|STANDARD|APPROVED|RISK|REJECTED")
_CONFIDENCE_VALUE = decimal(trim_whitespace("replace(confidence_text, '%', '')"))

_WELL_FORMED_LINES = f"""(
FROM audit_lines WHERE {trim_whitespace("line_text")} <> ''
QUALIFY len(split(line_text, ','))
        <= first(len(split(line_text, ','))) OVER (PARTITION BY log_file ORDER BY line_id))"""


def build_audit_entries_query(lines_relation: str) -> str:
    return rf"""
    SELECT line_id, log_file,
           coalesce(list_filter(cells, lambda c: contains(c, ':'))[1], 'Live') AS time_text,
           upper(list_filter(cells, lambda c: {_IS_VERDICT})[1]) AS verdict,
           coalesce(list_filter(cells, lambda c: contains(c, '%') OR (
               regexp_full_match(c, '[0-9]*\.?[0-9]*')
               AND try_cast(c AS DOUBLE) > 5 AND try_cast(c AS DOUBLE) <= 100))[1], '0%'
           ) AS confidence_text,
           {_CONFIDENCE_VALUE} AS confidence
    FROM (SELECT *, list_transform(split(line_text, ','), lambda c: {trim_whitespace("c")}) AS cells
          FROM {lines_relation})
    WHERE verdict IS NOT NULL"""


def _newest(entries_query: str) -> str:
    return f"""
    SELECT log_file,
           (row_number() OVER (PARTITION BY log_file ORDER BY line_id DESC))::INT AS recency,
           * EXCLUDE (log_file)
    FROM ({entries_query}) QUALIFY recency <= 10"""


AUDIT_LOG_EXPORT = build_audit_entries_query(_WELL_FORMED_LINES)

AUDIT_HEALTH_KPIS = f"""
SELECT log_file, count(*) AS n_inferences, avg(confidence) AS mean_confidence,
       if(mean_confidence > 75 + 1e-9, 'Optimal', 'Stable') AS health,
       100 * avg((verdict IN ('ELIGIBLE', 'STANDARD', 'APPROVED'))::INT) AS success_pct,
       100 * avg(regexp_matches(verdict, 'ELIGIBLE|STANDARD|APPROVED')::INT) AS eligible_pct,
       list_reverse(list(confidence ORDER BY line_id DESC)[:25]) AS trend
FROM ({AUDIT_LOG_EXPORT}) GROUP BY 1
"""

AUDIT_RECENT_ENTRIES = _newest(AUDIT_LOG_EXPORT)

FEEDBACK_RECENT_ENTRIES = _newest(f"""
SELECT line_id, log_file, coalesce({trim_whitespace("times[1]")}, 'Recent') AS time_text,
       {trim_whitespace("verdicts[1]")} AS verdict,
       coalesce({trim_whitespace("scores[1]")}, 'N/A') AS confidence_text
FROM (SELECT *, split(line_text, ',') AS cells,
             list_filter(cells, lambda c: contains(c, ':') AND length(c) > 5) AS times,
             list_filter(cells, lambda c: {_IS_VERDICT}) AS verdicts,
             list_filter(cells, lambda c: contains(c, '%') OR contains(c, '.') AND length(c) <= 5)
                 AS scores
      FROM {_WELL_FORMED_LINES})
WHERE verdict IS NOT NULL""")

FEEDBACK_GRADE_BADGE = f"""
SELECT log_file, line_id, time_text, upper(verdict) AS verdict,
       if(refused, least(percent_score, 40), percent_score) AS score,
       CASE WHEN score >= 80 THEN 'A' WHEN score >= 60 THEN 'B' ELSE 'C' END AS grade,
       CASE WHEN refused THEN 'HIGH RISK / MARGINAL' WHEN score >= 80 THEN 'EXCELLENT / ELIGIBLE'
            WHEN score >= 60 THEN 'GOOD / ELIGIBLE'
            ELSE 'ELIGIBLE / CAUTION REQUIRED' END AS grade_label
FROM (SELECT *, {_CONFIDENCE_VALUE} AS figure, if(figure <= 10, figure * 10, figure) AS percent_score,
             {contains_keywords("verdict", "RISK|REJECTED")} AS refused
      FROM ({FEEDBACK_RECENT_ENTRIES}) WHERE recency = 1)
WHERE figure IS NOT NULL
"""
