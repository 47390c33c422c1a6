"""DuckDB reference queries for the risk advisories."""

from scorelake.functions.advice import RULES
from scorelake.plans.common_sql import LOG_ENTRIES, contains_keywords, trim_whitespace

_IS_RISK = contains_keywords("target_label", "RISK|REJECTED|HIGH")

_RULE_VIOLATIONS = " UNION ALL ".join(
    f"""SELECT entry_id, '{rule.topic}' AS topic, {rule.feature} AS measured,
               '{rule.impact}' AS impact, '{rule.remedy}' AS remedy, {rule_no} AS rule_no
        FROM {LOG_ENTRIES} WHERE {_IS_RISK} AND {rule.feature} < {rule.limit}"""
    for rule_no, rule in enumerate(RULES)
)

MITIGATION_ADVISORIES = f"""
SELECT * EXCLUDE (rule_no), regexp_matches(impact, 'Critical|High') AS is_severe FROM ({_RULE_VIOLATIONS})
"""

ADVISORY_NARRATIVE = f"""
SELECT entry_id, {_IS_RISK} AS is_risk, coalesce(n, 0)::INT AS n_advisories,
       CASE WHEN is_risk
            THEN 'Analysis complete. Status: ' || upper({trim_whitespace("target_label")}) || '. '
                 || coalesce('Recommendations: ' || steps, 'Profile requires technical review.')
            ELSE 'Optimal profile detected. All systems green.' END AS narrative
FROM prediction_log LEFT JOIN (
    SELECT entry_id, count(*) AS n,
           string_agg(topic || '. ' || remedy, ' . ' ORDER BY rule_no) AS steps
    FROM ({_RULE_VIOLATIONS}) GROUP BY 1
) USING (entry_id)
WHERE {trim_whitespace("target_label")} <> ''
"""

RISK_FACTOR_BREAKDOWN = f"""
SELECT entry_id, unnest(['Ph level', 'Final precipitation', 'Nitrogen']) AS factor,
       unnest([coalesce(ph_level, 7), coalesce(final_precipitation, 1000) / 10,
               coalesce(nitrogen_content, 50)]) AS factor_value
FROM {LOG_ENTRIES} WHERE {_IS_RISK}
"""
