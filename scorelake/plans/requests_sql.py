"""DuckDB SQL queries for validating scoring requests."""

from scorelake.plans.common_sql import (
    DECIMAL_PATTERN,
    FEATURE_LIST,
    FEATURES,
    expand_template,
)

_FEATURE_VALUE_TEMPLATE = """CASE WHEN outcome = 'accepted'
    THEN texts[-list_position(list_reverse(names), '@')]::DOUBLE END AS @"""

PARSED_REQUESTS = f"""(
SELECT request_id, received_at, outcome, {expand_template(FEATURES, _FEATURE_VALUE_TEMPLATE)}
FROM (
    SELECT *, json_keys(document, '$.features') AS names,
           json_extract_string(document, '$.features.*') AS texts,
           CASE WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
                WHEN json_type(document, '$.features') IS DISTINCT FROM 'OBJECT' THEN 'no_features'
                WHEN len(list_filter(texts, lambda t: regexp_full_match(t, '{DECIMAL_PATTERN}')))
                     < len(texts) THEN 'bad_value'
                ELSE 'accepted' END AS outcome
    FROM (SELECT DISTINCT request_id, received_at, try_cast(body AS JSON) AS document
          FROM scoring_requests)
))"""

REQUEST_VALIDATION = f"""
SELECT request_id, outcome,
       {expand_template(FEATURES, "CASE WHEN outcome = 'accepted' THEN coalesce(@, 0) END AS @")},
       CASE WHEN outcome = 'accepted' THEN 4 - n_given END::INT AS n_defaulted
FROM (SELECT *, list_count([{FEATURE_LIST}]) AS n_given FROM {PARSED_REQUESTS})
"""
