"""DuckDB SQL equivalents of the exploratory reports."""

from scorelake.plans.common_sql import (
    LOG_ENTRIES,
    FEATURE_LIST,
    FEATURES,
    FIELDS,
    HARVESTS,
    MEASUREMENT_COLUMNS,
    SAMPLES,
    expand_template,
    select_nan_as_null,
)

_NUMERIC_COLUMNS = (*FEATURES, "avg_yield")

LOAN_STATUS_DISTRIBUTION = """
SELECT loan_status, count(*) AS n_samples, count(*) / sum(count(*)) OVER () AS status_share,
       (row_number() OVER (ORDER BY count(*) DESC, loan_status))::INT AS frequency_rank
FROM labelled_fields WHERE loan_status IS NOT NULL GROUP BY loan_status
"""

DESCRIBE_NUMERIC_COLUMNS = " UNION ALL ".join(
    expand_template(
        columns,
        f"""SELECT '{table}' AS table_name, '@' AS column_name, count(@) AS n_values,
                   avg(@) AS mean_value, stddev_samp(@) AS std_value, min(@) AS min_value,
                   quantile_cont(@, 0.25) AS q1, median(@) AS median, quantile_cont(@, 0.75) AS q3,
                   max(@) AS max_value
            FROM {select_nan_as_null(table, "@")}""",
        " UNION ALL ",
    )
    for table, columns in {
        "labelled_fields": _NUMERIC_COLUMNS,
        "field_info": MEASUREMENT_COLUMNS,
    }.items()
)

MISSING_VALUE_REPORT = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, column_name, column_no,
           CASE column_type WHEN 'VARCHAR' THEN 'text' WHEN 'TIMESTAMP' THEN 'time'
                ELSE 'number' END AS kind,
           n_present, (SELECT count(*) FROM {table}) - n_present AS n_missing
    FROM (SELECT *, (row_number() OVER ())::INT AS column_no FROM (DESCRIBE {table}))
    JOIN (UNPIVOT (SELECT count(COLUMNS(*)) FROM {subquery}) ON COLUMNS(*)
          INTO NAME column_name VALUE n_present) USING (column_name)
    """
    for table, subquery in (
        ("field_yields", HARVESTS),
        ("field_info", FIELDS),
        ("labelled_fields", SAMPLES),
    )
)

_COUNT_AGGREGATES = """'@' AS column_name, count(@) AS n_values, count(*) - count(@) AS n_missing,
    count(DISTINCT @) AS n_distinct"""
_MOST_FREQUENT = (
    "FROM samples WHERE @ IS NOT NULL GROUP BY @ ORDER BY count(*) DESC, @ LIMIT 1"
)
_TOP_COUNT = f"coalesce((SELECT count(*) {_MOST_FREQUENT}), 0) AS top_count"
_NUMERIC_PROFILE = f"""
SELECT {_COUNT_AGGREGATES}, NULL::VARCHAR AS top_text, (SELECT @ {_MOST_FREQUENT}) AS top_number,
       {_TOP_COUNT}, min(@) AS min_value, avg(@) AS mean_value, max(@) AS max_value,
       quantile_cont(@, 0.05) AS p05, median(@) AS median, quantile_cont(@, 0.95) AS p95
FROM samples
"""
_TEXT_PROFILE = f"""
SELECT {_COUNT_AGGREGATES}, (SELECT @ {_MOST_FREQUENT}) AS top_text, {_TOP_COUNT} FROM samples
"""

COLUMN_PROFILE = f"""
WITH samples AS {SAMPLES}
{expand_template(_NUMERIC_COLUMNS, _NUMERIC_PROFILE, " UNION ALL ")}
UNION ALL BY NAME ({expand_template(("field_id", "loan_status"), _TEXT_PROFILE, " UNION ALL ")})
"""

PORTFOLIO_KPI_BANNER = f"""
SELECT count(*) AS n_samples, {list(FEATURES)} AS feature_names, 4 AS n_features,
       avg(final_precipitation) AS lead_mean, max(greatest({FEATURE_LIST})) AS feature_max,
       (SELECT count(*) FROM prediction_log) AS n_logged
FROM {SAMPLES}
"""

SAMPLES_BY_POSITION = """
SELECT row_position, sample_id, field_id, loan_status
FROM (SELECT *, row_number() OVER (ORDER BY sample_id) - 1 AS row_position, count(*) OVER () AS n
      FROM labelled_fields)
WHERE row_position < 5 OR row_position IN (n // 2, n - 1)
"""

SCENARIO_VS_AVERAGE = expand_template(
    FEATURES,
    f"""SELECT *, scenario_value - portfolio_mean AS difference
        FROM (SELECT entry_id, '@' AS feature, @ AS scenario_value,
                     (SELECT avg(@) FROM {SAMPLES}) AS portfolio_mean FROM {LOG_ENTRIES})""",
    " UNION ALL ",
)
