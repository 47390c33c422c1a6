"""DuckDB SQL queries for the rainfall statistics."""

from scorelake.plans.common_sql import FIELDS, MONTHLY_RAIN_COLUMNS

CLIMATE_RAIN_MEANS = """
WITH series AS (
    SELECT response_id, site_id,
           json_extract(try_cast(body AS JSON), '$.properties.parameter.PRECTOTCORR.*') AS days
    FROM climate_responses
), checked AS (
    SELECT *, coalesce(list_bool_and(list_transform(
                  days, lambda d: json_type(d) IN ('DOUBLE', 'BIGINT', 'UBIGINT')
              )), false) AS usable,
           list_transform(if(usable, days, []), lambda d: d::DOUBLE) AS rain
    FROM series
)
SELECT response_id, site_id, usable, len(rain)::INT AS n_days,
       len(list_filter(rain, lambda mm: mm = -999))::INT AS n_gaps,
       coalesce(list_avg(rain), 3.5) AS mean_rain,
       list_avg(list_filter(rain, lambda mm: mm <> -999)) AS mean_rain_measured
FROM checked
"""

SITE_PRECIPITATION_BLEND = f"""
SELECT field_id, site_id, list_count(months)::INT AS n_months, list_avg(months) AS history_rain,
       coalesce(newest, 3.5) AS site_rain,
       0.7 * history_rain + 0.3 * site_rain AS final_precipitation
FROM (SELECT *, [{", ".join(MONTHLY_RAIN_COLUMNS)}] AS months FROM {FIELDS})
LEFT JOIN (
    SELECT site_id, arg_max(mean_rain_measured, response_id) AS newest
    FROM ({CLIMATE_RAIN_MEANS}) WHERE mean_rain_measured IS NOT NULL GROUP BY 1
) USING (site_id)
"""

CLIMATE_DAILY_TABLE = """
WITH series AS (
    SELECT response_id, site_id, name,
           json_extract(try_cast(body AS JSON), '$.properties.parameter.' || name) AS days
    FROM climate_responses, (VALUES ('PRECTOTCORR'), ('GWETROOT')) AS names(name)
), members AS (
    SELECT *, unnest(json_keys(days)) AS day, unnest(json_extract(days, '$.*')) AS value
    FROM series WHERE json_type(days) = 'OBJECT'
), readings AS (
    SELECT response_id, site_id, name = 'PRECTOTCORR' AS is_rain,
           try_strptime(day, '%Y%m%d')::DATE AS reading_day, try_cast(value AS DOUBLE) AS number
    FROM members
    WHERE regexp_full_match(day, '[0-9]{8}') AND json_type(value) IN ('DOUBLE', 'BIGINT', 'UBIGINT')
)
SELECT site_id, reading_day,
       arg_max(number, response_id) FILTER (is_rain) AS rain_mm,
       max(response_id) FILTER (is_rain) AS rain_response_id,
       arg_max(number, response_id) FILTER (NOT is_rain) AS soil_wetness,
       max(response_id) FILTER (NOT is_rain) AS wetness_response_id,
       count(DISTINCT response_id) AS n_responses
FROM readings WHERE reading_day IS NOT NULL AND number <> -999 GROUP BY 1, 2
"""
