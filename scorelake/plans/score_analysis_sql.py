"""DuckDB SQL queries for the credit score analyses."""

from scorelake.plans.common_sql import (
    BOX_PLOT_AGGREGATES,
    CREDIT_SCORE,
    SAMPLES,
    build_box_plot_query,
)
from scorelake.plans.features_sql import ENGINEERED_FEATURE_EXPRS, IMPUTED_RAIN_EXPR

_SCORED_SAMPLES = f"(SELECT *, {CREDIT_SCORE} AS credit_score FROM {SAMPLES})"
_IMPUTED_SCORES = f"(SELECT *, coalesce(credit_score, avg(credit_score) OVER ()) AS x FROM {_SCORED_SAMPLES})"

CREDIT_SCORE_SUMMARY = f"""
SELECT count(x) AS n_values, avg(x) AS mean_value, stddev_samp(x) AS std_value, min(x) AS min_value,
       quantile_cont(x, 0.25) AS q1, median(x) AS median, quantile_cont(x, 0.75) AS q3,
       max(x) AS max_value
FROM (SELECT credit_score AS x FROM {_SCORED_SAMPLES})
"""

CREDIT_SCORE_HISTOGRAM = f"""
WITH scores AS {_IMPUTED_SCORES}, extent AS (
    SELECT min(x) - if(min(x) = max(x), 0.5, 0) AS lo,
           if(min(x) = max(x), 1, max(x) - min(x)) / 30 AS w
    FROM scores HAVING count(x) > 0
), counts AS (
    SELECT least(floor((x - (SELECT lo FROM extent)) / (SELECT w FROM extent) + 1e-9), 29)
               AS bin_no,
           count(*) AS n
    FROM scores GROUP BY 1
)
SELECT bin_no::INT AS bin_no, lo + bin_no * w AS bin_low, bin_low + w AS bin_high,
       coalesce(n, 0) AS n_samples
FROM (SELECT *, unnest(range(30)) AS bin_no FROM extent) LEFT JOIN counts USING (bin_no)
"""

CREDIT_SCORE_DENSITY = f"""
WITH scores AS (
    SELECT x, min(x) OVER () AS lo, max(x) OVER () AS hi,
           stddev_samp(x) OVER () * pow(count(*) OVER (), -0.2) AS h
    FROM {_IMPUTED_SCORES}
)
SELECT point_no::INT AS point_no, score_at,
       avg(exp(-pow((score_at - x) / h, 2) / 2) / (h * sqrt(2 * pi()))) AS density
FROM (SELECT *, lo + point_no * (hi - lo) / 199 AS score_at
      FROM (SELECT *, unnest(range(200)) AS point_no FROM scores WHERE lo < hi))
GROUP BY point_no, score_at
"""

SCORE_BOX_BY_STATUS = f"""
SELECT loan_status, count(*) AS n_samples, {BOX_PLOT_AGGREGATES}
FROM {build_box_plot_query(_IMPUTED_SCORES, "PARTITION BY loan_status")}
WHERE loan_status IS NOT NULL GROUP BY loan_status
"""

SCORE_BY_PH_BAND = f"""
SELECT band_no, '(' || lo || ', ' || hi || ']' AS ph_band, count(sample_id) AS n_samples,
       avg(x) AS mean_score
FROM (VALUES (1, 0, 5), (2, 5, 6), (3, 6, 7), (4, 7, 8), (5, 8, 14)) bands(band_no, lo, hi)
LEFT JOIN {_IMPUTED_SCORES} ON ph_level > lo AND ph_level <= hi
GROUP BY 1, 2
"""

SCORE_CORRELATION_MATRIX = f"""
WITH variables AS (
    SELECT sample_id, x AS credit_score, avg_yield, final_precipitation, ph_level,
           nitrogen_content, {ENGINEERED_FEATURE_EXPRS}
    FROM (SELECT * REPLACE ({IMPUTED_RAIN_EXPR} AS final_precipitation) FROM {_IMPUTED_SCORES})
), stacked AS (
    FROM variables UNPIVOT INCLUDE NULLS (x FOR name IN (COLUMNS(* EXCLUDE (sample_id))))
)
SELECT a.name AS column_a, b.name AS column_b, count(a.x + b.x) AS n_pairs,
       CASE WHEN count(DISTINCT a.x + 0 * b.x) > 1 AND count(DISTINCT b.x + 0 * a.x) > 1
            THEN corr(a.x, b.x) END AS pearson_r
FROM stacked a JOIN stacked b USING (sample_id) GROUP BY 1, 2
"""

FEATURE_PAIR_GRID = f"""
WITH stacked AS (
    SELECT *, min(x) OVER (PARTITION BY name) AS lo, max(x) OVER (PARTITION BY name) AS hi
    FROM {_SCORED_SAMPLES} UNPIVOT (x FOR name IN (avg_yield, final_precipitation, ph_level, credit_score))
), binned AS (
    SELECT *, if(lo = hi, 0, least(floor(30 * (x - lo) / (hi - lo) + 1e-9), 29))::INT AS bin,
           list_position(['avg_yield', 'final_precipitation', 'ph_level', 'credit_score'], name)
               AS place
    FROM stacked WHERE loan_status IS NOT NULL
)
SELECT a.name AS column_x, b.name AS column_y, a.loan_status, a.bin AS bin_x, b.bin AS bin_y,
       count(*) AS n_samples
FROM binned a JOIN binned b USING (sample_id) WHERE a.place < b.place GROUP BY ALL
"""
