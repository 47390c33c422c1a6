"""DuckDB SQL equivalents of the credit scoring queries."""

from scorelake.plans.common_sql import (
    CREDIT_SCORE,
    MONTHLY_RAIN_COLUMNS,
    SAMPLES,
    LOAN_STATUS_EXPR,
)
from scorelake.plans.silver_sql import SILVER_REFINE
from scorelake.plans.weather_sql import CLIMATE_RAIN_MEANS

GOLD_CREDIT_SCORING = f"""
WITH inputs AS (
    SELECT field_id,
           0.7 * list_avg([{", ".join(MONTHLY_RAIN_COLUMNS)}]) + 0.3 * coalesce(
               (SELECT arg_max(mean_rain, response_id) FROM ({CLIMATE_RAIN_MEANS})), 3.5
           ) AS final_precipitation,
           coalesce(soil_phh2o_5_15cm_mean, avg(soil_phh2o_5_15cm_mean) OVER ()) / 10 AS ph_level,
           coalesce(soil_nitrogen_5_15cm_mean, avg(soil_nitrogen_5_15cm_mean) OVER ())
               AS nitrogen_content,
           coalesce(soil_ocd_5_15cm_mean, avg(soil_ocd_5_15cm_mean) OVER ()) / 10 AS organic_matter,
           yield AS avg_yield
    FROM ({SILVER_REFINE})
)
SELECT *, {LOAN_STATUS_EXPR} AS loan_status FROM (SELECT *, {CREDIT_SCORE} AS credit_score FROM inputs)
"""

RESCORE_SAMPLES = f"""
SELECT sample_id, credit_score, {LOAN_STATUS_EXPR} AS new_status,
       loan_status IS DISTINCT FROM new_status AS changed
FROM (SELECT *, {CREDIT_SCORE} AS credit_score FROM {SAMPLES})
"""
