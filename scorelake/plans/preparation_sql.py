"""DuckDB SQL queries for the deterministic data preparation steps."""

from scorelake.plans.common_sql import (
    LOG_ENTRIES,
    FEATURE_LIST,
    FEATURES,
    FIELDS,
    MEASUREMENT_COLUMNS,
    SAMPLES,
    expand_template,
)
from scorelake.plans.features_sql import IMPUTED_RAIN_EXPR

FILL_NUMERIC_MEANS = f"""
SELECT field_id, site_id, {expand_template(MEASUREMENT_COLUMNS, "coalesce(@, avg(@) OVER ()) AS @")},
       {expand_template(MEASUREMENT_COLUMNS, "(f.@ IS NULL AND count(f.@) OVER () > 0)::INT", " + ")} AS n_filled
FROM {FIELDS} f
"""

CLEAN_TRAINING_ROWS = f"""
SELECT sample_id, {FEATURE_LIST}, loan_status, rain_filled
FROM (SELECT * REPLACE ({IMPUTED_RAIN_EXPR} AS final_precipitation),
             s.final_precipitation IS NULL AS rain_filled
      FROM {SAMPLES} s)
WHERE {expand_template((*FEATURES, "loan_status"), "@ IS NOT NULL", " AND ")}
"""

LABEL_CODES_AND_WEIGHTS = """
SELECT sample_id, (dense_rank() OVER (ORDER BY loan_status) - 1)::INT AS class_code,
       loan_status AS decoded_label,
       count(*) OVER () / count(DISTINCT loan_status) OVER ()
           / count(*) OVER (PARTITION BY loan_status) AS class_weight
FROM labelled_fields WHERE loan_status IS NOT NULL
"""

_Z_SCORE = """(@ - (SELECT avg(@) FROM samples))
    / (SELECT if(min(@) = max(@), 1, stddev_pop(@)) FROM samples)"""

STANDARDIZE_FEATURES = f"""
WITH samples AS {SAMPLES}
SELECT entry_id, z[1] AS z_precipitation, z[2] AS z_ph, z[3] AS z_nitrogen, z[4] AS z_organic,
       CASE WHEN list_count(z) = 4 THEN z END AS feature_vector
FROM (SELECT entry_id, [{expand_template(FEATURES, _Z_SCORE)}] AS z FROM {LOG_ENTRIES})
"""
