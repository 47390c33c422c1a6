"""DuckDB SQL equivalents of the engineered features and the feature schema export."""

from scorelake.plans.common_sql import SAMPLES

IMPUTED_RAIN_EXPR = "coalesce(final_precipitation, median(final_precipitation) OVER ())"

ENGINEERED_FEATURE_EXPRS = """avg_yield / nullif(final_precipitation + 1, 0) AS rain_efficiency,
    nitrogen_content * organic_matter AS soil_fertility_idx, abs(ph_level - 5.5) AS ph_deviation"""

ENGINEERED_FEATURES = f"""
SELECT sample_id, final_precipitation, {ENGINEERED_FEATURE_EXPRS}
FROM (SELECT * REPLACE ({IMPUTED_RAIN_EXPR} AS final_precipitation) FROM {SAMPLES})
"""

FEATURE_SCHEMA_EXPORT = """
SELECT 'loan_status' AS target, list(column_name ORDER BY column_index) AS feature_names,
       count(*)::INT AS n_features,
       list(column_name ORDER BY column_index) FILTER (data_type = 'VARCHAR')
           AS categorical_features,
       list(column_name ORDER BY column_index) FILTER (data_type <> 'VARCHAR')
           AS numerical_features,
       (SELECT count(*) FROM labelled_fields) AS n_rows
FROM (SELECT column_name, column_type AS data_type, row_number() OVER () AS column_index
      FROM (DESCRIBE labelled_fields))
WHERE column_name <> 'loan_status'
"""
