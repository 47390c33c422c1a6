"""DuckDB SQL query for the warehouse table summary."""

from scorelake.plans.gold_sql import GOLD_CREDIT_SCORING

WAREHOUSE_REFRESH = f"""
SELECT unnest(['fact_scoring_results', 'final_scoring_results']) AS table_name, loan_status,
       count(*) AS n_rows, count(DISTINCT field_id) AS n_fields,
       count(credit_score) AS n_scored, avg(credit_score) AS mean_score
FROM ({GOLD_CREDIT_SCORING}) GROUP BY loan_status
"""
