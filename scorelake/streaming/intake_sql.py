"""DuckDB reference query for the final daily request counts."""

from scorelake.plans.common_sql import FEATURE_LIST
from scorelake.plans.requests_sql import PARSED_REQUESTS

REQUEST_ADVISORIES_STREAM = f"""
SELECT received_at::DATE AS request_day, count(*) AS n_requests,
       count(*) FILTER (outcome <> 'accepted') AS n_rejected,
       count(*) FILTER (outcome = 'accepted' AND list_count([{FEATURE_LIST}]) < 4) AS n_incomplete,
       count(*) FILTER (ph_level < 5.8) AS n_acid,
       count(*) FILTER (final_precipitation < 750) AS n_dry,
       count(*) FILTER (nitrogen_content < 30) AS n_low_nitrogen
FROM {PARSED_REQUESTS} GROUP BY 1
"""
