"""DuckDB reference SQL for the final output of the silver stream."""

from scorelake.plans.silver_sql import SILVER_REFINE

SILVER_REFINE_STREAM = f"""
SELECT field_id, pixel_mean, harvest_year, yield, site_id FROM ({SILVER_REFINE})
"""
