"""DuckDB SQL queries for the silver layer and its join key audit."""

from scorelake.plans.common_sql import FIELDS, HARVESTS

SILVER_REFINE = f"""
SELECT image_id AS field_id,
       CASE WHEN pixels IS NULL THEN 0
            WHEN list_count(flat) = len(flat) THEN nullif(list_avg(flat), 'NaN'::DOUBLE)
       END AS pixel_mean,
       h.* EXCLUDE (field_id, recorded_at), h.recorded_at AS recorded_at_x,
       f.* EXCLUDE (field_id, recorded_at), f.recorded_at AS recorded_at_y
FROM (SELECT *, flatten(flatten(pixels)) AS flat FROM field_images)
JOIN {HARVESTS} h ON h.field_id = image_id
JOIN {FIELDS} f ON f.field_id = image_id
"""

JOIN_KEY_AUDIT = """
SELECT i IS NOT NULL AS in_images, y IS NOT NULL AS in_yields, f IS NOT NULL AS in_info,
       count(*) AS n_ids, count(*) FILTER (greatest(i, y, f) > 1) AS n_repeated_ids,
       coalesce(sum(i * y * f), 0)::BIGINT AS n_silver_rows
FROM (SELECT image_id AS id, count(*) AS i FROM field_images GROUP BY 1)
FULL JOIN (SELECT field_id AS id, count(*) AS y FROM field_yields GROUP BY 1) USING (id)
FULL JOIN (SELECT field_id AS id, count(*) AS f FROM field_info GROUP BY 1) USING (id)
WHERE id IS NOT NULL GROUP BY 1, 2, 3
"""
