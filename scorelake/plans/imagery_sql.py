"""DuckDB SQL queries for the image reports."""

IMAGE_BAND_COMPOSITE = """
SELECT image_id, batch_id, len(pixels)::INT AS n_bands,
       list_transform(pixels[1], lambda line, r: list_transform(line, lambda pixel, c: nullif(
           list_avg(list_transform(pixels, lambda band: coalesce(band[r][c], 'NaN'::DOUBLE))),
           'NaN'::DOUBLE))) AS composite
FROM field_images
"""
