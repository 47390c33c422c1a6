"""Aggregations over images stored as nested arrays indexed by band, row and column."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from scorelake.functions.numbers import nan_to_null


def pixel_count(pixels: Column) -> Column:
    """Count the pixels across all bands, including cloud-masked ones; 0 for a null image."""
    zero = F.lit(0).cast("bigint")
    return F.coalesce(
        F.aggregate(F.flatten(pixels), zero, lambda acc, row: acc + F.size(row)), zero
    )


def pixel_mean(pixels: Column) -> Column:
    """Return the mean across all bands: 0 for a null image, null if empty or cloud-masked."""
    pixel_sum = F.aggregate(
        F.flatten(F.flatten(pixels)), F.lit(0.0), lambda acc, x: acc + x
    )
    mean = nan_to_null(F.try_divide(pixel_sum, pixel_count(pixels)))
    return F.when(pixels.isNull(), 0.0).otherwise(mean)


def band_composite(pixels: Column) -> Column:
    """Average each pixel across bands: null where any band is cloud-masked, or without bands."""
    n_bands = F.array_size(pixels)

    def add_band(sums: Column, band: Column) -> Column:
        return F.zip_with(sums, band, lambda left, right: F.zip_with(left, right, _add))

    def average(sums: Column) -> Column:
        return F.transform(
            sums, lambda row: F.transform(row, lambda x: nan_to_null(x / n_bands))
        )

    remaining_bands = F.slice(pixels, 2, n_bands)
    return F.when(
        n_bands > 0, F.aggregate(remaining_bands, F.get(pixels, 0), add_band, average)
    )


def _add(left: Column, right: Column) -> Column:
    return left + right
