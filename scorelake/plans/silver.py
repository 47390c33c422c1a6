"""Silver layer: one typed row per combination of a field's images, harvests and measurements."""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from scorelake.errors import EmptyResultError
from scorelake.functions.images import pixel_mean
from scorelake.functions.numbers import parse_number
from scorelake.operators.columns import column, get_columns_except, get_columns_of_type
from scorelake.operators.joins import (
    SkewJoin,
    count_rows_per_key,
    prefilter_by_keys,
    suffix_shared_columns,
)
from scorelake.plans import bronze
from scorelake.runtime import materialize, create_scratch_dir
from scorelake.sources import landing, schemas
from scorelake.sources.batches import read_valid_batches
from scorelake.sources.tables import read_parquet, replace_parquet, table_path

FIELD_KEY = "field_id"

# Target types for numeric columns that bronze may store as raw strings, keyed by name pattern.
NUMERIC_COLUMNS = {
    "harvest_year|quality": "int",
    "site_id": "bigint",
    r"yield|soil_.*_mean|climate_.*\d.*|.*_pr": "double",
}
# Bronze ingestion metadata: each row's source file and, for streamed rows, its batch.
METADATA_COLUMNS = (bronze.SOURCE_FILE_COL, "_batch")


@dataclass(frozen=True)
class BronzeTables:
    """Paths of the three bronze tables that silver is built from."""

    images: str
    harvests: str
    measurements: str

    @classmethod
    def ingested(cls, bronze_dir: str) -> BronzeTables:
        """Return the table paths in the bronze job's output layout."""
        return cls(
            f"{bronze_dir}/{bronze.IMAGES_DIR}",
            f"{bronze_dir}/{bronze.get_table_folder(landing.HARVEST_TABLE)}",
            f"{bronze_dir}/{bronze.get_table_folder(landing.MEASUREMENT_TABLE)}",
        )

    @classmethod
    def in_folder(cls, data_dir: str) -> BronzeTables:
        """Return the paths of the tables stored by name under ``data_dir``."""
        table_names = ("field_images", "field_yields", "field_info")
        return cls(*(table_path(data_dir, name) for name in table_names))

    def read_images(self, spark: SparkSession, skip_corrupt: bool = False) -> DataFrame:
        """Read all image batches, or only the readable ones if ``skip_corrupt`` is set."""
        if skip_corrupt:
            return read_valid_batches(spark, self.images, schemas.FIELD_IMAGES)
        return normalize_schema(read_parquet(spark, self.images, "bronze images"))

    def read_records(self, spark: SparkSession) -> tuple[DataFrame, DataFrame]:
        """Read the harvest and measurement tables and normalize their schemas."""
        harvests = read_parquet(
            spark, self.harvests, "bronze harvests", merge_schemas=True
        )
        measurements = read_parquet(
            spark, self.measurements, "bronze measurements", merge_schemas=True
        )
        return normalize_schema(harvests), normalize_schema(measurements)


def normalize_schema(df: DataFrame) -> DataFrame:
    """Convert a bronze table to silver column names and types.

    Names are lowercased with ``-`` replaced by ``_``, and columns that normalize to the same name
    are coalesced. Known numeric columns stored as strings are parsed, with non-numeric values
    becoming null. Bronze metadata columns are dropped, and all others pass through unchanged.
    """
    string_cols = set(get_columns_of_type(df, StringType))
    cols_by_name = defaultdict(list)
    for name in get_columns_except(df, METADATA_COLUMNS):
        normalized = name.lower().replace("-", "_")
        dtypes = (
            dtype
            for pattern, dtype in NUMERIC_COLUMNS.items()
            if re.fullmatch(pattern, normalized)
        )
        dtype = next(dtypes, None) if name in string_cols else None
        cols_by_name[normalized].append(
            parse_number(column(name), dtype) if dtype else column(name)
        )
    merged_cols = (
        F.coalesce(*cols) if cols[1:] else cols[0] for cols in cols_by_name.values()
    )
    return df.select(*merged_cols).toDF(*cols_by_name)


def refine(images: DataFrame, harvests: DataFrame, measurements: DataFrame) -> SkewJoin:
    """Join image means, harvests and measurements on the exact field id; duplicate keys fan out.

    Each image is reduced to its pixel mean before any shuffle.
    """
    record_dfs = suffix_shared_columns(harvests, measurements, [FIELD_KEY])
    return SkewJoin.measure([_compute_image_means(images), *record_dfs], [FIELD_KEY])


def refine_batch(
    images: DataFrame, harvests: DataFrame, measurements: DataFrame
) -> DataFrame:
    """Run the `refine` join on a small image batch, counting and shuffling only matching rows."""
    image_means = materialize(_compute_image_means(images))
    record_dfs = suffix_shared_columns(harvests, measurements, [FIELD_KEY])
    filtered_dfs = prefilter_by_keys(image_means.select(FIELD_KEY), record_dfs)
    return SkewJoin.measure([image_means, *filtered_dfs], [FIELD_KEY]).rows()


def build_silver(
    spark: SparkSession,
    tables: BronzeTables,
    silver_dir: str,
    skip_corrupt: bool = False,
) -> DataFrame:
    """Overwrite and return the silver table. If the join is empty, raise and keep the old table."""
    joined = refine(
        tables.read_images(spark, skip_corrupt), *tables.read_records(spark)
    )
    if joined.is_empty:
        raise EmptyResultError(
            "silver would be empty: no field id is in all three bronze tables"
        )
    return replace_parquet(joined.rows(), silver_dir)


def silver_refine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver from the bronze tables and return its rows."""
    silver_dir = f"{create_scratch_dir(spark, 'silver')}/table"
    return build_silver(spark, BronzeTables.in_folder(data_dir), silver_dir)


def audit_join_keys(spark: SparkSession, tables: BronzeTables) -> DataFrame:
    """Group field ids by the tables they appear in and count the silver rows they would produce.

    The join cardinality is computed from per-key row counts, without running the join.
    """
    image_ids = tables.read_images(spark).select(F.col("image_id").alias(FIELD_KEY))
    key_counts = count_rows_per_key(
        [image_ids, *tables.read_records(spark)], [FIELD_KEY]
    ).dropna()
    n_images, n_harvests, n_measurements = (F.col("counts")[i] for i in range(3))
    return key_counts.groupBy(
        (n_images > 0).alias("in_images"),
        (n_harvests > 0).alias("in_yields"),
        (n_measurements > 0).alias("in_info"),
    ).agg(
        F.count("*").alias("n_ids"),
        F.count_if(F.array_max("counts") > 1).alias("n_repeated_ids"),
        F.sum(n_images * n_harvests * n_measurements).alias("n_silver_rows"),
    )


def join_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the matched, unmatched and duplicate field ids in the silver join."""
    return audit_join_keys(spark, BronzeTables.in_folder(data_dir))


def _compute_image_means(images: DataFrame) -> DataFrame:
    mean = pixel_mean(F.col("pixels")).alias("pixel_mean")
    return images.select(F.col("image_id").alias(FIELD_KEY), mean)
