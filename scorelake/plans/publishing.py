"""Publish the gold table to the warehouse."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorelake.domain import LABEL, SCORE
from scorelake.operators.columns import union_tables
from scorelake.plans.gold import rebuild_gold
from scorelake.runtime import materialize, create_scratch_dir
from scorelake.sources.tables import read_parquet
from scorelake.sources.warehouse import CatalogWarehouse, Warehouse

log = logging.getLogger(__name__)

FACT_TABLE = "fact_scoring_results"
FINAL_TABLE = "final_scoring_results"
SCORING_TABLES = (FACT_TABLE, FINAL_TABLE)


def publish_gold(
    spark: SparkSession,
    gold_dir: str,
    warehouse: Warehouse,
    tables: Sequence[str] = SCORING_TABLES,
) -> int:
    """Overwrite each warehouse table with the full gold table and return its row count.

    If the gold table is missing, the read fails before any warehouse table is modified.
    """
    gold = read_parquet(spark, gold_dir, "gold table")
    n_rows = gold.count()
    for table in tables:
        warehouse.replace(table, gold)
        log.info("loaded %d rows into %s", n_rows, table)
    return n_rows


def summarise_warehouse(
    spark: SparkSession, warehouse: Warehouse, tables: Sequence[str] = SCORING_TABLES
) -> DataFrame:
    """Return row, field and scored-row counts and the mean score per table and loan status."""
    combined = union_tables({table: warehouse.read(spark, table) for table in tables})
    return combined.groupBy("table_name", LABEL).agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("field_id").alias("n_fields"),
        F.count(SCORE).alias("n_scored"),
        F.avg(SCORE).alias("mean_score"),
    )


@contextmanager
def scratch_warehouse(spark: SparkSession) -> Iterator[Warehouse]:
    """Yield a temporary catalog warehouse in a scratch directory and drop its database on exit."""
    warehouse = CatalogWarehouse(
        f"scorelake_{uuid.uuid4().hex}", create_scratch_dir(spark, "tables")
    )
    try:
        yield warehouse
    finally:
        spark.sql(f"DROP DATABASE IF EXISTS {warehouse.database} CASCADE")


def warehouse_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the gold table, publish it to both scoring tables and summarise their contents."""
    with scratch_warehouse(spark) as warehouse:
        publish_gold(spark, rebuild_gold(spark, data_dir), warehouse)
        return materialize(summarise_warehouse(spark, warehouse))
