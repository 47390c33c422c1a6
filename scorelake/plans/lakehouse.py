"""End-to-end pipeline from landing files to the warehouse, checkpointed after each layer."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from scorelake.plans.bronze import ingest_bronze
from scorelake.plans.gold import build_gold
from scorelake.plans.publishing import FINAL_TABLE, publish_gold, scratch_warehouse
from scorelake.plans.silver import BronzeTables, build_silver
from scorelake.runtime import materialize, create_scratch_dir
from scorelake.sources import storage
from scorelake.sources.landing import restore_landing_folder
from scorelake.sources.tables import table_path
from scorelake.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

LAYERS = ("bronze", "silver", "gold", "warehouse")
PROGRESS_FILE = "progress.txt"


def run_lakehouse(
    spark: SparkSession,
    landing_dir: str,
    lake_dir: str,
    warehouse: Warehouse,
    responses_path: str | None = None,
    stop_after: str = LAYERS[-1],
    from_scratch: bool = False,
) -> list[str]:
    """Build the layers in order and return the names of those built by this call.

    If the previous run on the same landing directory stopped early or failed, resume after the
    last completed layer unless ``from_scratch`` is set. Otherwise, start at bronze.
    """
    bronze_dir, silver_dir, gold_dir = (f"{lake_dir}/{layer}" for layer in LAYERS[:-1])
    builders = {
        "bronze": lambda: ingest_bronze(spark, landing_dir, bronze_dir),
        "silver": lambda: build_silver(
            spark, BronzeTables.ingested(bronze_dir), silver_dir
        ),
        "gold": lambda: build_gold(spark, silver_dir, gold_dir, responses_path),
        "warehouse": lambda: publish_gold(spark, gold_dir, warehouse),
    }
    progress_path = f"{lake_dir}/{PROGRESS_FILE}"
    source_path = storage.qualify_path(spark, landing_dir)
    checkpoints = {layer: f"finished {layer} from {source_path}\n" for layer in LAYERS}
    resume_indices = {
        checkpoints[layer]: index for index, layer in enumerate(LAYERS[:-1], start=1)
    }
    start_index = 0
    if not from_scratch and storage.exists(spark, progress_path):
        start_index = resume_indices.get(storage.read_text(spark, progress_path), 0)
    if start_index:
        log.info("resuming after the %s layer", LAYERS[start_index - 1])
    else:
        storage.write_text(spark, progress_path, "")

    pending_layers = list(LAYERS[start_index : LAYERS.index(stop_after) + 1])
    for layer in pending_layers:
        builders[layer]()
        storage.write_text(spark, progress_path, checkpoints[layer])
    return pending_layers


def lakehouse_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline on the archived landing files and return the final warehouse table."""
    with scratch_warehouse(spark) as warehouse:
        run_lakehouse(
            spark,
            restore_landing_folder(spark, data_dir),
            create_scratch_dir(spark, "lake"),
            warehouse,
            table_path(data_dir, "climate_responses"),
        )
        return materialize(warehouse.read(spark, FINAL_TABLE))
