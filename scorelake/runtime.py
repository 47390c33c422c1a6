"""Runtime helpers for checkpointing, partition sizing and collecting small results."""

from __future__ import annotations

import gc
import math
import re
import tempfile
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

import numpy as np
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession

from scorelake.errors import ScorelakeError, TooManyValuesError
from scorelake.sources import storage

Item = TypeVar("Item")
Result = TypeVar("Result")

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
MAX_CONCURRENT_JOBS = 8
# Some Python versions start with a few frozen objects; freezing the libraries far exceeds this.
GC_FREEZE_MIN_OBJECTS = 10_000


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory for intermediate data, which is accessible to all executors.

    On a cluster it must be configured through ``spark.checkpoint.dir``. In local mode it
    defaults to a temporary directory.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise ScorelakeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="scorelake-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def create_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """Create an empty subdirectory of the shared directory that is deleted on application exit."""
    scratch_dir = f"{get_shared_dir(spark)}/scorelake-{purpose}-{uuid.uuid4().hex}"
    filesystem, path = storage.resolve_hadoop_path(spark, scratch_dir)
    filesystem.mkdirs(path)
    filesystem.deleteOnExit(path)
    return storage.qualify_path(spark, scratch_dir)


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory, so that it survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def collect_at_most(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect ``df`` to the driver, raising instead of truncating if it exceeds ``limit`` rows."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise TooManyValuesError(f"expected at most {limit} {description}")
    return rows


def shuffle_width(spark: SparkSession) -> int:
    """Return the number of partitions for a large shuffle in this session."""
    aqe_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    shuffle_partitions = int(
        aqe_partitions or spark.conf.get("spark.sql.shuffle.partitions")
    )
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def task_count(spark: SparkSession, n_units: int, least: int, most: int) -> int:
    """Return the task count for ``n_units`` of work.

    Aims for one task per core, adjusted so that each task gets ``least`` to ``most`` units.
    """
    parallelism = min(spark.sparkContext.defaultParallelism, math.ceil(n_units / least))
    return max(1, parallelism, math.ceil(n_units / most))


def tune_malloc_threshold() -> None:
    """Raise glibc's malloc thresholds so temporary arrays reuse memory and avoid page faults.

    glibc retains up to twice the size of the largest block under 32 MB that has been freed.
    """
    np.empty(30_000_000, dtype=np.uint8)


def freeze_loaded_objects() -> None:
    """Exclude the objects loaded so far from garbage collection, once per worker process.

    Workers run the garbage collector after every task, and scanning the loaded libraries takes
    longer than a short task does.
    """
    if gc.get_freeze_count() < GC_FREEZE_MIN_OBJECTS:
        gc.freeze()


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition ``df`` for expensive per-row work if it would use at most half of the cores."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(n_cores) if 2 * df.rdd.getNumPartitions() <= n_cores else df


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run one independent Spark job per item concurrently and return results in input order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]
