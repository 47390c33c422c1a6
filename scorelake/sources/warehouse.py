"""Analytics warehouse backends: a Spark catalog or a relational database."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from scorelake.errors import MissingInputError
from scorelake.operators.columns import nans_to_nulls
from scorelake.sources import storage


class Warehouse(Protocol):
    """Interface for reading and fully overwriting named tables."""

    def replace(self, table: str, rows: DataFrame) -> None:
        """Overwrite the table's data and schema with ``rows``."""

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        """Read all rows of the table."""


@dataclass(frozen=True)
class CatalogWarehouse:
    """Warehouse backed by the Spark session catalog.

    Tables are created in ``database``, which defaults to the current database. Data files are
    written under ``folder`` if set, and otherwise to the catalog's default location.
    """

    database: str | None = None
    folder: str | None = None

    def replace(self, table: str, rows: DataFrame) -> None:
        self._create_database(rows.sparkSession)
        writer = rows.write.mode("overwrite").format("parquet")
        if self.folder:
            storage.require_safe_to_overwrite(
                rows.sparkSession, f"{self.folder}/{table}"
            )
            writer = writer.option("path", f"{self.folder}/{table}")
        writer.saveAsTable(self._full_name(table))

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        full_name = self._full_name(table)
        if not spark.catalog.tableExists(full_name):
            raise MissingInputError(f"warehouse table {full_name} not found")
        return nans_to_nulls(spark.table(full_name))

    def _full_name(self, table: str) -> str:
        return f"{self.database}.{table}" if self.database else table

    def _create_database(self, spark: SparkSession) -> None:
        if not self.database:
            return
        statement = "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:database)"
        if self.folder:
            statement += " LOCATION :folder"
        spark.sql(statement, {"database": self.database, "folder": self.folder})


@dataclass(frozen=True)
class JdbcWarehouse:
    """Warehouse backed by a relational database over JDBC.

    ``options`` are Spark's JDBC options: credentials, ``numPartitions`` to limit concurrent
    connections, and ``partitionColumn`` with its bounds to read a large table in parallel.
    """

    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def replace(self, table: str, rows: DataFrame) -> None:
        rows.write.jdbc(
            self.url, table, mode="overwrite", properties=dict(self.options)
        )

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        return nans_to_nulls(
            spark.read.jdbc(self.url, table, properties=dict(self.options))
        )
