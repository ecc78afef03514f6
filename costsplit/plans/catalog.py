"""Catalog registration of the owned tables.

The cost table, user directory, budget table and checkpoint live as Parquet
folders under one root on shared storage. ``create_tables`` registers them
as external tables of a database, so SQL users and BI tools can query them by
name; the cost table is declared partitioned by ``billing_date``. Creation is
idempotent (``IF NOT EXISTS``). Resetting is opt-in: ``recreate=True`` drops
the table definitions first, which for external tables leaves the data in
place.

``CatalogStore`` is the daily job's store for such tables: every day it writes
is registered at once, so a query by name sees it without any repair. A cost
table from an earlier version gains the columns it lacks when it is opened; its
stored days aren't rewritten and have NULL there. A column whose type can't
hold the job's values stops the job before it changes anything.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from costsplit.plans.store import PARTITION, CostStore
from costsplit.sources.readers import path_exists
from costsplit.sources.schemas import BUDGET, CHECKPOINT, COST_AGG_DAY, COST_AGG_DAY_COLUMNS, USER_INFO

TABLES: dict[str, tuple[T.StructType, list[str]]] = {
    "user_info": (USER_INFO, []),
    "cost_agg_day": (COST_AGG_DAY, ["billing_date"]),
    "budget": (BUDGET, []),
    "checkpoint": (CHECKPOINT, []),
}


def _columns(schema: T.StructType, partition: list[str]) -> str:
    ordered = [f for f in schema.fields if f.name not in partition] + [f for f in schema.fields if f.name in partition]
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in ordered)


def _quote(path: str) -> str:
    return path.replace("\\", "\\\\").replace("'", "\\'")


def create_tables(spark: SparkSession, database: str, root: str, recreate: bool = False) -> list[str]:
    """Register the owned tables under ``database``; returns their qualified names."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    names = []
    for name, (schema, partition) in TABLES.items():
        qualified = f"`{database}`.`{name}`"
        if recreate:
            spark.sql(f"DROP TABLE IF EXISTS {qualified}")
        partitioned = f" PARTITIONED BY ({', '.join(partition)})" if partition else ""
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {qualified} ({_columns(schema, partition)}) USING parquet"
            f"{partitioned} LOCATION '{_quote(root)}/{name}'"
        )
        if partition and path_exists(spark, f"{root}/{name}"):
            spark.sql(f"ALTER TABLE {qualified} RECOVER PARTITIONS")
        names.append(f"{database}.{name}")
    return names


def holds(stored: T.DataType, needed: T.DataType) -> bool:
    """Whether a column of type ``stored`` takes every value of type ``needed`` unchanged."""
    if isinstance(stored, T.DecimalType) and isinstance(needed, T.DecimalType):
        return stored.scale >= needed.scale and stored.precision - stored.scale >= needed.precision - needed.scale
    return stored == needed


@dataclass(frozen=True)
class CatalogStore(CostStore):
    """The cost and checkpoint tables of ``database``, stored under ``root``; see ``open_store``."""

    database: str

    @property
    def table_name(self) -> str:
        return f"`{self.database}`.`cost_agg_day`"

    def _stored_types(self) -> dict[str, T.DataType]:
        return {f.name.lower(): f.dataType for f in self.spark.table(self.table_name).schema}

    def read_costs(self) -> DataFrame:
        if not path_exists(self.spark, self.table_path):
            return super().read_costs()
        rows = self.spark.read.schema(self.spark.table(self.table_name).schema).parquet(self.table_path)
        return rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in COST_AGG_DAY])

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        stored = self._stored_types()  # files must have the table's types, which may be wider
        return super()._writer(df.select(*[F.col(c).cast(stored[c]).alias(c) for c in COST_AGG_DAY_COLUMNS]))

    def add_missing_columns(self) -> list[str]:
        """Add the columns of the daily costs that the table lacks; returns their names.

        Raises ``ValueError``, changing nothing, when the table isn't partitioned
        by day or a stored column can't hold the job's values. Further columns stay.
        """
        stored = self._stored_types()
        partition = [c.name for c in self.spark.catalog.listColumns(self.table_name) if c.isPartition]
        if partition != [PARTITION]:
            raise ValueError(f"{self.table_name} is partitioned by {partition}, not by {PARTITION}")
        for f in COST_AGG_DAY:
            if f.name in stored and not holds(stored[f.name], f.dataType):
                raise ValueError(f"{self.table_name}.{f.name} is {stored[f.name].simpleString()}, which can't hold {f.dataType.simpleString()}")
        missing = [f for f in COST_AGG_DAY if f.name not in stored]
        if missing:
            self.spark.sql(f"ALTER TABLE {self.table_name} ADD COLUMNS ({', '.join(f'`{f.name}` {f.dataType.simpleString()}' for f in missing)})")
        return [f.name for f in missing]

    def replace_days(self, rows: DataFrame, after: dt.date | None, written_days: list[dt.date]) -> None:
        super().replace_days(rows, after, written_days)
        self._register(written_days)

    def replace_listed_days(self, rows: DataFrame, days: list[dt.date], written_days: list[dt.date]) -> None:
        super().replace_listed_days(rows, days, written_days)
        self._register(written_days)

    def save_checkpoint(self, day: dt.date | str | None) -> None:
        super().save_checkpoint(day)
        self.spark.catalog.refreshTable(f"`{self.database}`.`checkpoint`")

    def _register(self, days: list[dt.date]) -> None:
        if days:
            partitions = " ".join(f"PARTITION ({PARTITION} = DATE '{day.isoformat()}')" for day in days)
            self.spark.sql(f"ALTER TABLE {self.table_name} ADD IF NOT EXISTS {partitions}")
        self.spark.catalog.refreshTable(self.table_name)


def open_store(spark: SparkSession, database: str, root: str) -> CatalogStore:
    """The store behind the tables of ``database``; missing tables are created under ``root``, existing ones never reset.

    Columns that an existing cost table lacks are added. Raises ``ValueError``
    when it lies elsewhere or a column of it can't hold the job's values.
    """
    create_tables(spark, database, root)
    store = CatalogStore(spark, root, database)
    details = {r.col_name: r.data_type for r in spark.sql(f"DESCRIBE TABLE EXTENDED {store.table_name}").collect()}
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    if path(details["Location"]).toUri().getPath() != path(store.table_path).toUri().getPath():
        raise ValueError(f"{database}.cost_agg_day is stored in {details['Location']}, not under {root}")
    store.add_missing_columns()
    return store
