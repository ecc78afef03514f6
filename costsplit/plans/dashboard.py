"""Dashboard totals, stored and kept current.

Widgets read ``dashboard_totals``: monthly totals per department, user, cloud,
warehouse and account. Below it lie the same totals by day. After a run, the
changed days are summed up from their cost rows, and their months from the
daily totals, so no other cost row is read. Restated days replace what they
gave before.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from costsplit.functions.dates import month_start
from costsplit.operators.reports import FACET_DIMENSIONS, MONEY, cost_detail
from costsplit.plans.deliveries import ALLOCATED, COUNTS
from costsplit.plans.partitions import PartitionedTable
from costsplit.plans.store import PARTITION, CostStore
from costsplit.sources.readers import path_exists

EVERYTHING = "all"
KEYS = ["dimension", "value", "currency_code"]


def dimension_values(detail: DataFrame, dimensions: Iterable[str] = FACET_DIMENSIONS) -> DataFrame:
    """Each row once per dimension, with that column's value, and once under ``all`` with an empty value."""
    entries = [F.struct(F.lit(d).alias("dimension"), F.col(d).alias("value")) for d in dimensions]
    entries.append(F.struct(F.lit(EVERYTHING).alias("dimension"), F.lit("").alias("value")))
    return detail.select("*", F.inline(F.array(*entries)))


@dataclass(frozen=True)
class Dashboard:
    """The stored totals of one deployment's cost table."""

    store: CostStore

    def _table(self, name: str, by: str) -> PartitionedTable:
        schema = T.StructType([*[T.StructField(k, T.StringType()) for k in KEYS], T.StructField("total_cost", T.DecimalType(38, 2)), T.StructField(by, T.DateType())])
        return PartitionedTable(self.store.spark, f"{self.store.root}/{name}", schema, by)

    @property
    def days(self) -> PartitionedTable:
        return self._table("dashboard_days", PARTITION)

    @property
    def totals(self) -> PartitionedTable:
        return self._table("dashboard_totals", "month")

    def read(self) -> DataFrame:
        """One row per dimension, value, month and currency that has cost rows."""
        return self.totals.read().select("dimension", "value", "month", "currency_code", "total_cost")

    def refresh(self, user_info: DataFrame, days: Iterable[dt.date] | None = None) -> list[dt.date]:
        """Bring the totals up to date with the cost rows of ``days``; returns these days.

        By default they are the days that ``allocate_changed_days`` has stored
        since the last refresh. When users change department, pass the days
        whose totals should follow.
        """
        spark, progress = self.store.spark, f"{self.store.root}/dashboard_progress"
        latest = None
        if days is None:
            record = spark.read.schema(COUNTS).parquet(f"{self.store.root}/{ALLOCATED}")
            if path_exists(spark, progress):
                seen = spark.read.schema("at timestamp").parquet(progress).agg(F.max("at").alias("seen"))
                record = record.join(F.broadcast(seen), F.col("seen").isNull() | (F.col("at") > F.col("seen")))
            found = record.groupBy("day").agg(F.max("at").alias("at")).collect()
            days, latest = [r.day for r in found], max((r.at for r in found), default=None)
        days = sorted(set(days))
        if not days:
            return []
        detail = cost_detail(self.store.read_costs().where(F.col(PARTITION).isin(days)), user_info)
        total = F.sum("total_cost").cast(MONEY).alias("total_cost")
        self.days.replace(dimension_values(detail).groupBy(*KEYS, PARTITION).agg(total), days)
        months = sorted({d.replace(day=1) for d in days})
        affected = self.days.read([d for d in self.days.dates() if d.replace(day=1) in months])
        self.totals.replace(affected.groupBy(*KEYS, month_start(PARTITION).alias("month")).agg(total), months)
        if latest is not None:
            spark.createDataFrame([(latest,)], "at timestamp").coalesce(1).write.mode("append").parquet(progress)
        return days
