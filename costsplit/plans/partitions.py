"""Tables on shared storage that are replaced or extended one partition at a time.

Derived tables (sums of statements, dashboard totals, users' bitmaps) are kept
by day or month, so a run touches only the days it changed.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from costsplit.sources.readers import path_exists


@dataclass(frozen=True)
class PartitionedTable:
    """A Parquet table of ``schema`` under ``path``, partitioned by the date column ``by``. It has one writer."""

    spark: SparkSession
    path: str
    schema: T.StructType
    by: str

    def read(self, dates: Iterable[dt.date] | None = None) -> DataFrame:
        """All rows, or those of the given partitions; no other partition's files are opened."""
        if not path_exists(self.spark, self.path):
            return self.spark.createDataFrame([], self.schema)
        rows = self.spark.read.schema(self.schema).parquet(self.path).select(*self.schema.names)
        return rows if dates is None else rows.where(F.col(self.by).isin(list(dates)))

    def dates(self) -> list[dt.date]:
        """The partitions that exist, from the names of their folders."""
        if not path_exists(self.spark, self.path):
            return []
        context = self.spark.sparkContext
        path = context._jvm.org.apache.hadoop.fs.Path(self.path)
        found = path.getFileSystem(context._jsc.hadoopConfiguration()).listStatus(path)
        names = [f.getPath().getName() for f in found]
        return sorted(dt.date.fromisoformat(n.split("=")[1]) for n in names if n.startswith(f"{self.by}=20") or n.startswith(f"{self.by}=19"))

    def replace(self, rows: DataFrame, dates: Iterable[dt.date]) -> list[dt.date]:
        """Replace the partitions ``dates`` by ``rows``, which must not have others; those without rows end up empty.

        Returns the partitions that have rows. Running it again after a stop repairs it.
        """
        seen = Observation()
        written = rows.select(*self.schema.names).observe(seen, F.collect_set(F.col(self.by).cast("string")).alias("dates"))
        writer = written.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy(self.by).parquet(self.path)
        filled = {dt.date.fromisoformat(d) for d in seen.get["dates"] or []}
        columns = T.StructType([f for f in self.schema if f.name != self.by])
        for date in set(dates) & set(self.dates()) - filled:
            self.spark.createDataFrame([], columns).write.mode("overwrite").parquet(f"{self.path}/{self.by}={date.isoformat()}")
        return sorted(filled)

    def add(self, rows: DataFrame) -> None:
        """Add rows to their partitions and keep those that are there."""
        rows.select(*self.schema.names).write.mode("append").partitionBy(self.by).parquet(self.path)
