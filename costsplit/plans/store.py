"""Owned tables on shared storage: the day-partitioned cost table and its checkpoint.

The cost table is a Parquet dataset partitioned by ``billing_date``. A run
replaces whole days: the new rows are written with dynamic partition
overwrite, so each day written is swapped in as a unit when the write job
commits, and a day never holds rows from two runs. Days after the checkpoint
that the new result no longer produces are then overwritten with no rows.
The checkpoint is saved only after both steps, so a run that stops anywhere
is repaired by simply running again.

The table layout is what any Spark or SQL engine reads as a partitioned
Parquet table; it assumes a single writer per table.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costsplit.functions.dates import as_date
from costsplit.sources.readers import path_exists
from costsplit.sources.schemas import CHECKPOINT, COST_AGG_DAY, COST_AGG_DAY_COLUMNS

PARTITION = "billing_date"


@dataclass(frozen=True)
class CostStore:
    """The cost table and checkpoint of one deployment, under ``root``."""

    spark: SparkSession
    root: str

    @property
    def table_path(self) -> str:
        return f"{self.root}/cost_agg_day"

    @property
    def checkpoint_path(self) -> str:
        return f"{self.root}/checkpoint"

    @property
    def next_checkpoint_path(self) -> str:
        return f"{self.root}/checkpoint_next"

    # Cost table.

    def read_costs(self) -> DataFrame:
        if not path_exists(self.spark, self.table_path):
            return self.spark.createDataFrame([], COST_AGG_DAY)
        df = self.spark.read.schema(COST_AGG_DAY).parquet(self.table_path)
        return df.select(*COST_AGG_DAY_COLUMNS)

    def stored_days(self, after: dt.date | None = None) -> list[dt.date]:
        """Days present in the table after ``after``; a small list, at most one per day."""
        df = self.read_costs()
        if after is not None:
            df = df.where(F.col(PARTITION) > F.lit(after))
        return sorted(r[0] for r in df.select(PARTITION).distinct().collect())

    def _writer(self, df: DataFrame):
        return (
            df.select(*COST_AGG_DAY_COLUMNS)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(PARTITION)
        )

    def replace_days(self, rows: DataFrame, after: dt.date | None, written_days: list[dt.date]) -> None:
        """Replace every stored day after ``after`` with ``rows``.

        ``written_days`` are the days present in ``rows``. Days up to
        ``after`` are never touched; with ``after`` None no stored day is
        emptied, only the written ones are replaced.
        """
        if written_days:
            self._writer(rows).parquet(self.table_path)
        if after is None:
            return
        stale = [d for d in self.stored_days(after) if d not in set(written_days)]
        if stale:
            self.empty_days(stale)

    def replace_listed_days(self, rows: DataFrame, days: list[dt.date], written_days: list[dt.date]) -> None:
        """Replace exactly ``days`` with ``rows``; listed days without rows are emptied."""
        if written_days:
            self._writer(rows).parquet(self.table_path)
        self.empty_days(self.stored_days_in(sorted(set(days) - set(written_days))))

    def stored_days_in(self, days: list[dt.date]) -> list[dt.date]:
        if not days:
            return []
        df = self.read_costs().where(F.col(PARTITION).isin(days))
        return [r[0] for r in df.select(PARTITION).distinct().collect()]

    def empty_days(self, days: list[dt.date]) -> None:
        """Overwrite the given day partitions with no rows."""
        for day in days:
            empty = self.spark.createDataFrame([], COST_AGG_DAY).drop(PARTITION)
            empty.write.mode("overwrite").parquet(f"{self.table_path}/{PARTITION}={day.isoformat()}")

    # Checkpoint.

    def read_checkpoint(self) -> dt.date | None:
        return self._stored_checkpoint(self.next_checkpoint_path) or self._stored_checkpoint(self.checkpoint_path)

    def _stored_checkpoint(self, path: str) -> dt.date | None:
        """The row under ``path``; None when there is none, as after a stop while it was written."""
        if not path_exists(self.spark, path):
            return None
        return self.spark.read.schema(CHECKPOINT).parquet(path).agg(F.max("last_processed_date")).first()[0]

    def save_checkpoint(self, day: dt.date | str | None) -> None:
        """Store ``day`` as the only checkpoint row; None leaves the checkpoint alone.

        The row is written to a second folder first. Whenever the job stops,
        one of the two is complete, and the second is read first.
        """
        if day is None:
            return
        if self._stored_checkpoint(self.checkpoint_path) is None:
            self._write_checkpoint(self.read_checkpoint(), self.checkpoint_path)
        self._write_checkpoint(as_date(day), self.next_checkpoint_path)
        self._write_checkpoint(as_date(day), self.checkpoint_path)

    def _write_checkpoint(self, day: dt.date | None, path: str) -> None:
        rows = self.spark.range(1 if day else 0, numPartitions=1).select(F.lit(day).cast("date").alias("last_processed_date"))
        rows.write.mode("overwrite").parquet(path)
