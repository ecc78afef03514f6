"""Budget alerts that remember.

Each run compares the budget report with the alerts that are open and logs only
the changes. The log is also the state: an alert is open if its last event says
so. It survives restarts, and repeating a run logs nothing.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costsplit.functions.dates import as_date
from costsplit.sources.readers import path_exists

KEY = ["department", "month", "currency_code", "alert"]
EVENTS = "run_date date, department string, month date, currency_code string, alert string, event string, number int"
ALERTS = {"dbu_cost": "dbu_cost_over_budget", "cloud_cost": "cloud_cost_over_budget"}


@dataclass(frozen=True)
class AlertLog:
    """The log of raised and cleared alerts under ``path``, one per department, month, currency and kind of cost."""

    spark: SparkSession
    path: str

    def read(self) -> DataFrame:
        """All events; ``number`` counts those of one alert from 1."""
        if not path_exists(self.spark, self.path):
            return self.spark.createDataFrame([], EVENTS)
        return self.spark.read.schema(EVENTS).parquet(self.path)

    def update(self, report: DataFrame, run_date: dt.date | str) -> None:
        """Log what changed with ``report``, the rows of ``budget_report`` of this run.

        An alert is open if its flag is true in any row of the report. One that
        the report no longer mentions is closed.
        """
        flags = [F.struct(F.lit(name).alias("alert"), F.col(flag).alias("over")) for name, flag in ALERTS.items()]
        over = report.select(*KEY[:3], F.inline(F.array(*flags))).where("over").select(*KEY, F.lit(True).alias("over")).distinct()
        last = self.read().groupBy(*KEY).agg(F.max("number").alias("number"), F.max_by("event", "number").alias("event"))
        now, before = F.coalesce("over", F.lit(False)), F.coalesce(F.col("event") == "raised", F.lit(False))
        changes = over.join(last, KEY, "full").where(now != before).select(
            F.lit(as_date(run_date)).alias("run_date"),
            *KEY,
            F.when(now, "raised").otherwise("cleared").alias("event"),
            (F.coalesce("number", F.lit(0)) + 1).cast("int").alias("number"),
        )
        changes.coalesce(1).write.mode("append").parquet(self.path)  # one file, so a stopped run logs all or nothing
