"""From deliveries of raw files to an up-to-date cost table.

``load`` adds a delivery to the day-partitioned input tables and logs how many
rows each delivered day has now. Loaded tables only gain rows, so a day has
changed exactly when that number has. ``allocate_changed_days`` compares the
log with its own record of what it has allocated: it opens the input files of
new and changed days alone, however many days are stored. Log and record are
written last, so a run that stops anywhere is repaired by running again.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costsplit.functions.dates import as_date
from costsplit.operators.allocation import cost_agg_day
from costsplit.plans.store import CostStore
from costsplit.session import shared_dir
from costsplit.sources.ingest import SPECS, day_sizes, ingest, read_ingested, validate
from costsplit.sources.readers import Inputs, path_exists

DELIVERED = ["query_history", "billing_usage", "cloud_infra_cost"]
ALLOCATED = "allocated_inputs"  # the record's folder beside the cost table
COUNTS = "day date, input string, rows long, at timestamp"


def load(spark: SparkSession, delivery: Mapping[str, DataFrame], root: str) -> None:
    """Validate the raw rows of each input, add them to its table under ``root`` and log the days that gained rows."""
    for name, rows in delivery.items():
        day = F.col(SPECS[name].day_column)
        sizes = day_sizes(validate(rows, name)[0], name)
        stored = ingest(spark, rows, name, root, sizes=sizes).where(day.isin(list(sizes)))
        counts = stored.groupBy(day.alias("day")).agg(F.lit(name).alias("input"), F.count("*").alias("rows"))
        _log(counts.join(_latest(spark, f"{root}/changes"), ["day", "input", "rows"], "left_anti"), f"{root}/changes")


def _log(counts: DataFrame, path: str) -> None:
    counts.withColumn("at", F.current_timestamp()).coalesce(1).write.mode("append").parquet(path)


def _latest(spark: SparkSession, path: str) -> DataFrame:
    """The last number of rows logged for each day and input."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], COUNTS).drop("at")
    return spark.read.schema(COUNTS).parquet(path).groupBy("day", "input").agg(F.max_by("rows", "at").alias("rows"))


def allocate_changed_days(
    store: CostStore, list_prices: DataFrame, root: str, as_of: dt.date | str, weights: Mapping[str, float] | None = None
) -> list[dt.date]:
    """Allocate the closed days that gained input rows since they were last allocated; returns them.

    ``root`` holds the tables that ``load`` wrote. The stored checkpoint moves
    to the latest allocated day.
    """
    spark = store.spark
    shared_dir(spark)  # a local session without a checkpoint folder gets one
    record = f"{store.root}/{ALLOCATED}"
    counts = _latest(spark, f"{root}/changes").where(F.col("day") < F.lit(as_date(as_of)))
    counts = counts.join(_latest(spark, record), ["day", "input", "rows"], "left_anti")
    counts = counts.checkpoint()  # a few rows per day
    days = sorted(r.day for r in counts.select("day").distinct().collect())
    if not days:
        return []
    changed = {name: read_ingested(spark, root, name).where(F.col(SPECS[name].day_column).isin(days)) for name in DELIVERED}
    costs = cost_agg_day(Inputs(list_prices=list_prices, **changed), as_of, weights).checkpoint()
    written = sorted(r.billing_date for r in costs.select("billing_date").distinct().collect())
    store.replace_listed_days(costs, days, written)
    if written:
        store.save_checkpoint(max(written[-1], store.read_checkpoint() or written[-1]))
    _log(counts, record)
    return days
