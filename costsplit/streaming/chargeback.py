"""Allocation of each warehouse-day as soon as it closes, from streams of inputs.

Statements, metering records and infrastructure charges arrive as three file
streams. They are unioned into one stream that tells each row's source and
file, so a single query, and therefore a single writer, processes them in
order. The stream itself reads no other column. Each micro-batch:

1. reads its files once and lands their rows in per-source landing tables
   partitioned by day and micro-batch id (rewriting the batch's own
   partitions, so a replayed batch does not land twice);
2. notes the closed days it touched (days before the clock, ``as_of``);
3. recomputes the full allocation of exactly those days from the landing
   tables and the price list, and replaces those days in the cost table.

An allocation depends only on its own day's rows, so recomputing touched
days restates them completely and a day is never left with rows from an
earlier, incomplete allocation. The query's checkpoint records progress;
restarting resumes with the next micro-batch. Days at or after the clock are
landed and remembered. They are allocated by the first micro-batch, or the next
start, whose clock has passed them, also when no further rows arrive for them.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from costsplit.functions.dates import as_date, utc_date
from costsplit.functions.weights import validate_weights
from costsplit.operators.allocation import cost_agg_day
from costsplit.plans.store import CostStore
from costsplit.session import shared_dir
from costsplit.sources import schemas
from costsplit.sources.readers import Inputs, path_exists
from costsplit.streaming.ingest import read_stream, state_partitions

# Source table and the column giving its day.
SOURCES = {"query_history": "end_time", "billing_usage": "usage_date", "cloud_infra_cost": "usage_date"}
FILE = "_metadata.file_path"


def tagged_stream(spark: SparkSession, sources: Mapping[str, str], max_files_per_trigger: int = 1) -> DataFrame:
    """The three input streams as one stream of each row's (source, file)."""
    parts = [
        read_stream(spark, folder, name, max_files_per_trigger).select(F.lit(name).alias("source"), F.col(FILE).alias("file"))
        for name, folder in sources.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


class LandingTables:
    """Rows received so far, per source, partitioned by day and micro-batch.

    Reading a set of days lists only those days' folders, so restating a day
    costs in proportion to that day's data, not to everything received.
    ``sources`` are the folders in which the files arrive, and ``landed_days``
    the days of the rows landed last.
    """

    def __init__(self, spark: SparkSession, root: str, sources: Mapping[str, str]):
        self.spark = spark
        self.root = root
        self.sources = sources
        self.landed_days: set[dt.date] = set()

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def land(self, batch: DataFrame, batch_id: int) -> None:
        """Land the rows of the files that ``batch`` names."""
        files, self.landed_days = batch.distinct().collect(), set()
        for name, folder in self.sources.items():
            arrived = [r.file for r in files if r.source == name]
            if not arrived:
                continue
            rows = self.spark.read.schema(schemas.INPUTS[name]).parquet(folder).where(F.col(FILE).isin(arrived))
            when, seen = SOURCES[name], Observation()
            day = utc_date(when) if name == "query_history" else F.col(when)
            rows = rows.select("*", day.alias("day"), F.lit(batch_id).alias("batch"))
            (
                rows.observe(seen, F.collect_set("day").alias("days"))
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("day", "batch")
                .parquet(self.path(name))
            )
            self.landed_days.update(seen.get["days"] or [])

    def read(self, name: str, days: list[dt.date]) -> DataFrame:
        schema = schemas.INPUTS[name]
        path = self.path(name)
        folders = [f"{path}/day={d.isoformat()}" for d in days]
        folders = [f for f in folders if path_exists(self.spark, f)]
        if not folders:
            return self.spark.createDataFrame([], schema)
        full = T.StructType(
            schema.fields + [T.StructField("day", T.DateType(), True), T.StructField("batch", T.LongType(), True)]
        )
        df = self.spark.read.schema(full).option("basePath", path).parquet(*folders)
        return df.select(*[f.name for f in schema.fields])


class OpenDays:
    """Days that have landed rows but were not closed yet; a list of at most a few dates, one Parquet file per change."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def read(self) -> set[dt.date]:
        if not path_exists(self.spark, self.path):
            return set()
        states = self.spark.read.schema("at timestamp, days array<date>").parquet(self.path)
        return set(states.agg(F.max_by("days", "at")).first()[0] or [])

    def write(self, days: set[dt.date]) -> None:
        if days != self.read():
            state = self.spark.range(1).select(F.current_timestamp().alias("at"), F.lit(sorted(days)).cast("array<date>").alias("days"))
            state.coalesce(1).write.mode("append").parquet(self.path)


def allocate_days(
    landing: LandingTables,
    list_prices: DataFrame,
    store: CostStore,
    days: list[dt.date],
    clock: dt.date,
    weights: Mapping[str, float],
) -> None:
    """Recompute and replace the given closed days in the cost table."""
    inputs = Inputs(
        query_history=landing.read("query_history", days),
        billing_usage=landing.read("billing_usage", days),
        list_prices=list_prices,
        cloud_infra_cost=landing.read("cloud_infra_cost", days),
    )
    costs = cost_agg_day(inputs, clock, weights).where(F.col("billing_date").isin(days))
    materialised = costs.checkpoint(eager=True)
    written = [r[0] for r in materialised.select("billing_date").distinct().collect()]
    store.replace_listed_days(materialised, days, written)


def start_chargeback(
    spark: SparkSession,
    sources: Mapping[str, str],
    list_prices: DataFrame,
    store: CostStore,
    checkpoint: str,
    clock: dt.date | str | Callable[[], dt.date],
    weights: Mapping[str, float] | None = None,
    on_update: Callable[[SparkSession], None] | None = None,
    max_files_per_trigger: int = 1000,
    available_now: bool = True,
    partitions: int | None = None,
) -> StreamingQuery:
    """Start the streaming allocation into ``store``.

    ``on_update`` runs after every micro-batch that changed the cost table,
    for consumers such as alerts. A continuous query needs a ``clock`` that
    advances: a function that returns the current day, such as ``date.today``.
    Each trigger takes up to ``max_files_per_trigger`` new files per source and
    restates a day once, however many of them touch it.
    """
    weights = validate_weights(weights)
    today = clock if callable(clock) else lambda: as_date(clock)
    shared_dir(spark)  # a local session without a checkpoint folder gets one
    landing = LandingTables(spark, f"{store.root}/landing", sources)
    waiting = OpenDays(spark, f"{store.root}/open_days")

    def allocate_closed(days: set[dt.date]) -> None:
        now = today()
        closed = sorted(d for d in days if d < now)
        if closed:
            allocate_days(landing, list_prices, store, closed, now, weights)
            if on_update is not None:
                on_update(spark)
        waiting.write({d for d in days if d >= now})

    def process(batch: DataFrame, batch_id: int) -> None:
        landing.land(batch, batch_id)
        allocate_closed(waiting.read() | landing.landed_days)

    allocate_closed(waiting.read())
    writer = (
        tagged_stream(spark, sources, max_files_per_trigger)
        .writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(process)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    with state_partitions(spark, partitions):
        return writer.start()
