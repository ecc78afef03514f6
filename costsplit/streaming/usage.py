"""Daily warehouse usage totals maintained from a stream of metering records.

A stateful streaming aggregation keeps the running total of every warehouse
pool, SKU, cloud, unit and day; in update mode each micro-batch emits the
groups whose totals changed, with their new absolute totals. Those are
upserted into a table partitioned by day: only the days a batch touches are
rewritten, with dynamic partition overwrite. Because the emitted totals are
absolute, replaying a micro-batch after a failure writes the same values
again, so late retractions and restatements change their day exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from costsplit.operators.prepare import usage_daily
from costsplit.sources.readers import path_exists
from costsplit.streaming.ingest import StreamPaths, read_stream, state_partitions

GROUP = ["account_id", "warehouse_id", "workspace_id", "sku_name", "cloud", "usage_unit", "billing_date"]

USAGE_DAILY = T.StructType(
    [T.StructField(c, T.DateType() if c == "billing_date" else T.StringType(), True) for c in GROUP]
    + [T.StructField("usage_quantity", T.DecimalType(20, 4), True)]
)


def read_usage_totals(spark: SparkSession, table: str) -> DataFrame:
    if not path_exists(spark, table):
        return spark.createDataFrame([], USAGE_DAILY)
    return spark.read.schema(USAGE_DAILY).parquet(table).select(*[f.name for f in USAGE_DAILY.fields])


def upsert_totals(spark: SparkSession, table: str, changed: DataFrame) -> None:
    """Replace the changed groups' totals, rewriting only the days they fall on."""
    days = [r[0] for r in changed.select("billing_date").distinct().collect()]
    if not days:
        return
    current = read_usage_totals(spark, table).where(F.col("billing_date").isin(days))
    kept = current.join(changed.select(*GROUP), GROUP, "left_anti")
    merged = kept.unionByName(changed.select(*[f.name for f in USAGE_DAILY.fields]))
    materialised = merged.checkpoint(eager=True)
    (
        materialised.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("billing_date")
        .parquet(table)
    )


def start_usage_daily(
    spark: SparkSession,
    paths: StreamPaths,
    max_files_per_trigger: int = 1,
    available_now: bool = True,
    partitions: int | None = None,
) -> StreamingQuery:
    """Start the streaming aggregation that maintains ``paths.output``."""
    records = read_stream(spark, paths.source, "billing_usage", max_files_per_trigger)
    totals = usage_daily(records)

    def apply(batch: DataFrame, batch_id: int) -> None:
        batch.persist()  # the totals come from state that is slow to read
        try:
            upsert_totals(batch.sparkSession, paths.output, batch)
        finally:
            batch.unpersist()

    writer = (
        totals.writeStream.outputMode("update")
        .option("checkpointLocation", f"{paths.checkpoint}/usage")
        .foreachBatch(apply)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    with state_partitions(spark, partitions):
        return writer.start()
