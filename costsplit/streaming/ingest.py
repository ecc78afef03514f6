"""Continuous ingestion of query history with exactly-once output.

Arriving files are validated like the batch load; valid rows are
deduplicated against every row seen before and appended to a table
partitioned by billing day, invalid rows go to a quarantine table. Both
outputs are Structured Streaming file sinks, whose commit log makes each
micro-batch visible exactly once, so a restart at any point neither loses nor
repeats rows.

Deduplication keeps, in the state store, only a small key per distinct row:
the statement id and two independent whole-row hashes (``xxhash64`` and
Murmur3, each with the row's NULL pattern). Copies of a row share
the key however late they arrive. The state grows with the number of
distinct statements, so long-running deployments should use the RocksDB
state store provider, which keeps it on local disk with checkpoints on
shared storage.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from costsplit.operators.quality import leaf_columns, row_check_hash, row_fingerprint
from costsplit.sources import ingest as batch_ingest
from costsplit.sources import schemas


@dataclass(frozen=True)
class StreamPaths:
    source: str
    output: str
    checkpoint: str

    @property
    def quarantine(self) -> str:
        return f"{self.output}_quarantine"


@contextmanager
def state_partitions(spark: SparkSession, partitions: int | None) -> Iterator[None]:
    """Start streaming queries with ``partitions`` state partitions.

    A streaming query copies the session's settings when it starts and
    keeps its number of state partitions in its checkpoint from the first
    start on, so this only needs to hold around ``start()``. Size it to the
    state (and the cluster), not to one micro-batch.
    """
    if partitions is None:
        yield
        return
    key = "spark.sql.shuffle.partitions"
    previous = spark.conf.get(key)
    spark.conf.set(key, str(partitions))
    try:
        yield
    finally:
        spark.conf.set(key, previous)


def read_stream(spark: SparkSession, source: str, name: str, max_files_per_trigger: int = 1) -> DataFrame:
    """Files of input ``name`` arriving in ``source``, oldest first, under the declared schema."""
    return (
        spark.readStream.schema(schemas.INPUTS[name])
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .option("latestFirst", "false")
        .parquet(source)
    )


def deduplicated_history(valid: DataFrame) -> DataFrame:
    """Streaming rows with every exact repeat of an earlier row removed."""
    columns = leaf_columns(schemas.QUERY_HISTORY)
    keyed = valid.withColumn("_h1", row_fingerprint(columns)).withColumn("_h2", row_check_hash(columns))
    return keyed.dropDuplicates(["statement_id", "_h1", "_h2"]).drop("_h1", "_h2")


def start_history_ingest(
    spark: SparkSession,
    paths: StreamPaths,
    max_files_per_trigger: int = 1,
    available_now: bool = True,
    partitions: int | None = None,
) -> list[StreamingQuery]:
    """Start the ingest and quarantine queries; returns both handles."""
    raw = read_stream(spark, paths.source, "query_history", max_files_per_trigger)
    valid, quarantine = batch_ingest.validate(raw, "query_history")
    out = (
        deduplicated_history(valid)
        .writeStream.format("parquet")
        .option("checkpointLocation", f"{paths.checkpoint}/history")
        .partitionBy("billing_date")
        .outputMode("append")
    )
    bad = (
        quarantine.writeStream.format("parquet")
        .option("checkpointLocation", f"{paths.checkpoint}/quarantine")
        .outputMode("append")
    )
    if available_now:
        out, bad = out.trigger(availableNow=True), bad.trigger(availableNow=True)
    with state_partitions(spark, partitions):
        return [out.start(paths.output), bad.start(paths.quarantine)]


def read_history_output(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """The committed rows of the ingest table."""
    schema = batch_ingest.output_schema("query_history")
    return spark.read.schema(schema).parquet(paths.output).select(*[f.name for f in schema.fields])
