"""Validated batch ingestion of raw input files into day-partitioned tables.

Raw files are aligned to the declared schema by column name. A row is
quarantined, with the reasons, when a required column is NULL or a value
does not fit its declared type. Rows equal in every column are kept once.
The valid rows are written partitioned by day. Later loads add to the table:
they rewrite only the days for which they bring rows, keeping what is stored,
so loading the same files again gives the same table.

Deduplication needs one shuffle. The rows are dealt to tasks by day and the
row's natural id: every copy of a row shares both, so copies meet in one
task, and that partitioning already satisfies the deduplication, which adds
no second shuffle. Each task then holds a contiguous slice of days, so the
partitioned write produces few files per day, of even size, and a day with
far more rows than the others is split across many tasks by id. The slices
follow from the number of rows per day, which reads one column or none;
``repartitionByRange`` would read every column once more to sample them.
"""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from costsplit.functions.dates import utc_date
from costsplit.sources import schemas
from costsplit.sources.readers import path_exists, table_path

# Rows per write task at least, so that a small load makes few files.
TASK_ROWS = 10_000


@dataclass(frozen=True)
class IngestSpec:
    name: str
    day_column: str
    id_column: str
    derive_day: bool


SPECS = {
    "query_history": IngestSpec("query_history", "billing_date", "statement_id", True),
    "billing_usage": IngestSpec("billing_usage", "usage_date", "record_id", False),
    "cloud_infra_cost": IngestSpec("cloud_infra_cost", "usage_date", "record_id", False),
}


def align(raw: DataFrame, schema: T.StructType, required: list[str]) -> DataFrame:
    """Project ``raw`` onto ``schema`` by name, with each row's problems.

    Adds ``_raw`` (the row as read, as JSON), ``_problems`` (reasons) and
    ``_invalid``. Problems are computed from the raw values in the same
    projection as the casts. For columns whose type already matches,
    ``_invalid`` is a plain disjunction of ``IS NULL`` tests, which Spark
    pushes into the Parquet reader when filtering on it, so finding the few
    invalid rows skips row groups whose statistics show no NULLs.
    """
    present = {f.name: f.dataType for f in raw.schema.fields}
    values: dict[str, Column] = {}
    problems = []
    invalid = F.lit(False)
    for field in schema.fields:
        if field.name not in present:
            value = F.lit(None).cast(field.dataType)
        elif present[field.name] == field.dataType:
            value = F.col(field.name)
        else:
            value = F.col(field.name).try_cast(field.dataType)
            misfit = F.col(field.name).isNotNull() & value.isNull()
            if isinstance(present[field.name], T.NumericType):  # a rounded number does not fit either
                misfit = misfit | F.coalesce(value.try_cast(present[field.name]) != F.col(field.name), F.lit(False))
            problems.append(F.when(misfit, F.lit(f"{field.name} does not fit {field.dataType.simpleString()}")))
            invalid = invalid | misfit
        values[field.name] = value
    for c in required:
        problems.append(F.when(values[c].isNull(), F.lit(f"missing {c}")))
        invalid = invalid | values[c].isNull()
    return raw.select(
        *[values[f.name].alias(f.name) for f in schema.fields],
        F.to_json(F.struct(*[F.col(c) for c in raw.columns])).alias("_raw"),
        F.array_compact(F.array(*problems)).alias("_problems"),
        invalid.alias("_invalid"),
    )


def _dedupe_key(schema: T.StructType) -> list[Column]:
    """Columns to compare rows by; maps are compared through their sorted entries."""
    out = []
    for f in schema.fields:
        if isinstance(f.dataType, T.MapType):
            out.append(F.array_sort(F.map_entries(F.col(f.name))).alias(f"_k_{f.name}"))
    return out


def validate(raw: DataFrame, name: str) -> tuple[DataFrame, DataFrame]:
    """Split raw rows into valid rows (declared schema, plus the day for history) and quarantine."""
    spec = SPECS[name]
    schema = schemas.INPUTS[name]
    aligned = align(raw, schema, schemas.REQUIRED[name])
    quarantine = aligned.where(F.col("_invalid")).select(
        F.col("_raw").alias("record"), F.array_join("_problems", "; ").alias("reason")
    )
    valid = aligned.where(~F.col("_invalid")).select(*[f.name for f in schema.fields])
    if spec.derive_day:
        valid = valid.withColumn(spec.day_column, utc_date("end_time"))
    return valid, quarantine


def day_sizes(valid: DataFrame, name: str) -> Counter[dt.date]:
    """The number of rows of each day."""
    return Counter({r[0]: r[1] for r in valid.groupBy(SPECS[name].day_column).count().collect()})


def _with_task(valid: DataFrame, name: str, sizes: Mapping[dt.date, int], tasks: int) -> DataFrame:
    """Add ``_task``, from 0 to ``tasks`` - 1: days in order, a day's rows by a hash of their id, the same number of rows for each."""
    spec, total, before, slices = SPECS[name], sum(sizes.values()), 0, []
    for day in sorted(sizes):
        slices.append((day, before / total, sizes[day] / total))
        before += sizes[day]
    days = valid.sparkSession.createDataFrame(slices, f"{spec.day_column} date, _start double, _share double")
    within = F.pmod(F.xxhash64(spec.id_column), F.lit(1 << 30)) / F.lit(1 << 30)
    task = F.floor((F.col("_start") + F.col("_share") * within) * tasks).cast("int")
    placed = valid.join(F.broadcast(days), spec.day_column, "left")
    return placed.select(*valid.columns, F.least(task, F.lit(tasks - 1)).alias("_task"))


def deduplicate(valid: DataFrame, name: str, sizes: Mapping[dt.date, int], partitions: int | None = None) -> DataFrame:
    """Keep one of each set of rows equal in every column; ``sizes`` has the number of rows of each day."""
    schema = schemas.INPUTS[name]
    if partitions is None:
        most = int(valid.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        partitions = max(1, min(most, math.ceil(sum(sizes.values()) / TASK_ROWS)))
    keyed = _with_task(valid.select("*", *_dedupe_key(schema)), name, sizes, partitions)
    comparable = [c for c in keyed.columns if not isinstance(keyed.schema[c].dataType, T.MapType)]
    deduped = keyed.repartitionById(partitions, "_task").dropDuplicates(comparable)
    return deduped.drop("_task", *[c for c in keyed.columns if c.startswith("_k_")])


def output_schema(name: str) -> T.StructType:
    spec = SPECS[name]
    schema = schemas.INPUTS[name]
    if spec.derive_day:
        return T.StructType(schema.fields + [T.StructField(spec.day_column, T.DateType(), True)])
    return schema


def ingest(
    spark: SparkSession,
    raw: DataFrame,
    name: str,
    out_dir: str,
    partitions: int | None = None,
    sizes: Mapping[dt.date, int] | None = None,
) -> DataFrame:
    """Validate, quarantine, deduplicate and add ``raw`` rows of input ``name``.

    Writes ``<out_dir>/<name>`` partitioned by day and
    ``<out_dir>/<name>_quarantine``; returns the stored valid rows.
    ``partitions`` sets the number of write tasks (default: up to the session's
    shuffle partitions). ``sizes`` are the ``day_sizes`` of the valid rows, when
    they are known.
    """
    spec = SPECS[name]
    valid, quarantine = validate(raw, name)
    table = f"{out_dir}/{name}"
    sizes = Counter(day_sizes(valid, name) if sizes is None else sizes)
    if path_exists(spark, table):
        stored = read_ingested(spark, out_dir, name).where(F.col(spec.day_column).isin(list(sizes)))
        sizes += day_sizes(stored, name)
        valid = valid.unionByName(stored)
    writer = deduplicate(valid, name, sizes, partitions).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(spec.day_column).parquet(table)
    rejected = f"{table}_quarantine"
    if path_exists(spark, rejected):
        quarantine = quarantine.exceptAll(spark.read.schema(quarantine.schema).parquet(rejected))
    quarantine.write.mode("append").parquet(rejected)
    return read_ingested(spark, out_dir, name)


def read_ingested(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    schema = output_schema(name)
    return spark.read.schema(schema).parquet(f"{out_dir}/{name}").select(*[f.name for f in schema.fields])


def read_raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Raw input files with the schema stored in the files, for validation."""
    return spark.read.parquet(table_path(data_dir, name, spark))
