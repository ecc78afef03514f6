"""Readers for the input tables.

Each input is a Parquet table (one file or a folder of files, possibly
partitioned) named after the table under a data folder. Reads use the
declared schema, so only the columns a plan needs are scanned and filters
on them reach the Parquet reader.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, fields

from pyspark.sql import DataFrame, SparkSession

from costsplit.sources import schemas


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists in the file system that Spark reads it from, with or without a scheme."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def table_path(data_dir: str, name: str, spark: SparkSession) -> str:
    """Location of table ``name`` under ``data_dir``: ``name.parquet`` or ``name/``."""
    base = data_dir.rstrip("/")
    single = f"{base}/{name}.parquet"
    folder = f"{base}/{name}"
    return folder if not path_exists(spark, single) and path_exists(spark, folder) else single


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read input table ``name`` with its declared schema."""
    return spark.read.schema(schemas.INPUTS[name]).parquet(table_path(data_dir, name, spark))


def read_optional_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Like ``read_input``, but a missing table gives an empty frame of the declared schema."""
    path = table_path(data_dir, name, spark)
    if not path_exists(spark, path):
        return spark.createDataFrame([], schemas.INPUTS[name])
    return read_input(spark, data_dir, name)


@dataclass(frozen=True)
class Inputs:
    """The raw inputs of one allocation, as lazily read DataFrames."""

    query_history: DataFrame
    billing_usage: DataFrame
    list_prices: DataFrame
    cloud_infra_cost: DataFrame


INPUT_NAMES = [f.name for f in fields(Inputs)]


def read_allocation_inputs(spark: SparkSession, data_dir: str) -> Inputs:
    return Inputs(
        query_history=read_input(spark, data_dir, "query_history"),
        billing_usage=read_input(spark, data_dir, "billing_usage"),
        list_prices=read_input(spark, data_dir, "list_prices"),
        cloud_infra_cost=read_optional_input(spark, data_dir, "cloud_infra_cost"),
    )


# Days by which loaded tables are partitioned; kept, so that reads of some days list only those.
STORED_DAYS = {"query_history": "billing_date"}


def read_named_inputs(spark: SparkSession, names: Mapping[str, str]) -> Inputs:
    """The inputs from catalog tables; ``names`` maps each input to its table's name.

    Columns are found by name, and further ones are left out. A table or column
    that doesn't exist raises Spark's ``AnalysisException`` here, before a job writes.
    """

    def read(name: str) -> DataFrame:
        found = spark.table(names[name])
        day = STORED_DAYS.get(name)
        return found.select(*[f.name for f in schemas.INPUTS[name]], *([day] if day in found.columns else []))

    return Inputs(**{f.name: read(f.name) for f in fields(Inputs)})
