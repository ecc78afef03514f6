"""Input preparation: billing days, closed-day and checkpoint filters, daily sums.

The filters are written on the raw timestamp or date columns with literal
bounds, so Spark pushes them into the Parquet scan (row-group statistics, and
partition pruning when the table is partitioned by day).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costsplit.functions.dates import as_date, day_after, utc_date, utc_midnight

HISTORY_DROP = ("compute", "billing_date")


def history_prepared(
    history: DataFrame,
    as_of: dt.date | str,
    after: dt.date | str | None = None,
) -> DataFrame:
    """Statements of closed days, each on the UTC day it ended.

    Keeps rows whose billing day (UTC date of ``end_time``) is strictly before
    ``as_of`` and, when ``after`` is given, strictly after it. Repeated rows
    and every status stay. ``compute`` is replaced by its ``warehouse_id``. A
    history stored by ``billing_date`` is read from the days asked for alone.
    """
    cond = F.col("end_time") < F.lit(utc_midnight(as_of))
    if after is not None:
        cond = cond & (F.col("end_time") >= F.lit(utc_midnight(day_after(after))))
    if "billing_date" in history.columns:
        cond = cond & date_bounds("billing_date", after, as_of)
    keep = [c for c in history.columns if c not in HISTORY_DROP]
    return history.where(cond).select(
        *keep,
        utc_date("end_time").alias("billing_date"),
        F.col("compute.warehouse_id").alias("warehouse_id"),
    )


def with_billing_date(history: DataFrame) -> DataFrame:
    """Every history row, unchanged, plus its billing day; no date filter."""
    return history.withColumn("billing_date", utc_date("end_time"))


def date_bounds(col: str, after, before) -> F.Column | None:
    cond = None
    if after is not None:
        cond = F.col(col) > F.lit(as_date(after))
    if before is not None:
        c = F.col(col) < F.lit(as_date(before))
        cond = c if cond is None else cond & c
    return cond


def usage_daily(
    billing: DataFrame,
    after: dt.date | str | None = None,
    before: dt.date | str | None = None,
) -> DataFrame:
    """Metered quantity per warehouse pool, SKU, cloud, unit and day.

    Records without a warehouse are dropped. Quantities, including
    retractions, are summed exactly as decimal(20,4).
    """
    b = billing
    cond = date_bounds("usage_date", after, before)
    if cond is not None:
        b = b.where(cond)
    return (
        b.where(F.col("usage_metadata.warehouse_id").isNotNull())
        .groupBy(
            "account_id",
            F.col("usage_metadata.warehouse_id").alias("warehouse_id"),
            "workspace_id",
            "sku_name",
            "cloud",
            "usage_unit",
            F.col("usage_date").alias("billing_date"),
        )
        .agg(F.sum("usage_quantity").cast("decimal(20,4)").alias("usage_quantity"))
    )


def infra_cost_daily(
    infra: DataFrame,
    after: dt.date | str | None = None,
    before: dt.date | str | None = None,
) -> DataFrame:
    """Provider cost per warehouse pool, cloud and currency, summed as decimal(38,2)."""
    c = infra
    cond = date_bounds("usage_date", after, before)
    if cond is not None:
        c = c.where(cond)
    return (
        c.where(F.col("usage_metadata.warehouse_id").isNotNull())
        .groupBy(
            "account_id",
            "cloud",
            F.col("usage_metadata.warehouse_id").alias("warehouse_id"),
            "workspace_id",
            F.col("usage_date").alias("billing_date"),
            "currency_code",
        )
        .agg(F.sum("cost").cast("decimal(38,2)").alias("cost"))
        .select("account_id", "cloud", "warehouse_id", "workspace_id", "billing_date", "cost", "currency_code")
    )
