"""Small row factories for hand-built inputs, typed by the declared schemas."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from costsplit.sources import schemas
from costsplit.sources.readers import Inputs

UTC = dt.timezone.utc
METRICS = [
    "total_duration_ms",
    "total_task_duration_ms",
    "waiting_for_compute_duration_ms",
    "waiting_at_capacity_duration_ms",
    "execution_duration_ms",
    "compilation_duration_ms",
    "result_fetch_duration_ms",
    "read_partitions",
    "pruned_files",
    "read_files",
    "read_rows",
    "produced_rows",
    "read_bytes",
]


def ts(y, m, d, hh=12, mm=0, ss=0) -> dt.datetime:
    return dt.datetime(y, m, d, hh, mm, ss, tzinfo=UTC)


def statement(account, workspace, warehouse, user, end, statement_id=None, status="FINISHED", user_id=None,
              compute="struct", **metrics):
    """One history row; ``compute`` None gives a NULL struct."""
    comp = None if compute is None else ("WAREHOUSE", None, warehouse)
    values = {m: None for m in METRICS}
    values.update(metrics)
    return (
        account, workspace, statement_id or f"s-{account}-{workspace}-{warehouse}-{user}-{end.isoformat()}",
        user, "session", status, comp, user_id or f"id-{user}", "SELECT 1", "SELECT", None, "app", "driver",
        end - dt.timedelta(seconds=5), end, end,
        *[values[m] for m in METRICS],
        None, None, None, None, False,
    )


def history(spark, rows):
    return spark.createDataFrame(rows, schemas.QUERY_HISTORY)


def usage_row(account, workspace, warehouse, day, quantity, sku="SQL", cloud="AZURE", unit="DBU", record=None,
              metadata="struct"):
    meta = None if metadata is None else (warehouse,)
    start = dt.datetime(day.year, day.month, day.day, 1, tzinfo=UTC)
    return (
        record or f"r-{account}-{workspace}-{warehouse}-{day}-{quantity}-{sku}", account, workspace, sku, cloud,
        start, start + dt.timedelta(hours=1), day, None, unit, Decimal(str(quantity)), meta,
    )


def usage(spark, rows):
    return spark.createDataFrame(rows, schemas.BILLING_USAGE)


def price_row(account, price, start, end=None, sku="SQL", cloud="AZURE", currency="EUR", unit="DBU"):
    return (account, cloud, sku, currency, unit, (Decimal(str(price)),), start, end)


def prices(spark, rows):
    return spark.createDataFrame(rows, schemas.LIST_PRICES)


def infra_row(account, workspace, warehouse, day, cost, cloud="AZURE", currency="EUR", record=None,
              metadata="struct"):
    meta = None if metadata is None else (None, warehouse, None)
    start = dt.datetime(day.year, day.month, day.day, 1, tzinfo=UTC)
    return (
        account, cloud, record or f"c-{account}-{workspace}-{warehouse}-{day}-{cost}", "cloud-acct", workspace,
        start, start + dt.timedelta(hours=1), day, Decimal(str(cost)), currency, meta,
    )


def infra(spark, rows):
    return spark.createDataFrame(rows, schemas.CLOUD_INFRA_COST)


def inputs(spark, hist, use, price, cost) -> Inputs:
    return Inputs(history(spark, hist), usage(spark, use), prices(spark, price), infra(spark, cost))
