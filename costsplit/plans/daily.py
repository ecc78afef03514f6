"""The scheduled incremental allocation job and its operational variants.

One run reads the checkpoint (the last allocated day), allocates every closed
day after it, replaces those days in the cost table and advances the
checkpoint to the latest day written. Rewinding the checkpoint reprocesses
later days; rerunning after a failure converges because every step replaces
whole days and the checkpoint moves last.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costsplit.functions.dates import as_date
from costsplit.functions.weights import validate_weights
from costsplit.operators.allocation import cost_agg_day
from costsplit.operators.prepare import date_bounds, history_prepared, with_billing_date
from costsplit.plans.partitions import PartitionedTable
from costsplit.plans.restatement import StatementSums
from costsplit.plans.store import CostStore
from costsplit.session import new_work_dir, shared_dir
from costsplit.sources.readers import Inputs

# Columns of the statement history that an allocation reads besides the metrics.
HISTORY_NEEDED = ["account_id", "workspace_id", "executed_by", "executed_by_user_id", "compute", "end_time"]


@dataclass(frozen=True)
class RunResult:
    checkpoint_before: dt.date | None
    checkpoint_after: dt.date | None
    days_written: list[dt.date]


def latest_billing_date(costs: DataFrame) -> DataFrame:
    """One row with the greatest billing date of ``costs``; NULL when there are none."""
    return costs.agg(F.max("billing_date").alias("latest_billing_date"))


def run_daily(
    store: CostStore,
    inputs: Inputs,
    as_of: dt.date | str,
    weights: Mapping[str, float] | None = None,
    sums: StatementSums | None = None,
) -> RunResult:
    """Allocate the closed days after the stored checkpoint and store them.

    With ``sums``, the statements are first summed up and kept there, so that
    these days can be restated once their history has expired.

    The result is checkpointed to shared storage once, so the write and the
    list of days written read the same materialised rows instead of
    recomputing the allocation, and lineage stays short if an executor is
    lost.
    """
    shared_dir(store.spark)  # a local session without a checkpoint folder gets one
    after = store.read_checkpoint()
    if sums is None:
        costs = cost_agg_day(inputs, as_of, weights, after=after)
    else:
        summed = sums.replace(history_prepared(inputs.query_history, as_of, after), after)
        costs = sums.allocate(inputs, as_of, weights, after, summed)
    materialised = costs.checkpoint(eager=True)
    days = sorted(r[0] for r in materialised.select("billing_date").distinct().collect() if r[0] is not None)
    if not days:
        return RunResult(after, after, [])
    store.replace_days(materialised, after, days)
    store.save_checkpoint(days[-1])
    return RunResult(after, days[-1], days)


def reprocess(
    store: CostStore,
    inputs: Inputs,
    as_of: dt.date | str,
    rewind_to: dt.date | str,
    weights: Mapping[str, float] | None = None,
) -> RunResult:
    """Rewind the checkpoint to ``rewind_to`` and rerun, replacing every later day."""
    store.save_checkpoint(as_date(rewind_to))
    return run_daily(store, inputs, as_of, weights)


def _copy_by_day(folder: str, inputs: Inputs, metrics: Iterable[str], after: dt.date | None, before: dt.date) -> Inputs:
    """The rows that allocate the days between ``after`` and ``before``, in tables under ``folder`` partitioned by day."""
    spark = inputs.query_history.sparkSession
    history = with_billing_date(inputs.query_history.select(*HISTORY_NEEDED, *metrics))

    def copy(rows: DataFrame, name: str, day: str) -> DataFrame:
        table = PartitionedTable(spark, f"{folder}/{name}", rows.schema, day)
        table.add(rows.where(date_bounds(day, after, before)).hint("rebalance", day))
        return table.read()

    return Inputs(
        query_history=copy(history, "query_history", "billing_date"),
        billing_usage=copy(inputs.billing_usage, "billing_usage", "usage_date"),
        list_prices=inputs.list_prices,
        cloud_infra_cost=copy(inputs.cloud_infra_cost, "cloud_infra_cost", "usage_date"),
    )


def backfill(
    store: CostStore,
    inputs: Inputs,
    first_as_of: dt.date | str,
    last_as_of: dt.date | str,
    weights: Mapping[str, float] | None = None,
) -> list[RunResult]:
    """Run the daily job once per day, ``as_of`` from ``first_as_of`` to ``last_as_of``.

    Each step writes its day before the next starts, exactly as the
    scheduled job would have on those dates. The inputs are first copied once
    into tables partitioned by day, so that a step reads its own day and not
    everything; the copies are deleted at the end.
    """
    results = []
    day = as_date(first_as_of)
    end = as_date(last_as_of)
    folder = new_work_dir(store.spark, "backfill-inputs")
    try:
        by_day = _copy_by_day(folder, inputs, validate_weights(weights), store.read_checkpoint(), end)
        while day <= end:
            results.append(run_daily(store, by_day, day, weights))
            day += dt.timedelta(days=1)
    finally:
        context = store.spark.sparkContext
        path = context._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(context._jsc.hadoopConfiguration()).delete(path, True)
    return results
