"""Regression tests for specific semantic choices."""

import datetime as dt
from collections import Counter
from decimal import Decimal

from pyspark.sql import functions as F

from costsplit.operators import allocation, reports
from costsplit.plans import daily
from costsplit.plans.store import CostStore
from costsplit.session import new_work_dir
from costsplit.sources.readers import read_allocation_inputs

AS_OF = dt.date(2025, 4, 1)


def test_account_filter_applies_to_account_only(spark):
    detail = spark.createDataFrame(
        [("D", dt.date(2025, 2, 3), Decimal("1.00"), "acct", "acct", "ws", "AZURE", "u", "USD"),
         ("D", dt.date(2025, 2, 3), Decimal("2.00"), "other", "acct", "ws", "AZURE", "u", "USD")],
        "department string, billing_date date, total_cost decimal(38,2), account_id string, warehouse_id string, "
        "workspace_id string, cloud string, user_name string, currency_code string",
    )
    out = reports.filtered_detail(detail, account_id="acct").collect()
    assert [r.total_cost for r in out] == [Decimal("1.00")]


def test_retried_first_run_does_not_duplicate_rows(spark, sf001):
    inputs = read_allocation_inputs(spark, sf001)
    expected = Counter(map(tuple, allocation.cost_agg_day(inputs, AS_OF).collect()))
    store = CostStore(spark, new_work_dir(spark, "test-retry"))
    daily.run_daily(store, inputs, AS_OF)
    # The checkpoint of the first run is lost, as if the run stopped just before saving it.
    retry = CostStore(spark, store.root)
    empty_checkpoint = spark.createDataFrame([], "last_processed_date date")
    for copy in (retry.checkpoint_path, retry.next_checkpoint_path):
        empty_checkpoint.write.mode("overwrite").parquet(copy)
    assert retry.read_checkpoint() is None
    daily.run_daily(retry, inputs, AS_OF)
    assert Counter(map(tuple, retry.read_costs().collect())) == expected
    assert retry.read_checkpoint() == dt.date(2025, 3, 31)


def test_all_zero_metric_pool_allocates_nothing_without_error(spark, sf001):
    inputs = read_allocation_inputs(spark, sf001)
    zero = inputs.query_history.withColumn("total_task_duration_ms", F.lit(0).cast("bigint")).withColumn(
        "execution_duration_ms", F.lit(0).cast("bigint")).withColumn("compilation_duration_ms", F.lit(None).cast("bigint"))
    rows = allocation.cost_agg_day(
        type(inputs)(zero, inputs.billing_usage, inputs.list_prices, inputs.cloud_infra_cost), AS_OF
    ).collect()
    assert rows and all(r.dbu_contribution_percent == 0 and r.dbu == 0 and r.dbu_cost == 0 for r in rows)
