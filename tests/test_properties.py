"""Properties of the allocation on the sf0.01 tables and plan checks."""

import datetime as dt
import contextlib
import io
from collections import Counter, defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from costsplit.operators import allocation, prepare, statements
from costsplit.plans import daily
from costsplit.plans.store import CostStore
from costsplit.session import new_work_dir
from costsplit.sources.readers import Inputs, read_allocation_inputs

AS_OF = dt.date(2025, 4, 1)
POOL = ["account_id", "workspace_id", "warehouse_id", "billing_date"]


@pytest.fixture(scope="module")
def inputs(spark, sf001):
    return read_allocation_inputs(spark, sf001)


@pytest.fixture(scope="module")
def costs(inputs):
    return allocation.cost_agg_day(inputs, AS_OF).collect()


def test_pool_percents_total_100_or_0(costs):
    totals = defaultdict(Decimal)
    for r in costs:
        totals[(r.account_id, r.workspace_id, r.warehouse_id, r.billing_date, r.cloud, r.currency_code)] += (
            r.dbu_contribution_percent
        )
    for total in totals.values():
        assert total == 0 or abs(total - 100) < Decimal("1e-9")


def test_allocated_money_is_within_half_a_cent_per_user(spark, inputs, costs):
    priced, _ = allocation.bill_inputs(inputs, AS_OF)
    bills = {
        tuple(r[:6]): r.amount
        for r in allocation.pool_bill(priced).select(*POOL, "cloud", "currency_code", "amount").collect()
    }
    per_pool = defaultdict(lambda: [Decimal(0), 0, Decimal(0)])
    for r in costs:
        key = (r.account_id, r.workspace_id, r.warehouse_id, r.billing_date, r.cloud, r.currency_code)
        per_pool[key][0] += r.dbu_cost
        per_pool[key][1] += 1
        per_pool[key][2] += r.dbu_contribution_percent
    for key, (allocated, users, pct) in per_pool.items():
        if pct == 0:
            assert allocated == 0
            continue
        assert abs(allocated - bills[key]) <= Decimal("0.005") * users + Decimal("1e-6")


def test_aggregate_first_matches_per_statement_scores(spark, inputs, costs):
    prepared = prepare.history_prepared(inputs.query_history, AS_OF)
    scores = statements.query_scores(prepared).where(F.col("warehouse_id").isNotNull())
    user = scores.groupBy(*POOL, "executed_by", "executed_by_user_id").agg(F.sum("score").alias("u"))
    pool = scores.groupBy(*POOL).agg(F.sum("score").alias("p"))
    brute = {
        (r.account_id, r.workspace_id, r.warehouse_id, r.billing_date, r.executed_by, r.executed_by_user_id):
            (0.0 if r.p == 0 else 100.0 * r.u / r.p)
        for r in user.join(pool, POOL).collect()
    }
    for r in costs:
        expected = brute[(r.account_id, r.workspace_id, r.warehouse_id, r.billing_date, r.user_name, r.user_id)]
        assert abs(float(r.dbu_contribution_percent) - expected) < 1e-9


def test_partitioning_does_not_change_the_result(spark, inputs, costs):
    shuffled = Inputs(
        inputs.query_history.repartition(13),
        inputs.billing_usage.repartition(5),
        inputs.list_prices.repartition(3),
        inputs.cloud_infra_cost.repartition(7),
    )
    again = allocation.cost_agg_day(shuffled, AS_OF).collect()
    assert Counter(map(tuple, again)) == Counter(map(tuple, costs))


def test_two_incremental_runs_equal_one_full_run(spark, inputs, costs):
    store = CostStore(spark, new_work_dir(spark, "test-incremental"))
    first = daily.run_daily(store, inputs, dt.date(2025, 2, 15))
    second = daily.run_daily(store, inputs, AS_OF)
    assert first.checkpoint_after == dt.date(2025, 2, 14)
    assert second.checkpoint_before == dt.date(2025, 2, 14) and second.checkpoint_after == dt.date(2025, 3, 31)
    assert Counter(map(tuple, store.read_costs().collect())) == Counter(map(tuple, costs))
    unchanged = daily.run_daily(store, inputs, AS_OF)
    assert unchanged.days_written == [] and store.read_checkpoint() == dt.date(2025, 3, 31)


def test_rewind_replaces_later_days_and_keeps_earlier_ones(spark, inputs, costs):
    store = CostStore(spark, new_work_dir(spark, "test-rewind"))
    daily.run_daily(store, inputs, AS_OF)
    daily.reprocess(store, inputs, AS_OF, dt.date(2025, 3, 20))
    assert Counter(map(tuple, store.read_costs().collect())) == Counter(map(tuple, costs))


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_plan_pushes_filters_and_stays_in_the_jvm(inputs):
    plan = _plan(allocation.cost_agg_day(inputs, AS_OF, after=dt.date(2025, 2, 28)))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "PushedFilters: [IsNotNull(end_time), LessThan(end_time,2025-04-01" in plan
    assert "GreaterThanOrEqual(end_time,2025-03-01" in plan
    assert plan.count("query_history") == 1
    assert "compute:struct<warehouse_id:string>" in plan


def test_results_do_not_depend_on_the_session_time_zone(spark, inputs, costs):
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        shifted = allocation.cost_agg_day(inputs, AS_OF).collect()
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        ahead = allocation.cost_agg_day(inputs, AS_OF).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert Counter(map(tuple, shifted)) == Counter(map(tuple, costs)) == Counter(map(tuple, ahead))
