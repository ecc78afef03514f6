"""Every side-effect-free named job plans without Python evaluation or pairwise joins."""

import contextlib
import inspect
import io

import pytest

from costsplit.plans import quarter_close as qc

# Jobs that write tables when called; their plans are covered by other tests.
WRITERS = {
    "daily_chargeback_run",
    "backfill_by_day",
    "query_history_ingest",
    "billing_usage_ingest",
    "cloud_infra_cost_ingest",
    "user_directory_load",
    "user_directory_bootstrap",
    "budget_load",
    "cost_center_invoices",
    "catalog_chargeback_run",
    "chargeback_from_deliveries",
    "dashboard_refresh",
    "active_users_trailing",
}
JOBS = sorted(
    name
    for name, fn in inspect.getmembers(qc, inspect.isfunction)
    if not name.startswith("_") and fn.__module__ == qc.__name__ and name not in WRITERS
)
FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "CartesianProduct",
             "BroadcastNestedLoopJoin"]


def plan_of(job, spark, data_dir):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        job(spark, data_dir).explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", ["cost_agg_day", "failed_query_cost", "budget_first_breach_day", "constraint_audit",
                                  "department_month_over_month", "unbilled_queries"])
def test_history_is_scanned_once(spark, sf0001, name):
    plan = plan_of(getattr(qc, name), spark, sf0001)
    assert sum("Location:" in line and "query_history" in line for line in plan.splitlines()) == 1


@pytest.mark.parametrize("name", JOBS)
def test_plan_stays_in_the_jvm_without_pairwise_joins(spark, sf0001, name):
    plan = plan_of(getattr(qc, name), spark, sf0001)
    for op in FORBIDDEN:
        assert op not in plan, f"{name} plans {op}"
