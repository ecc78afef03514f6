"""Named jobs for the close of the first quarter of 2025.

Each function takes a Spark session and the folder holding the input tables
and returns the job's result as a DataFrame. They fix the parameters of the
quarter-close run: the run date (``AS_OF``, the first day after the
quarter), the default metric weights, and the dashboard's filter state.
Jobs that keep state (the incremental cost table, user directory, budget
table) write it under a fresh folder of the session's shared checkpoint
folder and return what they stored.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costsplit.functions.dates import utc_midnight
from costsplit.functions.weights import DEFAULT_WEIGHTS
from costsplit.operators import (
    allocation,
    analytics,
    budgets,
    clusters,
    directory,
    invoices,
    prepare,
    pricing,
    quality,
    reports,
    statements,
    what_if,
)
from costsplit.plans import active_users, catalog, daily, dashboard, deliveries
from costsplit.plans.store import CostStore
from costsplit.session import new_work_dir
from costsplit.sources import ingest as ingest_mod
from costsplit.sources.readers import (
    INPUT_NAMES,
    path_exists,
    read_allocation_inputs,
    read_input,
    read_named_inputs,
    read_optional_input,
    table_path,
)
from costsplit.sources.schemas import BUDGET, COST_AGG_DAY_COLUMNS, USER_INFO

# Run date of the quarter close: the day after the last allocated day.
AS_OF = dt.date(2025, 4, 1)
# Stored checkpoint used by the incremental slices.
CHECKPOINT = dt.date(2025, 2, 28)
# Run date of the mid-March forecast.
FORECAST_AS_OF = dt.date(2025, 3, 16)
# First day the backfill allocates from.
BACKFILL_START = dt.date(2025, 1, 1)
# Metric weights under discussion for the next quarter.
PROPOSED_WEIGHTS = {"total_duration_ms": 0.5, "total_task_duration_ms": 0.5}
# Months shown as pivot columns.
PIVOT_MONTHS = [dt.date(2025, 1, 1), dt.date(2025, 2, 1), dt.date(2025, 3, 1)]
# Dashboard filter state: department, cloud and February.
DASHBOARD_FILTERS = {
    "department": "Data Platform",
    "cloud": "AZURE",
    "date_from": dt.date(2025, 2, 1),
    "date_to": dt.date(2025, 2, 28),
}
# Active filters when the filter choices are listed.
FACET_FILTERS = {"cloud": "AZURE", "date_from": dt.date(2025, 2, 1), "date_to": dt.date(2025, 2, 28)}

WEIGHTS = DEFAULT_WEIGHTS


# Shared building blocks.


def _inputs(spark: SparkSession, data_dir: str):
    return read_allocation_inputs(spark, data_dir)


def _prepared(spark: SparkSession, data_dir: str, after=None) -> DataFrame:
    return prepare.history_prepared(read_input(spark, data_dir, "query_history"), AS_OF, after)


def _costs(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF, after: dt.date | None = None) -> DataFrame:
    """The cost rows of the days after ``after`` (all when None) and before ``as_of``.

    A day's allocation depends only on that day's rows, so jobs that need
    only some days ask for just those and the date bounds reach the scans.
    """
    return allocation.cost_agg_day(_inputs(spark, data_dir), as_of, WEIGHTS, after=after)


def _user_info(spark: SparkSession, data_dir: str) -> DataFrame:
    info, _, _ = directory.user_directory(
        read_input(spark, data_dir, "account_users"), read_input(spark, data_dir, "directory_export")
    )
    return info


def _budget(spark: SparkSession, data_dir: str) -> DataFrame:
    valid, _, _ = budgets.validate_plan(read_input(spark, data_dir, "budget_plan"))
    return valid


def _detail(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF, after: dt.date | None = None) -> DataFrame:
    return reports.cost_detail(_costs(spark, data_dir, as_of, after), _user_info(spark, data_dir))


def _report(spark: SparkSession, data_dir: str) -> DataFrame:
    spend = budgets.department_monthly_spend(_costs(spark, data_dir), _user_info(spark, data_dir))
    return budgets.budget_report(spend, budgets.budget_intervals(_budget(spark, data_dir), AS_OF))


def _current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Budget report rows of the alert month, allocating only that month's days."""
    month = budgets.alert_month(AS_OF)
    costs = _costs(spark, data_dir, after=month - dt.timedelta(days=1))
    spend = budgets.department_monthly_spend(costs, _user_info(spark, data_dir))
    report = budgets.budget_report(spend, budgets.budget_intervals(_budget(spark, data_dir), AS_OF))
    return budgets.budget_current_month(report, AS_OF)


def _replace_table(spark: SparkSession, df: DataFrame, path: str, schema) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return spark.read.schema(schema).parquet(path)


# Allocation.


def cost_agg_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily cost per user, warehouse-day pool, cloud and currency."""
    return _costs(spark, data_dir)


def user_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    shares = allocation.user_shares(_prepared(spark, data_dir), WEIGHTS)
    return shares.select(
        "account_id", "workspace_id", "warehouse_id", "billing_date", "user_name", "user_id",
        "user_score", "pool_score", "dbu_contribution_percent",
    )


def usage_allocated(spark: SparkSession, data_dir: str) -> DataFrame:
    return allocation.usage_allocated(_inputs(spark, data_dir), AS_OF, WEIGHTS)


def pool_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return allocation.pool_reconciliation(_inputs(spark, data_dir), AS_OF, WEIGHTS)


def latest_billing_date(spark: SparkSession, data_dir: str) -> DataFrame:
    costs = allocation.cost_agg_day(_inputs(spark, data_dir), AS_OF, WEIGHTS, after=CHECKPOINT)
    return daily.latest_billing_date(costs)


def cluster_infra_chargeback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infrastructure cost of all-purpose and job clusters per user, cluster and day."""
    history, infra = read_input(spark, data_dir, "query_history"), read_optional_input(spark, data_dir, "cloud_infra_cost")
    return clusters.cluster_costs(history, infra, AS_OF, WEIGHTS)


def weight_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each user would have paid per month under the proposed weights."""
    return what_if.weight_change_impact(_inputs(spark, data_dir), AS_OF, WEIGHTS, PROPOSED_WEIGHTS)


def cost_center_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the monthly invoices per cost centre, which add up to the whole bill; raises when they don't."""
    members, _, _ = directory.user_directory(
        read_input(spark, data_dir, "account_users"),
        read_input(spark, data_dir, "directory_export"),
        "cost_center",
        directory.COST_CENTER_ATTRIBUTE,
    )
    priced, infra = allocation.bill_inputs(_inputs(spark, data_dir), AS_OF)
    bill = invoices.monthly_bill(priced, infra)
    lines = invoices.cost_center_invoices(_costs(spark, data_dir), directory.entity_members(members, "cost_center", "cost_center"), bill)
    path = f"{new_work_dir(spark, 'invoices')}/cost_center_invoices"
    lines.write.parquet(path)
    stored = spark.read.schema(lines.schema).parquet(path)
    invoices.check_totals(stored, bill)
    return stored


# Incremental load.


def daily_chargeback_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """First run of the daily job into an empty cost table; returns the stored table."""
    store = CostStore(spark, new_work_dir(spark, "chargeback"))
    daily.run_daily(store, _inputs(spark, data_dir), AS_OF, WEIGHTS)
    return store.read_costs()


def backfill_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill an empty cost table one run date at a time up to the quarter close."""
    store = CostStore(spark, new_work_dir(spark, "backfill"))
    daily.backfill(store, _inputs(spark, data_dir), BACKFILL_START, AS_OF, WEIGHTS)
    return store.read_costs()


def catalog_chargeback_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two runs of the daily job, a month apart, on catalog tables by name; returns the named cost table."""
    root = new_work_dir(spark, "catalog")
    database = "chargeback_" + root[-32:]
    store = catalog.open_store(spark, database, root)
    names = {name: f"`{database}`.`{name}`" for name in INPUT_NAMES}
    for name, qualified in names.items():
        location = table_path(data_dir, name, spark).replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(f"CREATE TABLE {qualified} USING parquet LOCATION '{location}'")
    for as_of in (CHECKPOINT + dt.timedelta(days=1), AS_OF):
        daily.run_daily(store, read_named_inputs(spark, names), as_of, WEIGHTS)
    return spark.table(store.table_name).select(*COST_AGG_DAY_COLUMNS)


def _deliver(spark: SparkSession, data_dir: str, store: CostStore) -> Iterator[list[dt.date]]:
    """Load the first two months, then everything; yields the days allocated after each delivery."""
    everything = {name: ingest_mod.read_raw(spark, data_dir, name) for name in deliveries.DELIVERED}
    first_day = CHECKPOINT + dt.timedelta(days=1)
    early = {
        name: rows.where(F.col("update_time") < F.lit(utc_midnight(first_day)) if name == "query_history" else F.col("usage_date") < F.lit(first_day))
        for name, rows in everything.items()
    }
    prices = read_input(spark, data_dir, "list_prices")
    for delivery, as_of in ((early, first_day), (everything, AS_OF)):
        deliveries.load(spark, delivery, store.root)
        yield deliveries.allocate_changed_days(store, prices, store.root, as_of, WEIGHTS)


def chargeback_from_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the first two months, then everything, and allocate after each delivery; returns the stored costs."""
    store = CostStore(spark, new_work_dir(spark, "deliveries"))
    for _ in _deliver(spark, data_dir, store):
        pass
    return store.read_costs()


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the dashboard's stored monthly totals current after each of two deliveries; returns them."""
    board = dashboard.Dashboard(CostStore(spark, new_work_dir(spark, "dashboard")))
    for _ in _deliver(spark, data_dir, board.store):
        board.refresh(_user_info(spark, data_dir))
    return board.read()


def active_users_trailing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact number of users active in the last 7 and 28 days, per day and dashboard filter value, from stored bitmaps."""
    users = active_users.ActiveUsers(CostStore(spark, new_work_dir(spark, "active-users")))
    run = daily.run_daily(users.store, _inputs(spark, data_dir), AS_OF, WEIGHTS)
    users.refresh(_user_info(spark, data_dir), run.days_written)
    return users.trailing(AS_OF - dt.timedelta(days=1))


# Input preparation.


def query_history_prepared(spark: SparkSession, data_dir: str) -> DataFrame:
    return _prepared(spark, data_dir)


def history_since_checkpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    return _prepared(spark, data_dir, after=CHECKPOINT)


def usage_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare.usage_daily(read_input(spark, data_dir, "billing_usage"))


def infra_cost_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare.infra_cost_daily(read_optional_input(spark, data_dir, "cloud_infra_cost"))


def price_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    return pricing.price_calendar(read_input(spark, data_dir, "list_prices"), AS_OF)


def usage_priced(spark: SparkSession, data_dir: str) -> DataFrame:
    usage = prepare.usage_daily(read_input(spark, data_dir, "billing_usage"))
    calendar = pricing.price_calendar(read_input(spark, data_dir, "list_prices"), AS_OF)
    return pricing.usage_priced(usage, calendar)


def price_at_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each warehouse's daily bill by the day's price beside the one by the price at each record's start."""
    return pricing.price_at_use(read_input(spark, data_dir, "billing_usage"), read_input(spark, data_dir, "list_prices"), AS_OF)


def unpriced_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    usage = prepare.usage_daily(read_input(spark, data_dir, "billing_usage"))
    calendar = pricing.price_calendar(read_input(spark, data_dir, "list_prices"), AS_OF)
    return pricing.unpriced_usage(usage, calendar)


def price_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return pricing.price_overlaps(read_input(spark, data_dir, "list_prices"), AS_OF)


# Ingestion.


def _ingest(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    if name == "cloud_infra_cost" and not path_exists(spark, table_path(data_dir, name, spark)):
        raw = read_optional_input(spark, data_dir, name)
    else:
        raw = ingest_mod.read_raw(spark, data_dir, name)
    return ingest_mod.ingest(spark, raw, name, new_work_dir(spark, f"ingest-{name}"))


def query_history_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ingest(spark, data_dir, "query_history")


def billing_usage_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ingest(spark, data_dir, "billing_usage")


def cloud_infra_cost_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ingest(spark, data_dir, "cloud_infra_cost")


def history_duplicates_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.history_duplicates(prepare.with_billing_date(read_input(spark, data_dir, "query_history")))


# Directory.


def user_directory_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store ``user_info`` from the identity-provider exports."""
    info, quarantine, dropped = directory.user_directory(
        read_input(spark, data_dir, "account_users"), read_input(spark, data_dir, "directory_export")
    )
    root = new_work_dir(spark, "directory")
    quarantine.write.mode("overwrite").parquet(f"{root}/directory_quarantine")
    dropped.write.mode("overwrite").parquet(f"{root}/users_without_department")
    return _replace_table(spark, info, f"{root}/user_info", USER_INFO)


def user_directory_bootstrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a demo ``user_info`` for every user in the cost table."""
    info = directory.bootstrap_directory(_costs(spark, data_dir))
    return _replace_table(spark, info, f"{new_work_dir(spark, 'directory')}/user_info", USER_INFO)


def user_department_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return directory.department_history(
        read_input(spark, data_dir, "account_users"), read_input(spark, data_dir, "directory_export")
    )


def department_cost_by_membership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly costs of each department for the days on which its users belonged to it."""
    return directory.membership_costs(_costs(spark, data_dir), user_department_history(spark, data_dir))


# Budgets.


def budget_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the budget table with the validated finance plan."""
    valid, quarantine, duplicates = budgets.validate_plan(read_input(spark, data_dir, "budget_plan"))
    root = new_work_dir(spark, "budget")
    quarantine.write.mode("overwrite").parquet(f"{root}/budget_quarantine")
    duplicates.write.mode("overwrite").parquet(f"{root}/budget_duplicate_keys")
    return _replace_table(spark, valid, f"{root}/budget", BUDGET)


def budget_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    return budgets.budget_intervals(_budget(spark, data_dir), AS_OF)


def budget_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return budgets.budget_overlaps(budgets.budget_intervals(_budget(spark, data_dir), AS_OF))


def department_monthly_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    return budgets.department_monthly_spend(_costs(spark, data_dir), _user_info(spark, data_dir))


def budget_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return _report(spark, data_dir)


def budget_current_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return _current(spark, data_dir)


def budget_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return budgets.budget_alerts(_current(spark, data_dir))


def dbu_budget_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return budgets.violations(_current(spark, data_dir), "dbu_cost_over_budget")


def cloud_budget_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return budgets.violations(_current(spark, data_dir), "cloud_cost_over_budget")


def budget_first_breach_day(spark: SparkSession, data_dir: str) -> DataFrame:
    intervals = budgets.budget_intervals(_budget(spark, data_dir), AS_OF)
    return budgets.first_breach_days(_costs(spark, data_dir), _user_info(spark, data_dir), intervals)


# Dashboard.


def cost_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    return _detail(spark, data_dir)


def cost_detail_filtered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detail rows under the dashboard filters; only the filtered days are allocated."""
    first, last = DASHBOARD_FILTERS["date_from"], DASHBOARD_FILTERS["date_to"]
    as_of = min(AS_OF, last + dt.timedelta(days=1))
    detail = _detail(spark, data_dir, as_of, after=first - dt.timedelta(days=1))
    return reports.filtered_detail(detail, **DASHBOARD_FILTERS)


def monthly_cost_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.monthly_cost_by_department(_detail(spark, data_dir))


def monthly_cost_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.monthly_cost_by_user(_detail(spark, data_dir))


def cost_by_cloud(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.cost_by_cloud(_detail(spark, data_dir))


def total_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.total_cost(_detail(spark, data_dir))


def distinct_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.distinct_users(_detail(spark, data_dir))


def cost_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.cost_pivot(_detail(spark, data_dir), PIVOT_MONTHS)


def cost_grouping_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.cost_grouping_sets(_detail(spark, data_dir))


def filter_facets(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.filter_facets(_detail(spark, data_dir), **FACET_FILTERS)


def top_users_by_department_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_users(_detail(spark, data_dir), 5)


def department_month_over_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.month_over_month(reports.monthly_cost_by_department(_detail(spark, data_dir)))


def cost_by_workspace_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.cost_by_workspace_monthly(_costs(spark, data_dir))


def unmapped_user_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.unmapped_user_cost(_costs(spark, data_dir), _user_info(spark, data_dir))


def approx_distinct_users_by_department_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.approx_distinct_users(_detail(spark, data_dir))


# Audits and analytics.


def constraint_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.constraint_audit(_user_info(spark, data_dir), _costs(spark, data_dir), _budget(spark, data_dir))


def unbilled_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    usage = prepare.usage_daily(read_input(spark, data_dir, "billing_usage"))
    calendar = pricing.price_calendar(read_input(spark, data_dir, "list_prices"), AS_OF)
    return quality.unbilled_pools(_prepared(spark, data_dir), pricing.usage_priced(usage, calendar))


def missed_late_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.late_history(_prepared(spark, data_dir))


def late_history_recharge(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.late_history_recharge(_inputs(spark, data_dir), AS_OF, WEIGHTS)


def metrics_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    return statements.metrics_normalized(_prepared(spark, data_dir), WEIGHTS)


def query_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return statements.query_scores(_prepared(spark, data_dir), WEIGHTS)


def query_cost_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    priced, infra = allocation.bill_inputs(_inputs(spark, data_dir), AS_OF)
    return statements.statement_costs(_prepared(spark, data_dir), priced, infra, WEIGHTS)


def recurring_statement_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cost of all runs of statements that differ only in literals, spacing or letter case."""
    priced, infra = allocation.bill_inputs(_inputs(spark, data_dir), AS_OF)
    return statements.recurring_costs(_prepared(spark, data_dir), priced, infra, WEIGHTS)


def failed_query_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    priced, _ = allocation.bill_inputs(_inputs(spark, data_dir), AS_OF)
    return statements.failed_query_cost(_prepared(spark, data_dir), priced, WEIGHTS)


def approx_query_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.duration_quantiles(_prepared(spark, data_dir))


def approx_heavy_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.heavy_users(_prepared(spark, data_dir), 0.05)


def department_spend_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast from the month so far; only that month's days are allocated."""
    month = (FORECAST_AS_OF - dt.timedelta(days=1)).replace(day=1)
    detail = _detail(spark, data_dir, FORECAST_AS_OF, after=month - dt.timedelta(days=1))
    return analytics.spend_forecast(detail, FORECAST_AS_OF)


def cost_by_sku_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    usage = prepare.usage_daily(read_input(spark, data_dir, "billing_usage"))
    calendar = pricing.price_calendar(read_input(spark, data_dir, "list_prices"), AS_OF)
    return reports.cost_by_sku_monthly(pricing.usage_priced(usage, calendar))


def warehouse_utilisation_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    usage = prepare.usage_daily(read_input(spark, data_dir, "billing_usage"), before=AS_OF)
    return analytics.warehouse_utilisation(_prepared(spark, data_dir), usage)


def daily_cost_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.daily_cost_anomalies(_detail(spark, data_dir))

