"""Reference SQL: independent DuckDB statements of what the named jobs return.

Each ``<name>.sql`` file beside the operator code states one result over the
raw input tables (``query_history``, ``billing_usage``, ...). A file may use
other results by name; ``DEPENDS`` lists them, and ``reference_sql`` inlines
them as common table expressions, so every assembled statement runs on the
input tables alone. The tests run these statements in DuckDB and compare
them with the Spark jobs.
"""

from __future__ import annotations

from pathlib import Path

DELIVERED = ["query_history", "billing_usage", "cloud_infra_cost"]
SQL_DIR = Path(__file__).parent / "operators"

# Results each statement refers to by name. Names that are not keys here
# (``statement_costs``) are helpers used only as dependencies.
DEPENDS: dict[str, list[str]] = {
    "user_shares": [],
    "usage_allocated": ["cost_agg_day"],
    "latest_billing_date": ["cost_agg_day"],
    "daily_chargeback_run": ["cost_agg_day"],
    "backfill_by_day": ["cost_agg_day"],
    "chargeback_reprocess": ["cost_agg_day"],
    "chargeback_restart": ["cost_agg_day"],
    "streaming_chargeback": ["cost_agg_day"],
    "user_directory_bootstrap": ["cost_agg_day"],
    "budget_load": [],
    "budget_intervals": ["budget_load"],
    "budget_overlaps": ["budget_load", "budget_intervals"],
    "department_monthly_spend": ["cost_agg_day", "user_directory_load"],
    "budget_report": ["cost_agg_day", "user_directory_load", "department_monthly_spend", "budget_load", "budget_intervals"],
    "budget_current_month": [
        "cost_agg_day", "user_directory_load", "department_monthly_spend", "budget_load", "budget_intervals", "budget_report",
    ],
    "budget_alerts": [
        "cost_agg_day", "user_directory_load", "department_monthly_spend", "budget_load", "budget_intervals", "budget_report",
        "budget_current_month",
    ],
    "streaming_budget_alerts": [
        "cost_agg_day", "user_directory_load", "department_monthly_spend", "budget_load", "budget_intervals", "budget_report",
        "budget_current_month", "budget_alerts",
    ],
    "dbu_budget_violations": [
        "cost_agg_day", "user_directory_load", "department_monthly_spend", "budget_load", "budget_intervals", "budget_report",
        "budget_current_month",
    ],
    "cloud_budget_violations": [
        "cost_agg_day", "user_directory_load", "department_monthly_spend", "budget_load", "budget_intervals", "budget_report",
        "budget_current_month",
    ],
    "budget_first_breach_day": [
        "cost_agg_day", "user_directory_load", "department_monthly_spend", "budget_load", "budget_intervals", "budget_report",
    ],
    "cost_detail": ["cost_agg_day", "user_directory_load"],
    "cost_detail_filtered": ["cost_agg_day", "user_directory_load", "cost_detail"],
    "monthly_cost_by_department": ["cost_agg_day", "user_directory_load", "cost_detail"],
    "monthly_cost_by_user": ["cost_agg_day", "user_directory_load", "cost_detail"],
    "cost_by_cloud": ["cost_agg_day", "user_directory_load", "cost_detail"],
    "total_cost": ["cost_agg_day", "user_directory_load", "cost_detail"],
    "distinct_users": ["cost_agg_day", "user_directory_load", "cost_detail"],
    "cost_pivot": ["cost_agg_day", "user_directory_load", "cost_detail"],
    "cost_grouping_sets": ["cost_agg_day", "user_directory_load", "cost_detail"],
    "filter_facets": ["cost_agg_day", "user_directory_load", "cost_detail"],
    "top_users_by_department_month": ["cost_agg_day", "user_directory_load", "cost_detail"],
    "department_month_over_month": ["cost_agg_day", "user_directory_load", "cost_detail", "monthly_cost_by_department"],
    "cost_by_workspace_monthly": ["cost_agg_day"],
    "unmapped_user_cost": ["cost_agg_day", "user_directory_load"],
    "constraint_audit": ["cost_agg_day", "user_directory_load", "budget_load"],
    "query_history_prepared": [],
    "history_since_checkpoint": [],
    "query_history_ingest": [],
    "streaming_history_ingest": [],
    "billing_usage_ingest": [],
    "cloud_infra_cost_ingest": [],
    "usage_daily": [],
    "streaming_usage_daily": [],
    "infra_cost_daily": [],
    "price_calendar": [],
    "usage_priced": ["price_calendar"],
    "unpriced_usage": ["price_calendar"],
    "price_overlaps": [],
    "unbilled_queries": ["price_calendar", "usage_priced"],
    "pool_reconciliation": ["cost_agg_day", "price_calendar"],
    "metrics_normalized": [],
    "query_scores": ["metrics_normalized"],
    "user_department_history": [],
    "history_duplicates_report": [],
    "cost_agg_day": [],
    "user_directory_load": [],
    "query_cost_detail": ["price_calendar", "statement_costs"],
    "failed_query_cost": ["price_calendar", "statement_costs"],
    "approx_heavy_users": [],
    "department_spend_forecast": ["cost_agg_day", "user_directory_load", "cost_detail"],
    "missed_late_history": [],
    "cost_by_sku_monthly": ["price_calendar", "usage_priced"],
    "warehouse_utilisation_daily": [],
    "price_at_use": ["price_calendar"],
    "department_cost_by_membership": ["cost_agg_day", "user_department_history"],
    "active_users_trailing": ["cost_agg_day", "user_directory_load", "cost_detail"],
    "recurring_statement_cost": ["price_calendar", "statement_costs"],
}

# Results from inputs in which rows equal in every column count once.
DISTINCT_INPUTS = {
    "dashboard_refresh": ["cost_agg_day", "user_directory_load", "cost_detail"],
    "chargeback_from_deliveries": ["cost_agg_day"],
}

# Results that are the same rows as another one.
SAME_AS: dict[str, str] = {
    "daily_chargeback_run": "cost_agg_day",
    "backfill_by_day": "cost_agg_day",
    "chargeback_reprocess": "cost_agg_day",
    "chargeback_restart": "cost_agg_day",
    "streaming_chargeback": "cost_agg_day",
    "chargeback_from_deliveries": "cost_agg_day",
    "streaming_budget_alerts": "budget_alerts",
    "streaming_history_ingest": "query_history_ingest",
    "streaming_usage_daily": "usage_daily",
}


def _text(name: str) -> str:
    """The statement of ``name`` without its leading comment lines."""
    lines = (SQL_DIR / f"{name}.sql").read_text().strip().rstrip(";").splitlines()
    while lines and lines[0].lstrip().startswith("--"):
        lines.pop(0)
    return "\n".join(lines)


def assemble(name: str) -> str:
    """The statement for ``name`` with every result it uses inlined as a CTE."""
    body_name = SAME_AS.get(name, name)
    deps = DISTINCT_INPUTS.get(name) or DEPENDS.get(body_name, [])
    body = _text(body_name)
    if not deps:
        return body
    once = [f"{table} AS (SELECT DISTINCT * FROM main.{table})" for table in DELIVERED if name in DISTINCT_INPUTS]
    ctes = ",\n".join([*once, *[f"{dep} AS (\n{_text(dep)}\n)" for dep in deps]])
    if body[:5].upper() == "WITH ":
        return f"WITH {ctes},\n{body[5:]}"
    return f"WITH {ctes}\n{body}"


def reference_sql() -> dict[str, str]:
    """Every available reference statement, by job name."""
    out = {}
    for name in DEPENDS | DISTINCT_INPUTS:
        body_name = SAME_AS.get(name, name)
        if (SQL_DIR / f"{body_name}.sql").exists():
            out[name] = assemble(name)
    return out
