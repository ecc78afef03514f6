"""Directory building and budget semantics on hand-built rows."""

import datetime as dt
from decimal import Decimal

from costsplit.operators import budgets, directory
from costsplit.sources import schemas
from tests.factories import ts

D = Decimal


def _users(spark, rows):
    return spark.createDataFrame(rows, schemas.ACCOUNT_USERS)


def _exports(spark, rows):
    return spark.createDataFrame(rows, schemas.DIRECTORY_EXPORT)


def _payload(upn, dept, attrs=True):
    # Directory payloads made up for the test.
    if not attrs:
        return f'{{"id": "x", "userPrincipalName": "{upn}", "onPremisesExtensionAttributes": null}}'
    value = "null" if dept is None else f'"{dept}"'
    return (f'{{"id": "x", "userPrincipalName": "{upn}", "displayName": "n", '
            f'"onPremisesExtensionAttributes": {{"extensionAttribute2": {value}}}}}')


def test_directory_takes_latest_export_and_cleans_values(spark):
    users = _users(spark, [
        ("a@example.org", "1", "  Ann Ä  ", True),
        ("b@example.org", "2", "Bob", False),
        ("c@example.org", "3", "Cy", True),
        ("d@example.org", "4", "Di", True),
        ("e@example.org", "5", "Ed", True),
    ])
    exports = _exports(spark, [
        ("1", ts(2025, 1, 1), _payload("A@Example.org ", "Old")),
        ("1", ts(2025, 2, 1), _payload(" a@example.ORG", "  Données Europe ")),
        ("2", ts(2025, 1, 1), _payload("b@example.org", "Sales")),
        ("2", ts(2025, 2, 1), _payload("b@example.org", None)),
        ("3", ts(2025, 1, 1), _payload("c@example.org", "B")),
        ("3", ts(2025, 1, 1), _payload("c@example.org", "A")),
        ("4", ts(2025, 1, 1), '{"userPrincipalName": "d@example.org", "onPremisesExt'),
        ("5", ts(2025, 1, 1), _payload("e@example.org", "", attrs=True)),
        ("9", ts(2025, 1, 1), _payload("nobody@example.org", "X")),
    ])
    info, quarantine, dropped = directory.user_directory(users, exports)
    got = {r.user_name: (r.user_id, r.display_name, r.organizational_entity_value) for r in info.collect()}
    assert got == {"a@example.org": ("1", "Ann Ä", "Données Europe"), "c@example.org": ("3", "Cy", "B")}
    assert quarantine.count() == 1
    assert {r.user_name for r in dropped.collect()} == {"b@example.org", "e@example.org"}


def test_bootstrap_is_stable_and_uses_three_departments(spark):
    costs = spark.createDataFrame(
        [(f"user{i}@example.org", str(i)) for i in range(300)] + [("user1@example.org", "0")],
        "user_name string, user_id string",
    )
    info = directory.bootstrap_directory(costs)
    rows = info.collect()
    assert len(rows) == 300
    values = [r.organizational_entity_value for r in rows]
    assert set(values) == {"R&D", "FE", "PS"}
    assert all(60 < values.count(v) < 140 for v in set(values))
    assert {r.user_name: r.user_id for r in rows}["user1@example.org"] == "0"
    again = {r.user_name: r.organizational_entity_value for r in directory.bootstrap_directory(costs.repartition(7)).collect()}
    assert again == {r.user_name: r.organizational_entity_value for r in rows}


def _plan(spark, rows):
    return spark.createDataFrame(rows, schemas.BUDGET_PLAN)


def test_plan_validation_quarantines_and_reports_duplicates(spark):
    plan = _plan(spark, [
        ("department", "A", D("10.00"), D("1.00"), "USD", dt.date(2025, 1, 1), None),
        ("department", "A", D("20.00"), D("1.00"), "EUR", dt.date(2025, 1, 1), None),
        ("department", "B", None, D("1.00"), "USD", dt.date(2025, 1, 1), None),
        ("department", "C", D("1.00"), D("1.00"), "USD", dt.date(2025, 2, 1), dt.date(2025, 1, 1)),
    ])
    valid, quarantine, duplicates = budgets.validate_plan(plan)
    assert valid.count() == 2
    assert sorted(r.reason for r in quarantine.collect()) == ["end date before start date", "missing dbu_cost_limit"]
    assert [(r.organizational_entity_value, r.rows) for r in duplicates.collect()] == [("A", 2)]


def test_budget_report_semantics(spark):
    spend = spark.createDataFrame(
        [
            ("A", "USD", dt.date(2025, 1, 1), D("10.00"), None),
            ("A", "USD", dt.date(2025, 2, 1), D("10.00"), D("5.00")),
            ("A", "USD", dt.date(2025, 3, 1), D("10.01"), D("5.00")),
            ("B", "USD", dt.date(2025, 2, 1), D("1.00"), D("1.00")),
        ],
        "department string, currency_code string, month date, total_dbu_cost decimal(38,2), "
        "total_cloud_cost decimal(38,2)",
    )
    plan = _plan(spark, [
        ("department", "A", D("10.00"), D("4.00"), "USD", dt.date(2025, 1, 15), None),
        ("department", "A", D("5.00"), D("9.00"), "USD", dt.date(2025, 3, 1), dt.date(2025, 3, 31)),
        ("cost_center", "A", D("0.00"), D("0.00"), "USD", dt.date(2025, 1, 1), None),
    ])
    intervals = budgets.budget_intervals(plan, dt.date(2025, 4, 1))
    report = budgets.budget_report(spend, intervals).collect()
    got = [(r.month.month, r.dbu_cost_limit, r.dbu_cost_over_budget, r.cloud_cost_over_budget) for r in report]
    assert sorted(got) == [
        (2, D("10.00"), False, True),
        (3, D("5.00"), True, False),
        (3, D("10.00"), True, True),
    ]
    current = budgets.budget_current_month(budgets.budget_report(spend, intervals), dt.date(2025, 4, 1))
    alerts = {r.alert: (r.violations, r.triggered) for r in budgets.budget_alerts(current).collect()}
    assert alerts == {"dbu_cost": (2, True), "cloud_cost": (1, True)}
    overlaps = budgets.budget_overlaps(intervals).collect()
    assert [(r.first_start, r.second_start, r.overlap_days) for r in overlaps] == [
        (dt.date(2025, 1, 15), dt.date(2025, 3, 1), 31)
    ]


def test_alert_month_is_month_of_previous_day():
    assert budgets.alert_month(dt.date(2025, 4, 1)) == dt.date(2025, 3, 1)
    assert budgets.alert_month(dt.date(2025, 4, 2)) == dt.date(2025, 4, 1)
