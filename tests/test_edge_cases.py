"""Edge cases on hand-built rows: NULL prices, department history runs."""

import datetime as dt
from decimal import Decimal

from costsplit.operators import directory
from costsplit.operators.prepare import usage_daily
from costsplit.operators.pricing import price_calendar, usage_priced
from costsplit.sources import schemas
from tests.factories import price_row, prices, ts, usage, usage_row


def test_null_price_wins_its_days_and_leaves_cost_null(spark):
    rows = [price_row("a", "0.50", ts(2025, 1, 1, 0), ts(2025, 1, 2, 0))]
    rows.append(("a", "AZURE", "SQL", "EUR", "DBU", None, ts(2025, 1, 2, 0), None))
    calendar = price_calendar(prices(spark, rows), dt.date(2025, 1, 3))
    got = {r.billing_date.day: r.pricing for r in calendar.collect()}
    assert got == {1: Decimal("0.50"), 2: None, 3: None}
    priced = usage_priced(usage_daily(usage(spark, [usage_row("a", "w", "h", dt.date(2025, 1, 2), 4)])), calendar)
    assert [(r.pricing, r.usage_quantity_cost) for r in priced.collect()] == [(None, None)]


def _export(user, when, dept):
    # Directory payload made up for the test.
    value = "null" if dept is None else f'"{dept}"'
    return (user, when, f'{{"userPrincipalName": "{user}", "onPremisesExtensionAttributes": '
                        f'{{"extensionAttribute2": {value}}}}}')


def test_department_history_merges_runs_and_treats_empty_as_none(spark):
    users = spark.createDataFrame([("u@example.org", "1", "U", True)], schemas.ACCOUNT_USERS)
    exports = spark.createDataFrame([
        _export("u@example.org", ts(2025, 1, 1), "Sales"),
        _export("U@EXAMPLE.ORG", ts(2025, 1, 2), " Sales "),
        _export("u@example.org", ts(2025, 1, 3), None),
        _export("u@example.org", ts(2025, 1, 4), ""),
        _export("u@example.org", ts(2025, 1, 5), "Research"),
        _export("u@example.org", ts(2025, 1, 5), "Finance"),
    ], schemas.DIRECTORY_EXPORT)
    out = sorted(directory.department_history(users, exports).collect(), key=lambda r: r.valid_from)
    assert [(r.department, r.valid_from.day, r.valid_to.day if r.valid_to else None) for r in out] == [
        ("Sales", 1, 3), (None, 3, 5), ("Research", 5, None),
    ]


def test_salted_top_users_equal_a_direct_ranking_with_ties(spark):
    import random

    from costsplit.operators.reports import top_users

    rng = random.Random(7)
    rows = []
    for i in range(600):
        dept = rng.choice(["A", "B"])
        user = f"user{rng.randint(0, 150):03d}@example.org"
        rows.append((dept, dt.date(2025, 2, rng.randint(1, 28)), Decimal(rng.choice([1, 2, 5, 10])), user, "USD"))
    detail = spark.createDataFrame(
        rows, "department string, billing_date date, total_cost decimal(38,2), user_name string, currency_code string"
    )
    totals = {}
    for dept, _, cost, user, _ in rows:
        totals[(dept, user)] = totals.get((dept, user), Decimal(0)) + cost
    expected = {}
    for dept in ["A", "B"]:
        ranked = sorted(((u, c) for (d, u), c in totals.items() if d == dept), key=lambda x: (-x[1], x[0]))[:5]
        expected[dept] = [(i + 1, u, c) for i, (u, c) in enumerate(ranked)]
    got = {}
    for r in top_users(detail, 5, salt_buckets=4).collect():
        got.setdefault(r.department, []).append((r.rank, r.user_name, r.total_cost))
    assert {d: sorted(v) for d, v in got.items()} == expected


def test_first_breach_day_is_strict_and_ignores_null_cloud_cost(spark):
    from costsplit.operators import budgets
    from costsplit.sources.schemas import COST_AGG_DAY, USER_INFO

    def cost(day, dbu_cost, cloud_cost):
        return ("u", "1", "AZURE", day, "a", "h", "w", Decimal("1.00"), dbu_cost, cloud_cost, "USD", Decimal("100"))

    costs = spark.createDataFrame([
        cost(dt.date(2025, 3, 1), Decimal("5.00"), None),
        cost(dt.date(2025, 3, 2), Decimal("6.00"), Decimal("3.00")),
        cost(dt.date(2025, 3, 3), Decimal("1.00"), None),
        cost(dt.date(2025, 2, 1), Decimal("10.00"), Decimal("2.00")),
    ], COST_AGG_DAY)
    info = spark.createDataFrame([("u", "1", "U", "department", "A")], USER_INFO)
    plan = spark.createDataFrame(
        [("department", "A", Decimal("10.00"), Decimal("2.00"), "USD", dt.date(2025, 1, 1), None)], schemas.BUDGET_PLAN
    )
    intervals = budgets.budget_intervals(plan, dt.date(2025, 4, 1))
    got = {r.month.month: (r.first_dbu_breach, r.first_cloud_breach)
           for r in budgets.first_breach_days(costs, info, intervals).collect()}
    assert got == {2: (None, None), 3: (dt.date(2025, 3, 2), dt.date(2025, 3, 2))}
    repeated = budgets.first_breach_days(costs, info, intervals.union(intervals))
    assert repeated.count() == 4 and repeated.distinct().count() == 2
