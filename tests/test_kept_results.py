"""Results that are kept between runs: dashboard totals, active users, budget alerts."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from costsplit.operators.allocation import cost_agg_day
from costsplit.operators.reports import cost_detail
from costsplit.plans import quarter_close as qc
from costsplit.plans.active_users import ActiveUsers
from costsplit.plans.alert_log import AlertLog
from costsplit.plans.dashboard import Dashboard
from costsplit.plans.store import CostStore
from costsplit.sources.ingest import read_raw

D = dt.date


def test_active_users_under_any_filter(spark, sf0001, tmp_path):
    store, users = CostStore(spark, str(tmp_path)), qc._user_info(spark, sf0001)
    costs = cost_agg_day(qc._inputs(spark, sf0001), "2025-04-01").checkpoint()
    days = sorted(r[0] for r in costs.select("billing_date").distinct().collect())
    store.replace_days(costs, None, days)
    active = ActiveUsers(store)
    for part in (days[:30], days[30:], days[10:12]):  # later users get later numbers, and days can be repeated
        active.refresh(users, part)
    detail = cost_detail(costs, users).collect()
    rng = random.Random(1)
    for _ in range(4):
        some, (first, last) = rng.choice(detail), sorted(rng.sample(days, 2))
        filters = {c: some[c] for c in rng.sample(["department", "cloud", "warehouse_id", "account_id"], 2)}
        expected = {r.user_name for r in detail if first <= r.billing_date <= last and all(r[c] == v for c, v in filters.items())}
        assert active.count(first, last, **filters) == len(expected)
    assert active.count("2030-01-01", "2030-01-02") == 0


def test_many_new_users_get_numbers_of_their_own(spark, tmp_path):
    active = ActiveUsers(CostStore(spark, str(tmp_path)))
    for low, high in ((0, 10), (5, 40_000), (0, 40_005)):
        active._number(spark.range(low, high).select(F.col("id").cast("string").alias("user_name")))
    numbers = active.numbers()
    assert numbers.count() == numbers.select("number").distinct().count() == numbers.select("user_name").distinct().count() == 40_005
    assert numbers.where("number < 1").count() == 0
    assert numbers.select(F.bitmap_bucket_number("number")).distinct().count() <= 6


def test_alerts_are_raised_and_cleared_once(spark, tmp_path):
    log = AlertLog(spark, f"{tmp_path}/log")
    columns = "department string, month date, currency_code string, dbu_cost_over_budget boolean, cloud_cost_over_budget boolean"

    def run(date, *flags):
        log.update(spark.createDataFrame([("A", D(2025, 3, 1), "EUR", *f) for f in flags], columns), date)
        return [(r.run_date.day, r.alert, r.event) for r in log.read().orderBy("run_date", "alert", "number").collect()]

    assert run("2025-03-04", (False, None)) == []
    raised = run("2025-03-05", (False, None), (True, None))  # two budgets in force
    assert raised == [(5, "dbu_cost", "raised")] == run("2025-03-05", (True, False))
    both = run("2025-03-06", (False, True))
    assert both == [*raised, (6, "cloud_cost", "raised"), (6, "dbu_cost", "cleared")]
    assert run("2025-03-07") == [*both, (7, "cloud_cost", "cleared")]
    assert run("2025-03-08", (True, False))[-1] == (8, "dbu_cost", "raised")
