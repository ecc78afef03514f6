"""Approximate and free-form jobs checked against brute-force versions computed in Python."""

import datetime as dt
import math
import statistics
from collections import defaultdict

import pytest

from costsplit.operators import analytics, reports
from costsplit.plans import quarter_close as qc


@pytest.fixture(scope="module")
def detail(spark, sf001):
    return qc.cost_detail(spark, sf001).cache()


def test_duration_quantiles_are_within_rank_tolerance(spark, sf001):
    prepared = qc.query_history_prepared(spark, sf001).where("warehouse_id IS NOT NULL")
    groups = defaultdict(list)
    for r in prepared.select("warehouse_id", "billing_date", "total_duration_ms").collect():
        groups[(r.warehouse_id, r.billing_date)].append(r.total_duration_ms)
    out = qc.approx_query_duration_quantiles(spark, sf001).collect()
    assert len(out) == len(groups)
    for r in out:
        values = sorted(v for v in groups[(r.warehouse_id, r.billing_date)] if v is not None)
        assert r.statements == len(values)
        if not values:
            assert r.p50 is None and r.p90 is None and r.p99 is None
            continue
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * len(values))
            positions = [i + 1 for i, v in enumerate(values) if v == got]
            assert positions, (got, values)
            assert min(abs(p - target) for p in positions) <= 0.01 * len(values) + 1e-9


def test_distinct_users_estimate_is_within_tolerance(detail):
    exact = defaultdict(set)
    for r in detail.select("department", "billing_date", "currency_code", "user_name").collect():
        exact[(r.department, r.billing_date.replace(day=1), r.currency_code)].add(r.user_name)
    out = reports.approx_distinct_users(detail).collect()
    assert {(r.department, r.month, r.currency_code) for r in out} == set(exact)
    for r in out:
        n = len(exact[(r.department, r.month, r.currency_code)])
        if n <= 100:
            assert r.approx_users == n
        else:
            assert abs(r.approx_users - n) <= math.ceil(0.05 * n)


def test_anomalies_match_a_direct_computation(detail):
    daily = defaultdict(float)
    for r in detail.collect():
        daily[(r.department, r.user_name, r.currency_code, r.billing_date)] += float(r.total_cost)
    by_user = defaultdict(dict)
    for (dep, user, cur, day), cost in daily.items():
        by_user[(dep, user, cur)][day] = cost
    expected = set()
    for key, days in by_user.items():
        first = min(days)
        for day, cost in days.items():
            span = min(28, (day - first).days)
            if span < 7:
                continue
            window = [days.get(day - dt.timedelta(days=k), 0.0) for k in range(1, span + 1)]
            mean = sum(window) / span
            std = math.sqrt(max(sum(v * v for v in window) / span - mean * mean, 0.0))
            z = math.inf if std == 0 else (cost - mean) / std
            if cost > 0 and cost >= 2 * mean and z >= 3:
                expected.add((*key, day))
    got = {(r.department, r.user_name, r.currency_code, r.billing_date)
           for r in analytics.daily_cost_anomalies(detail).collect()}
    assert got == expected


def test_statement_costs_add_up_to_user_rows(spark, sf001):
    per_user = defaultdict(float)
    for r in qc.query_cost_detail(spark, sf001).collect():
        per_user[(r.user_name, r.user_id, r.account_id, r.workspace_id, r.warehouse_id, r.billing_date,
                  r.cloud, r.currency_code)] += r.dbu_cost or 0.0
    for r in qc.cost_agg_day(spark, sf001).collect():
        key = (r.user_name, r.user_id, r.account_id, r.workspace_id, r.warehouse_id, r.billing_date, r.cloud,
               r.currency_code)
        assert abs(per_user[key] - float(r.dbu_cost)) <= 0.005 + 1e-9


def test_forecast_matches_least_squares(detail):
    march = defaultdict(lambda: [0.0] * 15)
    for r in detail.where("billing_date BETWEEN '2025-03-01' AND '2025-03-15'").collect():
        march[(r.department, r.currency_code)][r.billing_date.day - 1] += float(r.total_cost)
    out = {(r.department, r.currency_code): r for r in
           analytics.spend_forecast(detail, dt.date(2025, 3, 16)).collect()}
    assert set(out) == set(march)
    days = list(range(1, 16))
    for key, ys in march.items():
        slope, intercept = statistics.linear_regression(days, ys)
        forecast = sum(ys) + sum(intercept + slope * d for d in range(16, 32))
        assert out[key].slope == pytest.approx(slope, rel=1e-9, abs=1e-9)
        assert out[key].forecast_total == pytest.approx(forecast, rel=1e-9, abs=1e-6)


def test_late_history_recharge_moves_cost_within_pools(spark, sf001):
    rows = qc.late_history_recharge(spark, sf001).collect()
    assert rows
    per_pool = defaultdict(lambda: [0, 0, 0])
    for r in rows:
        key = (r.account_id, r.workspace_id, r.warehouse_id, r.billing_date, r.cloud, r.currency_code)
        per_pool[key][0] += r.charged_dbu_cost
        per_pool[key][1] += r.restated_dbu_cost
        per_pool[key][2] += 1
        assert r.dbu_cost_change == r.restated_dbu_cost - r.charged_dbu_cost
    late = {(r.account_id, r.workspace_id, r.warehouse_id, r.billing_date)
            for r in qc.missed_late_history(spark, sf001).collect()}
    assert {k[:4] for k in per_pool} <= late
    for charged, restated, users in per_pool.values():
        if charged != 0:
            assert abs(charged - restated) <= 0.01 * users
