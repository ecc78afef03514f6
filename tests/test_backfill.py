"""Filling the cost table day by day reads each day's inputs once."""

import contextlib
import datetime as dt
import io

from costsplit.operators.allocation import cost_agg_day
from costsplit.plans import daily
from costsplit.plans.store import CostStore
from costsplit.session import new_work_dir
from tests.factories import infra_row, inputs, price_row, statement, ts, usage_row

DAYS = [dt.date(2025, 1, d) for d in (3, 4, 6)]


def test_each_step_reads_only_its_own_days(spark, monkeypatch):
    given = inputs(
        spark,
        [statement("a", "w", "wh", u, ts(2025, 1, d.day), total_task_duration_ms=n) for d in DAYS for n, u in ((1, "u"), (3, "v"))],
        [usage_row("a", "w", "wh", d, d.day) for d in DAYS],
        [price_row("a", "0.5", ts(2024, 1, 1))],
        [infra_row("a", "w", "wh", d, 7) for d in DAYS],
    )
    plans = []
    run = daily.run_daily

    def watched(store, read, as_of, weights):
        out = io.StringIO()
        with contextlib.redirect_stdout(out):
            cost_agg_day(read, as_of, weights, after=as_of - dt.timedelta(days=2)).explain("formatted")
        plans.append(out.getvalue())
        return run(store, read, as_of, weights)

    monkeypatch.setattr(daily, "run_daily", watched)
    store = CostStore(spark, new_work_dir(spark, "backfill-test"))
    results = daily.backfill(store, given, dt.date(2025, 1, 4), dt.date(2025, 1, 7))
    assert [r.days_written for r in results] == [[DAYS[0]], [DAYS[1]], [], [DAYS[2]]]
    scans = [[line for line in p.splitlines() if line.startswith("PartitionFilters: [")] for p in plans]
    assert all(len(found) >= 3 and all("_date#" in line for line in found) for found in scans)
    expected = cost_agg_day(given, dt.date(2025, 1, 7))
    assert sorted(store.read_costs().collect()) == sorted(expected.collect())
