"""Streaming jobs on small hand-built arrivals, with a restart between them."""

import datetime as dt
import os
from dataclasses import replace
from decimal import Decimal
from pathlib import Path

from costsplit.operators.allocation import cost_agg_day
from costsplit.plans.store import CostStore
from costsplit.streaming.chargeback import LandingTables, start_chargeback
from costsplit.streaming.ingest import StreamPaths, read_history_output, start_history_ingest
from costsplit.streaming.usage import read_usage_totals, start_usage_daily
from tests.factories import history, infra_row, inputs, price_row, statement, ts, usage, usage_row

DAY = dt.date(2025, 1, 10)


def _arrive(df, folder, name):
    """Write ``df`` aside, then place its files in the arrival folder."""
    staged = Path(folder).parent / f"staged-{name}"
    df.coalesce(1).write.parquet(str(staged))
    Path(folder).mkdir(parents=True, exist_ok=True)
    for f in sorted(staged.glob("*.parquet")):
        os.replace(f, Path(folder) / f"{name}-{f.name}")


def _run(queries):
    for q in queries:
        q.awaitTermination()


def test_usage_totals_take_late_corrections_once(spark, tmp_path):
    paths = StreamPaths(str(tmp_path / "arriving"), str(tmp_path / "usage"), str(tmp_path / "ckpt"))
    first = usage(spark, [
        usage_row("a", "w", "wh", DAY, 10, record="1"),
        usage_row("a", "w", "wh", DAY + dt.timedelta(days=1), 5, record="2"),
    ])
    _arrive(first, paths.source, "batch1")
    _run([start_usage_daily(spark, paths)])
    late = usage(spark, [
        usage_row("a", "w", "wh", DAY, -10, record="3"),
        usage_row("a", "w", "wh", DAY, 4, record="4"),
    ])
    _arrive(late, paths.source, "batch2")
    _run([start_usage_daily(spark, paths)])
    _run([start_usage_daily(spark, paths)])
    got = {r.billing_date: r.usage_quantity for r in read_usage_totals(spark, paths.output).collect()}
    assert got == {DAY: Decimal("4.0000"), DAY + dt.timedelta(days=1): Decimal("5.0000")}


def test_history_ingest_drops_late_copies_and_quarantines(spark, tmp_path):
    paths = StreamPaths(str(tmp_path / "arriving"), str(tmp_path / "history"), str(tmp_path / "ckpt"))
    row = statement("a", "w", "wh", "u", ts(2025, 1, 10), statement_id="s1", total_task_duration_ms=5)
    other = statement("a", "w", "wh", "u", ts(2025, 1, 11), statement_id="s2")
    changed = statement("a", "w", "wh", "u", ts(2025, 1, 10), statement_id="s1", total_task_duration_ms=6)
    bad = list(statement("a", "w", "wh", "u", ts(2025, 1, 12), statement_id="s3"))
    bad[3] = None
    _arrive(history(spark, [row, other]), paths.source, "batch1")
    _run(start_history_ingest(spark, paths))
    _arrive(history(spark, [row, changed, tuple(bad)]), paths.source, "batch2")
    _run(start_history_ingest(spark, paths))
    out = read_history_output(spark, paths).collect()
    assert sorted((r.statement_id, r.total_task_duration_ms, r.billing_date.day) for r in out) == [
        ("s1", 5, 10), ("s1", 6, 10), ("s2", None, 11),
    ]
    quarantined = spark.read.parquet(paths.quarantine).collect()
    assert [r.reason for r in quarantined] == ["missing executed_by"]


def test_chargeback_restates_late_rows_without_keeping_batches(spark, tmp_path, monkeypatch):
    kept = []
    land = LandingTables.land

    def watched(self, batch, batch_id):
        kept.append(batch.storageLevel.useMemory or batch.storageLevel.useDisk)
        land(self, batch, batch_id)

    monkeypatch.setattr(LandingTables, "land", watched)
    early = inputs(spark, [statement("a", "w", "wh", "u", ts(2025, 1, 10), total_task_duration_ms=1)],
                   [usage_row("a", "w", "wh", DAY, 10)], [price_row("a", "0.5", ts(2024, 1, 1))], [infra_row("a", "w", "wh", DAY, 7)])
    late = history(spark, [statement("a", "w", "wh", "v", ts(2025, 1, 10), total_task_duration_ms=3)])
    sources = {n: str(tmp_path / n / "arriving") for n in ("query_history", "billing_usage", "cloud_infra_cost")}
    store = CostStore(spark, str(tmp_path / "store"))
    for n, folder in sources.items():
        _arrive(getattr(early, n), folder, "early")
    _run([start_chargeback(spark, sources, early.list_prices, store, str(tmp_path / "ckpt"), "2025-02-01")])
    _arrive(late, sources["query_history"], "late")
    _run([start_chargeback(spark, sources, early.list_prices, store, str(tmp_path / "ckpt"), "2025-02-01")])
    expected = cost_agg_day(replace(early, query_history=early.query_history.unionByName(late)), "2025-02-01")
    assert sorted(store.read_costs().collect()) == sorted(expected.collect())
    assert kept == [False, False]


def test_a_batch_names_its_files_and_each_is_landed_once(spark, tmp_path, monkeypatch):
    columns, land = [], LandingTables.land
    monkeypatch.setattr(LandingTables, "land", lambda self, batch, batch_id: (columns.append(batch.columns), land(self, batch, batch_id)))
    days = [DAY, dt.date(2025, 3, 1)]
    arriving = inputs(spark, [statement("a", "w", "wh", "u", ts(2025, d.month, d.day), total_task_duration_ms=1) for d in days],
                      [usage_row("a", "w", "wh", d, 10) for d in days], [price_row("a", "0.5", ts(2024, 1, 1))], [])
    sources = {n: str(tmp_path / n / "arriving") for n in ("query_history", "billing_usage", "cloud_infra_cost")}
    store = CostStore(spark, str(tmp_path / "store"))
    for part in ("first 5% [a]", "copy {b}"):  # rows that arrive again count again
        for n, folder in sources.items():
            _arrive(getattr(arriving, n), folder, part)
        _run([start_chargeback(spark, sources, arriving.list_prices, store, str(tmp_path / "ckpt"), "2025-02-01")])
    assert columns == [["source", "file"]] * 2
    assert [(r.billing_date, r.dbu) for r in store.read_costs().collect()] == [(DAY, Decimal("20.00"))]
    assert LandingTables(spark, f"{store.root}/landing", sources).read("query_history", days).count() == 4
