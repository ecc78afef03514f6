"""Preparation of inputs: billing days, closed-day and checkpoint filters, daily sums, prices."""

import datetime as dt
from decimal import Decimal

import pytest

from costsplit.functions.weights import DEFAULT_WEIGHTS, validate_weights
from costsplit.operators.prepare import history_prepared, infra_cost_daily, usage_daily
from costsplit.operators.pricing import price_calendar, price_overlaps
from tests.factories import history, infra, infra_row, price_row, prices, statement, ts, usage, usage_row

DAY24 = dt.date(2024, 1, 24)


def test_history_is_flattened_and_future_rows_dropped(spark):
    rows = [
        statement("1", "1", "wh", "u", ts(2024, 1, 24, 23, 59, 59), total_task_duration_ms=5),
        statement("1", "1", "wh", "u", ts(3000, 1, 1)),
        statement("1", "1", "wh", "u", ts(3000, 1, 2), total_task_duration_ms=7),
    ]
    out = history_prepared(history(spark, rows), dt.date(2024, 1, 25)).collect()
    assert len(out) == 1
    assert out[0].billing_date == DAY24 and out[0].warehouse_id == "wh"
    assert "compute" not in out[0].asDict()


def test_statement_counts_on_the_day_it_ended(spark):
    rows = [statement("1", "1", "wh", "u", ts(2024, 1, 25, 0, 0, 1))]
    out = history_prepared(history(spark, rows), dt.date(2024, 2, 1)).collect()
    assert out[0].billing_date == dt.date(2024, 1, 25)


def test_checkpoint_day_is_excluded(spark):
    rows = [statement("1", "1", "wh", "u", ts(2024, 1, 24))]
    assert history_prepared(history(spark, rows), dt.date(2024, 2, 1), after=DAY24).count() == 0


def test_current_day_is_excluded(spark):
    rows = [statement("1", "1", "wh", "u", ts(2024, 1, 24))]
    assert history_prepared(history(spark, rows), DAY24).count() == 0


def test_null_compute_gives_null_warehouse(spark):
    rows = [statement("1", "1", "wh", "u", ts(2024, 1, 24), compute=None)]
    assert history_prepared(history(spark, rows), dt.date(2024, 2, 1)).first().warehouse_id is None


def test_prices_expand_to_days(spark):
    rows = [
        price_row("1", "0.55", ts(2024, 1, 1, 0), ts(2024, 1, 2, 23, 59, 59)),
        price_row("1", "0.60", ts(2024, 1, 3, 0)),
    ]
    got = {r.billing_date.day: r.pricing for r in price_calendar(prices(spark, rows), dt.date(2024, 1, 4)).collect()}
    assert got == {1: Decimal("0.55"), 2: Decimal("0.55"), 3: Decimal("0.60"), 4: Decimal("0.60")}


def test_latest_start_wins_boundary_and_midday_changes(spark):
    rows = [
        price_row("1", "0.50", ts(2024, 1, 1, 0), ts(2024, 1, 3, 0)),
        price_row("1", "0.70", ts(2024, 1, 3, 0), ts(2024, 1, 5, 12)),
        price_row("1", "0.90", ts(2024, 1, 5, 12)),
        price_row("1", "9.99", ts(2024, 1, 9, 0), ts(2024, 1, 8, 0)),
    ]
    got = {r.billing_date.day: r.pricing for r in price_calendar(prices(spark, rows), dt.date(2024, 1, 6)).collect()}
    assert got == {1: Decimal("0.50"), 2: Decimal("0.50"), 3: Decimal("0.70"), 4: Decimal("0.70"),
                   5: Decimal("0.90"), 6: Decimal("0.90")}


def test_price_overlaps_count_shared_days(spark):
    rows = [
        price_row("1", "0.50", ts(2024, 1, 1, 0), ts(2024, 1, 3, 0)),
        price_row("1", "0.70", ts(2024, 1, 3, 0)),
    ]
    out = price_overlaps(prices(spark, rows), dt.date(2024, 1, 10)).collect()
    assert [(r.first_start.day, r.second_start.day, r.overlap_days) for r in out] == [(1, 3, 1)]


def test_usage_sums_and_drops_non_warehouse_records(spark):
    rows = [
        usage_row("1", "1", "wh", DAY24, 50, record="a"),
        usage_row("1", "1", "wh", DAY24, 50, record="b"),
        usage_row("1", "1", "wh", DAY24, 7, record="c", metadata=None),
        usage_row("1", "1", None, DAY24, 9, record="d"),
    ]
    out = usage_daily(usage(spark, rows)).collect()
    assert [(r.warehouse_id, r.usage_quantity) for r in out] == [("wh", Decimal("100.0000"))]


def test_usage_retractions_subtract(spark):
    rows = [usage_row("1", "1", "wh", DAY24, 50, record="a"), usage_row("1", "1", "wh", DAY24, -20, record="b")]
    assert usage_daily(usage(spark, rows)).first().usage_quantity == Decimal("30.0000")


def test_usage_checkpoint_day_is_excluded(spark):
    rows = [usage_row("1", "1", "wh", DAY24, 50)]
    assert usage_daily(usage(spark, rows), after=DAY24).count() == 0


def test_infra_sums_and_drops_cluster_charges(spark):
    rows = [
        infra_row("1", "1", "wh", DAY24, 50, record="a"),
        infra_row("1", "1", "wh", DAY24, 50, record="b"),
        infra_row("1", "1", None, DAY24, 5, record="c"),
        infra_row("1", "1", "wh", DAY24, 6, record="d", metadata=None),
    ]
    out = infra_cost_daily(infra(spark, rows)).collect()
    assert [(r.warehouse_id, r.cost) for r in out] == [("wh", Decimal("100.00"))]


def test_infra_checkpoint_day_is_excluded(spark):
    rows = [infra_row("1", "1", "wh", DAY24, 50)]
    assert infra_cost_daily(infra(spark, rows), after=DAY24).count() == 0


def test_default_weights_validate():
    assert validate_weights(None) == DEFAULT_WEIGHTS
    assert abs(sum(DEFAULT_WEIGHTS.values()) - 1) < 1e-9


@pytest.mark.parametrize(
    "weights",
    [{}, {"a": -0.5, "b": 1.5}, {"a": 0.5}, {"a": "1"}, {"a": float("nan")}, {"": 1.0}, {"a": True}],
)
def test_bad_weights_are_rejected(weights):
    with pytest.raises(ValueError):
        validate_weights(weights)
