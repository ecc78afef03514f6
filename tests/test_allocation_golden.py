"""Hand-built allocation cases: pool isolation, unbilled pools, NULL and zero metrics, splits."""

import datetime as dt
from decimal import Decimal

from costsplit.operators.allocation import cost_agg_day
from tests.factories import infra_row, inputs, price_row, statement, ts, usage_row

D = Decimal
JAN1 = ts(2024, 1, 1, 0)
AS_OF = dt.date(2024, 2, 1)


def _by_key(df):
    return {
        (r.account_id, r.workspace_id, r.warehouse_id, r.billing_date.day, r.user_name): (
            r.dbu_contribution_percent, r.dbu, r.dbu_cost, r.cloud_cost,
        )
        for r in df.collect()
    }


def _day(d):
    return dt.date(2024, 1, d)


def test_pools_are_isolated_and_unbilled_pools_dropped(spark):
    m = {"total_duration_ms": 50, "total_task_duration_ms": 250}
    hist = [
        statement("1", "1", "1", "user1", ts(2024, 1, 24, 10), **m),
        statement("1", "1", "1", "user1", ts(2024, 1, 24, 11), **m),
        statement("1", "1", "1", "user1", ts(2024, 1, 25, 10), **m),
        statement("1", "1", "1", "user2", ts(2024, 1, 25, 11), **m),
        statement("1", "1", "1", "user1", ts(2024, 1, 25, 12)),
        statement("1", "1", "2", "user1", ts(2024, 1, 25, 10), **m),
        statement("1", "2", "1", "user1", ts(2024, 1, 25, 10), **m),
        statement("2", "1", "1", "user1", ts(2024, 1, 25, 10), **m),
        statement("x", "1", "1", "user1", ts(2024, 1, 25, 10), **m),
        statement("1", "x", "1", "user1", ts(2024, 1, 25, 10), **m),
        statement("1", "1", "x", "user1", ts(2024, 1, 25, 10), **m),
        statement("1", "1", "1", "user1", ts(2024, 1, 30, 10), **m),
        statement("1", "1", "1", "user1", ts(2024, 1, 26, 10)),
        statement("1", "1", "1", "user1", ts(2024, 1, 27, 10), total_duration_ms=0, total_task_duration_ms=0),
    ]
    use = [
        usage_row("1", "1", "1", _day(24), 100),
        usage_row("1", "1", "1", _day(25), 100),
        usage_row("1", "1", "2", _day(25), 100),
        usage_row("1", "2", "1", _day(25), 100),
        usage_row("2", "1", "1", _day(25), 100),
        usage_row("1", "1", "1", _day(26), 100),
        usage_row("1", "1", "1", _day(27), 100),
    ]
    price = [price_row("1", "0.50", JAN1), price_row("2", "1.00", JAN1)]
    cost = [
        infra_row("1", "1", "1", _day(24), 40, record="a"),
        infra_row("1", "1", "1", _day(24), 40, record="b"),
        infra_row("1", "1", "1", _day(25), 60),
        infra_row("1", "1", "2", _day(25), 60),
        infra_row("1", "2", "1", _day(25), 60),
        infra_row("2", "1", "1", _day(25), 60),
    ]
    weights = {"total_duration_ms": 0.5, "total_task_duration_ms": 0.5}
    got = _by_key(cost_agg_day(inputs(spark, hist, use, price, cost), AS_OF, weights))
    full = (D("100"), D("100.00"), D("50.00"), D("80.00"))
    assert got == {
        ("1", "1", "1", 24, "user1"): full,
        ("1", "1", "1", 25, "user1"): (D("50"), D("50.00"), D("25.00"), D("30.00")),
        ("1", "1", "1", 25, "user2"): (D("50"), D("50.00"), D("25.00"), D("30.00")),
        ("1", "1", "2", 25, "user1"): (D("100"), D("100.00"), D("50.00"), D("60.00")),
        ("1", "2", "1", 25, "user1"): (D("100"), D("100.00"), D("50.00"), D("60.00")),
        ("2", "1", "1", 25, "user1"): (D("100"), D("100.00"), D("100.00"), D("60.00")),
        ("1", "1", "1", 26, "user1"): (D("0"), D("0.00"), D("0.00"), None),
        ("1", "1", "1", 27, "user1"): (D("0"), D("0.00"), D("0.00"), None),
    }


def test_zero_share_user_and_missing_infra(spark):
    hist = [
        statement("1", "1", "1", "user1", ts(2024, 1, 25, 10), total_duration_ms=50),
        statement("1", "1", "1", "user2", ts(2024, 1, 25, 11), total_duration_ms=0),
        statement("1", "1", "1", "user1", ts(2024, 1, 26, 10), total_duration_ms=5000),
    ]
    use = [usage_row("1", "1", "1", _day(25), 80), usage_row("1", "1", "1", _day(26), 90)]
    cost = [infra_row("1", "1", "1", _day(25), 90)]
    got = _by_key(cost_agg_day(inputs(spark, hist, use, [price_row("1", "0.50", JAN1)], cost), AS_OF,
                               {"total_duration_ms": 1.0}))
    assert got == {
        ("1", "1", "1", 25, "user1"): (D("100"), D("80.00"), D("40.00"), D("90.00")),
        ("1", "1", "1", 25, "user2"): (D("0"), D("0.00"), D("0.00"), D("0.00")),
        ("1", "1", "1", 26, "user1"): (D("100"), D("90.00"), D("45.00"), None),
    }


def test_ten_ninety_split_with_empty_infra(spark):
    hist = [
        statement("1", "1", "1", "user1", ts(2024, 1, 25, 10), total_duration_ms=10),
        statement("1", "1", "1", "user2", ts(2024, 1, 25, 11), total_duration_ms=90),
    ]
    use = [usage_row("1", "1", "1", _day(25), 100)]
    got = _by_key(cost_agg_day(inputs(spark, hist, use, [price_row("1", "0.50", JAN1)], []), AS_OF,
                               {"total_duration_ms": 1.0}))
    assert got == {
        ("1", "1", "1", 25, "user1"): (D("10"), D("10.00"), D("5.00"), None),
        ("1", "1", "1", 25, "user2"): (D("90"), D("90.00"), D("45.00"), None),
    }


def test_rounding_is_half_away_from_zero_and_independent(spark):
    # Two equal users split 0.0100 DBU at 1.50: each share is exactly half a
    # cent of DBU (rounds up to 0.01) and 0.0075 of cost (rounds to 0.01, not
    # the 0.02 that pricing the rounded quantity would give).
    hist = [statement("1", "1", "1", f"u{i}", ts(2024, 1, 25, 10 + i), total_duration_ms=1) for i in range(2)]
    use = [usage_row("1", "1", "1", _day(25), "0.0100")]
    got = _by_key(cost_agg_day(inputs(spark, hist, use, [price_row("1", "1.50", JAN1)], []), AS_OF,
                               {"total_duration_ms": 1.0}))
    assert len(got) == 2
    for pct, dbu, dbu_cost, cloud in got.values():
        assert pct == D("50")
        assert dbu == D("0.01") and dbu_cost == D("0.01") and cloud is None


def test_thirds_round_percent_to_twelve_places(spark):
    hist = [statement("1", "1", "1", f"u{i}", ts(2024, 1, 25, 10 + i), total_duration_ms=1) for i in range(3)]
    use = [usage_row("1", "1", "1", _day(25), "0.0150")]
    got = _by_key(cost_agg_day(inputs(spark, hist, use, [price_row("1", "1.00", JAN1)], []), AS_OF,
                               {"total_duration_ms": 1.0}))
    assert {v[0] for v in got.values()} == {D("33.33333333333300")}
    assert {v[1] for v in got.values()} == {D("0.00")}


def test_two_skus_and_two_currencies_are_priced_before_summing(spark):
    hist = [statement("1", "1", "1", "user1", ts(2024, 1, 25, 10), total_duration_ms=10)]
    use = [
        usage_row("1", "1", "1", _day(25), 10, sku="A"),
        usage_row("1", "1", "1", _day(25), 20, sku="B"),
    ]
    price = [
        price_row("1", "1.00", JAN1, sku="A"),
        price_row("1", "2.00", JAN1, sku="B"),
        price_row("1", "3.00", JAN1, sku="B", currency="USD"),
    ]
    cost = [infra_row("1", "1", "1", _day(25), 5), infra_row("1", "1", "1", _day(25), 7, currency="USD")]
    rows = cost_agg_day(inputs(spark, hist, use, price, cost), AS_OF, {"total_duration_ms": 1.0}).collect()
    got = {r.currency_code: (r.dbu, r.dbu_cost, r.cloud_cost) for r in rows}
    assert got == {"EUR": (D("30.00"), D("50.00"), D("5.00")), "USD": (D("20.00"), D("60.00"), D("7.00"))}
