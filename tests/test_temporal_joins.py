"""Prices by the hour and departments by the day, on hand-built rows; statement templates."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from costsplit.operators.directory import membership_costs
from costsplit.operators.pricing import price_at_use, price_periods
from costsplit.operators.statements import statement_template
from tests import factories as f

DAY = dt.date(2025, 1, 10)


def test_periods_follow_the_latest_start(spark):
    prices = f.prices(spark, [
        f.price_row("a", 1, f.ts(2025, 1, 1, 0), f.ts(2025, 1, 20, 0)),
        f.price_row("a", 2, f.ts(2025, 1, 10, 12), f.ts(2025, 1, 12, 0)),
        f.price_row("a", 3, f.ts(2025, 2, 1, 0)),
    ])
    found = [(r.period_start.day, r.period_end and r.period_end.day, int(r.pricing)) for r in price_periods(prices).orderBy("period_start").collect()]
    assert found == [(1, 10, 1), (10, 12, 2), (12, 20, 1), (1, None, 3)]


def test_midday_price_change(spark):
    """The later price wins the whole day, but only the hours from its start are used at it."""
    prices = f.prices(spark, [f.price_row("a", 1, f.ts(2025, 1, 1, 0), f.ts(2025, 1, 10, 1)), f.price_row("a", 3, f.ts(2025, 1, 10, 1)),
                              f.price_row("b", 5, f.ts(2025, 1, 10, 2))])
    usage = f.usage(spark, [f.usage_row("a", "w", "h", DAY, 2), f.usage_row("a", "w", "h", DAY, -1, record="back"),
                            f.usage_row("a", "w", "h", DAY - dt.timedelta(days=1), 4), f.usage_row("b", "w", "h", DAY, 1),
                            f.usage_row("a", "w", None, DAY, 9), f.usage_row("a", "w", "h", DAY, 9, unit="GB")])
    early = usage.withColumn("usage_start_time", F.when(F.col("record_id") == "back", F.col("usage_start_time") - F.expr("INTERVAL 1 SECOND")).otherwise(F.col("usage_start_time")))
    found = {(r.account_id, r.billing_date.day): (r.day_cost, r.use_cost, r.difference) for r in price_at_use(early, prices, "2025-04-01").collect()}
    assert found == {("a", 10): (3, 5, 2), ("a", 9): (4, 4, 0), ("b", 10): (5, 0, -5)}


def test_users_who_move_are_charged_to_each_department(spark):
    history = spark.createDataFrame([
        ("u", "A", f.ts(2025, 1, 5, 0), f.ts(2025, 1, 11, 0)),
        ("u", None, f.ts(2025, 1, 11, 0), f.ts(2025, 1, 12, 23, 59, 59)),
        ("u", "B", f.ts(2025, 1, 12, 23, 59, 59), None),
    ], "user_name string, department string, valid_from timestamp, valid_to timestamp")
    rows = [(user, dt.date(2025, 1, day), "EUR", Decimal(10**i), None) for i, (user, day) in enumerate([("u", 1), ("u", 10), ("u", 11), ("u", 12), ("x", 12)])]
    costs = spark.createDataFrame(rows, "user_name string, billing_date date, currency_code string, dbu_cost decimal(38,2), cloud_cost decimal(38,2)")
    found = {r.department: (int(r.dbu_cost), int(r.cloud_cost)) for r in membership_costs(costs, history).collect()}
    assert found == {"A": (11, 0), "": (10100, 0), "B": (1000, 0)}


def test_templates(spark):
    texts = {
        "SELECT 'it''s' , 12 FROM T1  WHERE x_1=3.5": "select ?? from t1 where x_1=?.?",  # a doubled quote ends one literal and starts the next
        " \n IN ( 1, 2 ,'a'\t, 'b\nc') ": "in ( ?)",
        "É = 'open": "É = 'open",
        "a1 1a _1 10": "a1 1a _1 ?",
        "?": "?", "": "", None: None,
    }
    frame = spark.createDataFrame([(t,) for t in texts], "t string")
    assert {r.t: r.x for r in frame.select("t", statement_template(F.col("t")).alias("x")).collect()} == texts
