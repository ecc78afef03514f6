"""Analytical views: duration quantiles, heavy users, forecasts and cost anomalies."""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from costsplit.functions.dates import as_date, month_start
from costsplit.operators.allocation import counted_statements

QUANTILES = [0.5, 0.9, 0.99]


def duration_quantiles(prepared: DataFrame, accuracy: int = 1_000) -> DataFrame:
    """Approximate p50, p90 and p99 of statement duration per warehouse and day.

    ``percentile_approx`` keeps a mergeable summary per group, so a hot
    warehouse-day is combined on the map side; with ``accuracy`` 1,000 the
    rank error is at most 0.1% of the group while each summary stays small.
    """
    stmts = counted_statements(prepared)
    q = F.percentile_approx("total_duration_ms", QUANTILES, accuracy)
    agg = stmts.groupBy("warehouse_id", "billing_date").agg(
        F.count("total_duration_ms").cast("bigint").alias("statements"), q.alias("q")
    )
    return agg.select(
        "warehouse_id",
        "billing_date",
        "statements",
        *[F.col("q")[i].cast("bigint").alias(name) for i, name in enumerate(["p50", "p90", "p99"])],
    )


def heavy_users(prepared: DataFrame, min_share: float = 0.05) -> DataFrame:
    """Users running at least ``min_share`` of a warehouse's statements in a month.

    Statements are counted per user with map-side partial aggregation; the
    warehouse-month total is then a window over those counts, whose
    partitions hold one row per user, so the history is scanned once and no
    partition grows with the number of statements. The shares are exact.
    """
    stmts = counted_statements(prepared).select(
        "warehouse_id", month_start("billing_date").alias("month"), "executed_by"
    )
    per_user = stmts.groupBy("warehouse_id", "month", "executed_by").agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy("warehouse_id", "month"))
    shares = per_user.select("warehouse_id", "month", "executed_by", (F.col("n") / total).alias("share"))
    return shares.where(F.col("share") >= F.lit(min_share))


def spend_forecast(detail: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Month-end cost forecast per department and currency from a least-squares line.

    The month is that of the day before ``as_of``; days 1..D (D = that day)
    are fitted with y = a + b * d, a day without cost counting as 0, and the
    remaining days of the month are predicted by the line.
    """
    last = as_date(as_of) - dt.timedelta(days=1)
    first = last.replace(day=1)
    n = last.day
    days_in_month = calendar.monthrange(last.year, last.month)[1]
    sum_d = n * (n + 1) / 2.0
    sum_d2 = n * (n + 1) * (2 * n + 1) / 6.0
    rest = list(range(n + 1, days_in_month + 1))
    rest_count = float(len(rest))
    rest_sum = float(sum(rest))
    in_month = detail.where((F.col("billing_date") >= F.lit(first)) & (F.col("billing_date") <= F.lit(last)))
    daily = in_month.groupBy("department", "currency_code", F.dayofmonth("billing_date").alias("d")).agg(
        F.sum("total_cost").alias("y")
    )
    sums = daily.groupBy("department", "currency_code").agg(
        F.sum("y").cast("decimal(38,2)").alias("month_to_date"),
        F.sum(F.col("y").cast("double")).alias("sy"),
        F.sum(F.col("y").cast("double") * F.col("d")).alias("sdy"),
    )
    denom = n * sum_d2 - sum_d * sum_d
    slope = (F.lit(float(n)) * F.col("sdy") - F.lit(sum_d) * F.col("sy")) / F.lit(denom) if denom else F.lit(0.0)
    fitted = sums.withColumn("slope", slope)
    intercept = (F.col("sy") - F.col("slope") * F.lit(sum_d)) / F.lit(float(n))
    return fitted.select(
        "department",
        "currency_code",
        "month_to_date",
        "slope",
        (
            F.col("month_to_date").cast("double")
            + intercept * F.lit(rest_count)
            + F.col("slope") * F.lit(rest_sum)
        ).alias("forecast_total"),
    )


def daily_cost_anomalies(
    detail: DataFrame,
    lookback_days: int = 28,
    min_history_days: int = 7,
    z_threshold: float = 3.0,
    min_ratio: float = 2.0,
) -> DataFrame:
    """Days on which a user's cost jumps far above their own recent level.

    For each user, currency and day with cost, the baseline is the mean and
    standard deviation of that user's daily totals over the preceding
    ``lookback_days`` calendar days (days without cost count as 0). A day is
    flagged when it has at least ``min_history_days`` days of history, its
    cost exceeds the mean by ``z_threshold`` deviations and is at least
    ``min_ratio`` times the mean. The window is per user, so its size is
    bounded by the number of days.
    """
    daily = detail.groupBy("department", "user_name", "currency_code", "billing_date").agg(
        F.sum("total_cost").alias("daily_cost")
    )
    day_num = F.unix_date("billing_date").cast("long")
    w = (
        Window.partitionBy("department", "user_name", "currency_code")
        .orderBy(day_num)
        .rangeBetween(-lookback_days, -1)
    )
    first_w = Window.partitionBy("department", "user_name", "currency_code")
    c = F.col("daily_cost").cast("double")
    stats = daily.select(
        "*",
        F.sum(c).over(w).alias("s1"),
        F.sum(c * c).over(w).alias("s2"),
        F.min(day_num).over(first_w).alias("first_day"),
    )
    span = F.least(F.lit(lookback_days), day_num - F.col("first_day"))
    mean = F.coalesce(F.col("s1"), F.lit(0.0)) / span
    var = F.greatest(F.coalesce(F.col("s2"), F.lit(0.0)) / span - mean * mean, F.lit(0.0))
    scored = stats.select(
        "department",
        "user_name",
        "currency_code",
        "billing_date",
        "daily_cost",
        span.cast("int").alias("history_days"),
        F.when(span > 0, mean).alias("baseline_mean"),
        F.when(span > 0, F.sqrt(var)).alias("baseline_stddev"),
    )
    z = F.try_divide(F.col("daily_cost").cast("double") - F.col("baseline_mean"), F.col("baseline_stddev"))
    flagged = scored.withColumn("z_score", z).where(
        (F.col("history_days") >= min_history_days)
        & (F.col("daily_cost").cast("double") >= F.lit(min_ratio) * F.col("baseline_mean"))
        & (F.col("daily_cost") > 0)
        & (F.coalesce(F.col("z_score"), F.lit(float("inf"))) >= z_threshold)
    )
    return flagged


def warehouse_utilisation(prepared: DataFrame, usage_daily: DataFrame, unit: str = "DBU") -> DataFrame:
    """Billed quantity beside the work statements did, per warehouse-day pool.

    One row per pool that was billed in ``unit`` or ran counted statements:
    billed quantity, statements, summed task time in hours and billed
    quantity per task hour (NULL without task time). Pools billed while
    running little or nothing stand out. Both sides are aggregated per pool
    before the full outer join.
    """
    pool = ["account_id", "workspace_id", "warehouse_id", "billing_date"]
    billed = (
        usage_daily.where(F.col("usage_unit") == unit)
        .groupBy(*pool)
        .agg(F.sum("usage_quantity").cast("decimal(30,4)").alias("billed_quantity"))
    )
    work = counted_statements(prepared).groupBy(*pool).agg(
        F.count(F.lit(1)).cast("bigint").alias("statements"),
        (F.coalesce(F.sum("total_task_duration_ms"), F.lit(0)) / F.lit(3_600_000.0)).alias("task_hours"),
    )
    joined = billed.join(work, pool, "full_outer")
    hours = F.coalesce(F.col("task_hours"), F.lit(0.0))
    return joined.select(
        *pool,
        F.coalesce(F.col("billed_quantity"), F.lit(0).cast("decimal(30,4)")).alias("billed_quantity"),
        F.coalesce(F.col("statements"), F.lit(0).cast("bigint")).alias("statements"),
        hours.alias("task_hours"),
        F.when(hours > 0, F.col("billed_quantity").cast("double") / hours).alias("quantity_per_task_hour"),
    )

