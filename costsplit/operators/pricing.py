"""Effective-dated list prices turned into a daily price calendar.

A price covers every UTC day from its start date to its end date, both
included; an open price runs to ``as_of``. Where prices overlap, the one that
started last wins the whole day. The calendar depends only on the price list
(a fixed, small table) and the run's date range, never on usage volume, so
Spark's adaptive planner can broadcast it into the usage join after measuring
it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from costsplit.functions.dates import as_date, utc_date

PRICE_KEY = ["account_id", "cloud", "sku_name", "currency_code", "usage_unit"]


def price_intervals(list_prices: DataFrame, as_of: dt.date | str) -> DataFrame:
    """One row per price with its covered days as ``start_date``..``end_date`` (inclusive)."""
    asof = F.lit(as_date(as_of))
    end = F.least(F.coalesce(utc_date("price_end_time"), asof), asof)
    return list_prices.select(
        *PRICE_KEY,
        F.col("pricing.default").alias("pricing"),
        "price_start_time",
        "price_end_time",
        utc_date("price_start_time").alias("start_date"),
        end.alias("end_date"),
    )


def price_calendar(
    list_prices: DataFrame,
    as_of: dt.date | str,
    first_day: dt.date | str | None = None,
) -> DataFrame:
    """One price per account, cloud, SKU, currency, unit and day up to ``as_of``.

    ``first_day`` clips the expansion to the days a run needs; it does not
    change any price.
    """
    iv = price_intervals(list_prices, as_of)
    start = F.col("start_date")
    if first_day is not None:
        start = F.greatest(start, F.lit(as_date(first_day)))
    days = (
        iv.withColumn("first", start)
        .where(F.col("first") <= F.col("end_date"))
        .select(
            *PRICE_KEY,
            F.explode(F.sequence("first", "end_date")).alias("billing_date"),
            F.struct("price_start_time", "pricing").alias("candidate"),
        )
    )
    return (
        days.groupBy(*PRICE_KEY, "billing_date")
        .agg(F.max("candidate").alias("winner"))
        .select(*PRICE_KEY, F.col("winner.pricing").alias("pricing"), "billing_date")
    )


def usage_priced(usage_daily: DataFrame, calendar: DataFrame, unit: str = "DBU") -> DataFrame:
    """Daily usage in ``unit`` per pool and SKU with its price and priced amount.

    Inner join on account, cloud, SKU and day: a SKU priced in two currencies
    gives two rows, usage without a price is dropped.
    """
    u = usage_daily.where(F.col("usage_unit") == unit).drop("usage_unit")
    c = calendar.where(F.col("usage_unit") == unit).drop("usage_unit")
    return u.join(c, ["account_id", "cloud", "sku_name", "billing_date"], "inner").select(
        "account_id",
        "warehouse_id",
        "workspace_id",
        "sku_name",
        "cloud",
        "billing_date",
        "currency_code",
        "usage_quantity",
        "pricing",
        (F.col("usage_quantity") * F.col("pricing")).alias("usage_quantity_cost"),
    )


def unpriced_usage(usage_daily: DataFrame, calendar: DataFrame, unit: str = "DBU") -> DataFrame:
    """Usage in ``unit`` that no price in any currency covers; the allocation drops it."""
    u = usage_daily.where(F.col("usage_unit") == unit)
    c = calendar.where(F.col("usage_unit") == unit).select("account_id", "cloud", "sku_name", "billing_date")
    return u.join(c, ["account_id", "cloud", "sku_name", "billing_date"], "left_anti").select(
        "account_id", "warehouse_id", "workspace_id", "sku_name", "cloud", "billing_date", "usage_quantity"
    )


def price_overlaps(list_prices: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Pairs of prices of one account, cloud, SKU, currency and unit covering a common day.

    A self-join on the price key with an interval-overlap condition; the
    price list is small and does not grow with usage.
    """
    iv = price_intervals(list_prices, as_of).where(F.col("start_date") <= F.col("end_date"))
    order = F.struct("price_start_time", "pricing", "price_end_time")
    a = iv.select(*PRICE_KEY, order.alias("a_ord"), F.col("start_date").alias("a_s"), F.col("end_date").alias("a_e"))
    b = iv.select(*PRICE_KEY, order.alias("b_ord"), F.col("start_date").alias("b_s"), F.col("end_date").alias("b_e"))
    pairs = a.join(b, PRICE_KEY, "inner").where(
        (F.col("a_ord") < F.col("b_ord")) & (F.col("a_s") <= F.col("b_e")) & (F.col("b_s") <= F.col("a_e"))
    )
    return pairs.select(
        *PRICE_KEY,
        F.col("a_ord.price_start_time").alias("first_start"),
        F.col("b_ord.price_start_time").alias("second_start"),
        (F.datediff(F.least("a_e", "b_e"), F.greatest("a_s", "b_s")) + 1).cast("int").alias("overlap_days"),
    )


def price_periods(list_prices: DataFrame) -> DataFrame:
    """List prices as periods that don't overlap: ``period_start`` (included) to ``period_end`` (excluded, NULL when open).

    Where several prices are in force, the one that started last gives the
    period's price. Only the price list, which is small, is compared with itself.
    """
    prices = list_prices.select(*PRICE_KEY, "price_start_time", "price_end_time", F.col("pricing.default").alias("pricing"))
    bounds = prices.select(*PRICE_KEY, F.explode(F.array("price_start_time", "price_end_time")).alias("period_start"))
    later = Window.partitionBy(*PRICE_KEY).orderBy("period_start")
    periods = bounds.where("period_start IS NOT NULL").distinct().withColumn("period_end", F.lead("period_start").over(later))
    start = F.col("period_start")
    in_force = (F.col("price_start_time") <= start) & (F.col("price_end_time").isNull() | (F.col("price_end_time") > start))
    return (
        periods.join(prices, PRICE_KEY)
        .where(in_force)
        .groupBy(*PRICE_KEY, "period_start", "period_end")
        .agg(F.max(F.struct("price_start_time", "pricing"))["pricing"].alias("pricing"))
    )


def price_at_use(billing_usage: DataFrame, list_prices: DataFrame, as_of: dt.date | str, unit: str = "DBU") -> DataFrame:
    """Each warehouse's daily bill by the day's price and by the price in force when each record started.

    A row appears when either way finds a price; a missing or NULL one adds 0.
    """
    keys = ["account_id", "workspace_id", "warehouse_id", "billing_date", "cloud", "currency_code"]
    record = ["account_id", "cloud", "sku_name"]
    usage = billing_usage.where(
        (F.col("usage_unit") == unit) & F.col("usage_metadata.warehouse_id").isNotNull() & (F.col("usage_date") < F.lit(as_date(as_of)))
    ).select(
        *record, "workspace_id", F.col("usage_metadata.warehouse_id").alias("warehouse_id"), F.col("usage_date").alias("billing_date"),
        "usage_start_time", "usage_quantity",
    )
    zero, amount = F.lit(0).cast("decimal(38,6)"), F.coalesce(F.col("usage_quantity") * F.col("pricing"), F.lit(0)).cast("decimal(38,6)")
    calendar = price_calendar(list_prices, as_of).where(F.col("usage_unit") == unit)
    by_day = usage.join(calendar, [*record, "billing_date"]).select(*keys, amount.alias("day_cost"), zero.alias("use_cost"))
    periods = price_periods(list_prices).where(F.col("usage_unit") == unit)
    start = F.col("usage_start_time")
    in_force = (start >= F.col("period_start")) & (F.col("period_end").isNull() | (start < F.col("period_end")))
    by_use = usage.join(periods, record).where(in_force).select(*keys, zero.alias("day_cost"), amount.alias("use_cost"))
    sums = by_day.unionByName(by_use).groupBy(*keys).agg(*[F.sum(c).cast("decimal(38,6)").alias(c) for c in ("day_cost", "use_cost")])
    return sums.withColumn("difference", (F.col("use_cost") - F.col("day_cost")).cast("decimal(38,6)"))
