"""Monthly invoices per cost centre whose lines add up to the whole bill."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costsplit.functions.dates import month_start

MONEY = "decimal(38,2)"
AMOUNTS = ["dbu_cost", "cloud_cost"]


def _sums(rows: DataFrame, *keys: str) -> DataFrame:
    return rows.groupBy("month", "currency_code", *keys).agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in AMOUNTS])


def monthly_bill(priced: DataFrame, infra_daily: DataFrame) -> DataFrame:
    """``month, currency_code, dbu_cost, cloud_cost``: priced usage, rounded once, and infrastructure charges."""
    month, none = month_start("billing_date").alias("month"), F.lit(None).cast("decimal(1,0)")  # narrow, so that the union keeps all places
    usage = priced.select(month, "currency_code", F.col("usage_quantity_cost").alias("dbu_cost"), none.alias("cloud_cost"))
    charges = infra_daily.select(month, "currency_code", none.alias("dbu_cost"), F.col("cost").alias("cloud_cost"))
    return _sums(usage.unionByName(charges)).select("month", "currency_code", *[F.round(c, 2).cast(MONEY).alias(c) for c in AMOUNTS])


def cost_center_invoices(costs: DataFrame, cost_centers: DataFrame, bill: DataFrame) -> DataFrame:
    """``month, currency_code, line, cost_center, dbu_cost, cloud_cost`` for every part of ``bill``.

    Line ``cost_center`` is what the users of one cost centre were charged and
    ``unassigned`` what all other users were. ``unallocated`` is the rest of the
    bill, which nobody was charged; through rounding it can fall below 0.
    ``cost_centers`` has one row per ``user_name``.
    """
    per_user = costs.groupBy(month_start("billing_date").alias("month"), "currency_code", "user_name").agg(*[F.sum(c).alias(c) for c in AMOUNTS])
    center = F.col("cost_center")
    charged = per_user.join(cost_centers.select("user_name", "cost_center"), "user_name", "left").select(
        "month", "currency_code", F.when(center.isNull(), "unassigned").otherwise("cost_center").alias("line"), F.coalesce(center, F.lit("")).alias("cost_center"), *AMOUNTS
    )
    # Each charged amount also leaves the unallocated rest, so the costs are computed once.
    own = F.struct("line", "cost_center", *AMOUNTS)
    left = F.struct(F.lit("unallocated").alias("line"), F.lit("").alias("cost_center"), *[(-F.col(c)).alias(c) for c in AMOUNTS])
    parts = _sums(charged, "line", "cost_center").select("month", "currency_code", F.inline(F.array(own, left)))
    whole = bill.select("month", "currency_code", F.lit("unallocated").alias("line"), F.lit("").alias("cost_center"), *AMOUNTS)
    lines = _sums(parts.unionByName(whole), "line", "cost_center")
    return lines.select("month", "currency_code", "line", "cost_center", *[F.col(c).cast(MONEY).alias(c) for c in AMOUNTS])


def check_totals(invoices: DataFrame, bill: DataFrame) -> None:
    """Raise ``ValueError`` unless each month's lines add up to its bill in every currency."""
    billed = bill.select("month", "currency_code", *[(-F.col(c)).alias(c) for c in AMOUNTS])
    difference = _sums(invoices.select("month", "currency_code", *AMOUNTS).unionByName(billed))
    wrong = difference.where("dbu_cost != 0 OR cloud_cost != 0").orderBy("month", "currency_code").first()
    if wrong:
        raise ValueError(f"invoices of {wrong.month} in {wrong.currency_code} differ from the bill by {wrong.dbu_cost} and {wrong.cloud_cost}")
