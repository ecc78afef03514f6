"""Dashboard reports over the cost table.

``cost_detail`` is the base of every widget: each cost row of a user with a
department, with ``total_cost`` = DBU cost + cloud cost (NULL as 0). Every
breakdown keeps ``currency_code`` as a grouping key, because amounts in
different currencies are never added together. All breakdowns are partial
plus final aggregations, so hot departments or users are combined on the map
side before any shuffle.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from costsplit.functions.dates import as_date, month_start
from costsplit.operators.budgets import department_costs
from costsplit.operators.directory import ENTITY

FACET_DIMENSIONS = ["department", "user_name", "cloud", "warehouse_id", "account_id"]

MONEY = "decimal(38,2)"


def total_cost_expr() -> Column:
    zero = F.lit(0).cast(MONEY)
    return (F.coalesce(F.col("dbu_cost"), zero) + F.coalesce(F.col("cloud_cost"), zero)).cast(MONEY)


def cost_detail(costs: DataFrame, user_info: DataFrame, entity: str = ENTITY) -> DataFrame:
    """Cost rows of users with a department, with their total cost."""
    return department_costs(costs, user_info, entity).select(
        "department",
        "billing_date",
        total_cost_expr().alias("total_cost"),
        "account_id",
        "warehouse_id",
        "workspace_id",
        "cloud",
        "user_name",
        "currency_code",
    )


def detail_filter(
    department: str | None = None,
    user_name: str | None = None,
    cloud: str | None = None,
    warehouse_id: str | None = None,
    account_id: str | None = None,
    date_from: dt.date | str | None = None,
    date_to: dt.date | str | None = None,
) -> Column:
    """Conjunction of the active dashboard filters; unset filters keep everything."""
    cond = F.lit(True)
    for column, value in (
        ("department", department),
        ("user_name", user_name),
        ("cloud", cloud),
        ("warehouse_id", warehouse_id),
        ("account_id", account_id),
    ):
        if value is not None:
            cond = cond & (F.col(column) == F.lit(value))
    if date_from is not None:
        cond = cond & (F.col("billing_date") >= F.lit(as_date(date_from)))
    if date_to is not None:
        cond = cond & (F.col("billing_date") <= F.lit(as_date(date_to)))
    return cond


def filtered_detail(detail: DataFrame, **filters) -> DataFrame:
    return detail.where(detail_filter(**filters))


def _sum_total() -> Column:
    return F.sum("total_cost").cast(MONEY).alias("total_cost")


def monthly_cost_by_department(detail: DataFrame) -> DataFrame:
    return detail.groupBy("department", month_start("billing_date").alias("month"), "currency_code").agg(_sum_total())


def monthly_cost_by_user(detail: DataFrame) -> DataFrame:
    return detail.groupBy("user_name", month_start("billing_date").alias("month"), "currency_code").agg(_sum_total())


def cost_by_cloud(detail: DataFrame) -> DataFrame:
    return detail.groupBy("cloud", "currency_code").agg(_sum_total())


def total_cost(detail: DataFrame) -> DataFrame:
    return detail.groupBy("currency_code").agg(_sum_total())


def distinct_users(detail: DataFrame) -> DataFrame:
    return detail.agg(F.count_distinct("user_name").cast("bigint").alias("distinct_users"))


def month_column(month: dt.date) -> str:
    return f"m{month.year:04d}_{month.month:02d}"


def cost_pivot(detail: DataFrame, months: Sequence[dt.date]) -> DataFrame:
    """Total cost per department, user and currency, one column per month.

    The months are given, so the plan has a fixed schema and needs no extra
    pass to discover them; costs in other months only make the row exist.
    """
    month = month_start("billing_date")
    cells = [
        F.sum(F.when(month == F.lit(as_date(m)), F.col("total_cost"))).cast(MONEY).alias(month_column(as_date(m)))
        for m in months
    ]
    return (
        detail.groupBy("department", "user_name", "currency_code")
        .agg(*cells)
        .orderBy("department", "user_name", "currency_code")
    )


LEVELS = {0: "cell", 1: "row_total", 6: "column_total", 7: "grand_total"}


def cost_grouping_sets(detail: DataFrame) -> DataFrame:
    """The pivot in long form with row, column and grand totals, per currency."""
    base = detail.select("department", "user_name", month_start("billing_date").alias("month"), "currency_code", "total_cost")
    cur, dep, usr, mon = (F.col(c) for c in ("currency_code", "department", "user_name", "month"))
    grouped = base.groupingSets(
        [[cur, dep, usr, mon], [cur, dep, usr], [cur, mon], [cur]], cur, dep, usr, mon
    ).agg(_sum_total(), F.grouping_id().alias("gid"))
    level = F.lit(None).cast("string")
    for gid, name in LEVELS.items():
        level = F.when(F.col("gid") == gid, F.lit(name)).otherwise(level)
    return grouped.select(
        level.alias("level"), "department", "user_name", "month", "currency_code", "total_cost"
    )


def filter_facets(detail: DataFrame, dimensions: Sequence[str] = FACET_DIMENSIONS, **filters) -> DataFrame:
    """Every value of each filter dimension with the number of rows passing the active filters."""
    entries = F.array(
        *[F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("value")) for d in dimensions]
    )
    exploded = detail.select(detail_filter(**filters).alias("hit"), F.explode(entries).alias("e"))
    return (
        exploded.where(F.col("e.value").isNotNull())
        .groupBy(F.col("e.dimension").alias("dimension"), F.col("e.value").alias("value"))
        .agg(F.count_if(F.col("hit")).cast("bigint").alias("matching_rows"))
    )


def top_users(detail: DataFrame, k: int = 5, salt_buckets: int = 16) -> DataFrame:
    """The ``k`` most expensive users per department, month and currency.

    Ranking is by total cost descending, then user name. To keep a very large
    department from landing in one task, users are first ranked within hash
    buckets of the user name and only each bucket's top ``k`` go on to the
    final ranking, which is exact because a user in the overall top ``k`` is
    in its bucket's top ``k``.
    """
    per_user = detail.groupBy(
        "department", month_start("billing_date").alias("month"), "currency_code", "user_name"
    ).agg(_sum_total())
    group = ["department", "month", "currency_code"]
    order = [F.col("total_cost").desc(), F.col("user_name").asc()]
    bucket = F.pmod(F.xxhash64("user_name"), F.lit(salt_buckets))
    local = Window.partitionBy(*group, bucket).orderBy(*order)
    candidates = per_user.withColumn("r", F.row_number().over(local)).where(F.col("r") <= k).drop("r")
    final = Window.partitionBy(*group).orderBy(*order)
    ranked = candidates.withColumn("rank", F.row_number().over(final).cast("int")).where(F.col("rank") <= k)
    return ranked.select("department", "month", "currency_code", "rank", "user_name", "total_cost")


def month_over_month(monthly: DataFrame) -> DataFrame:
    """Each department-month beside the previous calendar month's total."""
    by_month = Window.partitionBy("department", "currency_code").orderBy("month")
    follows = F.lag("month").over(by_month) == F.add_months("month", -1)
    out = monthly.withColumn("previous_total_cost", F.when(follows, F.lag("total_cost").over(by_month)))
    return out.select(
        "department",
        "month",
        "currency_code",
        "total_cost",
        "previous_total_cost",
        (F.col("total_cost") - F.col("previous_total_cost")).cast(MONEY).alias("change"),
    )


def cost_by_workspace_monthly(costs: DataFrame) -> DataFrame:
    """Monthly allocated usage and cost per workspace, all users included."""
    return costs.groupBy("account_id", "workspace_id", month_start("billing_date").alias("month"), "currency_code").agg(
        F.sum("dbu").cast(MONEY).alias("dbu"),
        F.sum("dbu_cost").cast(MONEY).alias("dbu_cost"),
        F.sum("cloud_cost").cast(MONEY).alias("cloud_cost"),
        F.count_distinct("user_name").cast("bigint").alias("users"),
    )


def unmapped_user_cost(costs: DataFrame, user_info: DataFrame, entity: str = ENTITY) -> DataFrame:
    """Cost of users without a department, which department reports leave out."""
    mapped = user_info.where(F.col("organizational_entity_name") == entity).select("user_name")
    return (
        costs.join(mapped, "user_name", "left_anti")
        .groupBy("user_name", "user_id", "currency_code")
        .agg(
            F.sum("dbu_cost").cast(MONEY).alias("dbu_cost"),
            F.sum("cloud_cost").cast(MONEY).alias("cloud_cost"),
            F.count_distinct("billing_date").cast("bigint").alias("days"),
        )
    )


def approx_distinct_users(detail: DataFrame, lg_config_k: int = 12) -> DataFrame:
    """Estimated distinct users per department, month and currency.

    Uses mergeable HLL sketches, which count small groups exactly (their
    coupon list holds every distinct hash) and stay within a few percent for
    large ones, while each partial aggregate has a fixed size.
    """
    return detail.groupBy("department", month_start("billing_date").alias("month"), "currency_code").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_name", lg_config_k)).cast("bigint").alias("approx_users")
    )


def cost_by_sku_monthly(priced: DataFrame) -> DataFrame:
    """Monthly priced usage per account, cloud, SKU and currency.

    Shows which SKUs drive spend; a SKU priced in two currencies appears
    once per currency.
    """
    return priced.groupBy(
        "account_id", "cloud", "sku_name", month_start("billing_date").alias("month"), "currency_code"
    ).agg(
        F.sum("usage_quantity").cast("decimal(30,4)").alias("usage_quantity"),
        F.round(F.sum("usage_quantity_cost"), 2).cast(MONEY).alias("list_cost"),
    )

