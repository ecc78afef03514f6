"""Splitting each warehouse-day bill among the users who ran statements on it.

A *pool* is one warehouse on one day: (account_id, workspace_id,
warehouse_id, billing_date). A statement's score is the weighted sum of its
metrics, each divided by the pool's largest value of that metric (NULLs and
zero maxima add 0). A user's percent of the pool is 100 * user score / pool
score, and the pool's priced DBU bill and infrastructure charges are split by
that percent.

Because the pool maximum is constant within a pool,

    sum over statements of w * x / max  ==  w * (sum of x) / max,

so user and pool scores need only per-(pool, user) sums and maxima. The plan
therefore aggregates statements first (partial aggregation on the map side,
so a heavy user or a hot warehouse is combined before any shuffle) and runs
the pool window over those much smaller rows: a window partition holds one
row per user of the pool, so its size is bounded by the number of users,
however many statements a busy warehouse runs. The window keeps the history
to a single scan; joining separately aggregated pool totals back would need
the per-user aggregate twice. Integer sums are exact, so the result does not
depend on partitioning or row order.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from costsplit.functions.dates import day_after
from costsplit.functions.money import money_share, round_percent
from costsplit.functions.weights import validate_weights
from costsplit.operators import prepare, pricing
from costsplit.sources.readers import Inputs
from costsplit.sources.schemas import COST_AGG_DAY_COLUMNS, POOL

USER_KEY = ["executed_by", "executed_by_user_id"]


def counted_statements(prepared: DataFrame) -> DataFrame:
    """Statements that take part in the allocation: those run on a warehouse."""
    return prepared.where(F.col("warehouse_id").isNotNull())


def weighted_score(weights: Mapping[str, float], value: str, maximum: str) -> Column:
    """Weighted sum of ``value_m / maximum_m`` over the metrics, NULL terms as 0."""
    total = None
    for metric, weight in weights.items():
        ratio = F.try_divide(F.col(f"{value}_{metric}").cast("double"), F.col(f"{maximum}_{metric}").cast("double"))
        term = F.coalesce(ratio * F.lit(float(weight)), F.lit(0.0))
        total = term if total is None else total + term
    return total


def _percent(user_score: Column, pool_score: Column) -> Column:
    raw = F.when(pool_score == 0, F.lit(0.0)).otherwise(F.lit(100.0) * user_score / pool_score)
    return round_percent(raw)


def share_percent(weights: Mapping[str, float], user_sums: str, pool_sums: str, pool_maxima: str) -> Column:
    """A user's rounded percent of a pool from per-user sums and pool sums and maxima columns."""
    return _percent(weighted_score(weights, user_sums, pool_maxima), weighted_score(weights, pool_sums, pool_maxima))


def user_sums(statements: DataFrame, metrics: Iterable[str], pool: list[str] = POOL, by: Sequence[str] = ()) -> DataFrame:
    """One row per pool and user with the sum (``s_``) and maximum (``x_``) of each metric.

    Such rows merge: adding up sums and taking the largest maximum of rows from
    separate statements gives the row of all of them.
    """
    return statements.groupBy(*pool, *USER_KEY, *by).agg(
        *[F.sum(m).alias(f"s_{m}") for m in metrics],
        *[F.max(m).alias(f"x_{m}") for m in metrics],
    )


def with_pool_sums(per_user: DataFrame, metrics: Iterable[str], pool: list[str] = POOL, by: Sequence[str] = ()) -> DataFrame:
    """The rows of ``user_sums`` with the sums and maxima of their whole pool (``ps_``, ``px_``) instead of the user's maxima."""
    whole = Window.partitionBy(*pool)
    return per_user.select(
        *pool,
        F.col("executed_by").alias("user_name"),
        F.col("executed_by_user_id").alias("user_id"),
        *by,
        *[F.col(f"s_{m}") for m in metrics],
        *[F.sum(f"s_{m}").over(whole).alias(f"ps_{m}") for m in metrics],
        *[F.max(f"x_{m}").over(whole).alias(f"px_{m}") for m in metrics],
    )


def pool_sums(statements: DataFrame, metrics: Iterable[str], pool: list[str] = POOL, by: Sequence[str] = ()) -> DataFrame:
    """One row per pool and user with the metrics' sums of the user (``s_``) and sums and maxima of the pool (``ps_``, ``px_``).

    ``by`` names columns that split a user's row further.
    """
    metrics = list(metrics)
    return with_pool_sums(user_sums(statements, metrics, pool, by), metrics, pool, by)


def user_shares(prepared: DataFrame, weights: Mapping[str, float] | None = None) -> DataFrame:
    """Each user's score and percent of each pool.

    One row per pool and user (``executed_by``, ``executed_by_user_id``),
    including users whose metrics are all NULL or zero (percent 0).
    """
    weights = validate_weights(weights)
    return shares_of_sums(user_sums(counted_statements(prepared), weights), weights)


def shares_of_sums(per_user: DataFrame, weights: Mapping[str, float]) -> DataFrame:
    """The rows of ``user_shares`` from those of ``user_sums``."""
    scored = with_pool_sums(per_user, weights).select(
        *POOL,
        "user_name",
        "user_id",
        weighted_score(weights, "s", "px").alias("user_score"),
        weighted_score(weights, "ps", "px").alias("pool_score"),
    )
    return scored.withColumn("dbu_contribution_percent", _percent(F.col("user_score"), F.col("pool_score")))


def pool_bill(priced: DataFrame) -> DataFrame:
    """A pool's priced bill per cloud and currency: quantity and amount summed over SKUs."""
    return priced.groupBy(*POOL, "cloud", "currency_code").agg(
        F.sum("usage_quantity").alias("quantity"),
        F.sum("usage_quantity_cost").alias("amount"),
    )


def with_bills(shares: DataFrame, bill: DataFrame, infra_daily: DataFrame | None) -> DataFrame:
    """Shares beside each bill of their pool: ``quantity``, ``amount`` and the infrastructure ``cost``, NULL without charges."""
    rows = shares.join(bill, POOL, "inner")
    if infra_daily is None:
        return rows.withColumn("cost", F.lit(None).cast("decimal(38,2)"))
    infra = infra_daily.select(*POOL, "cloud", "currency_code", "cost")
    return rows.join(infra, [*POOL, "cloud", "currency_code"], "left")


def allocate_costs(
    shares: DataFrame,
    bill: DataFrame,
    infra_daily: DataFrame | None,
) -> DataFrame:
    """Rows of the daily cost table from shares, pool bills and infra cost."""
    rows = with_bills(shares, bill, infra_daily)
    pct = F.col("dbu_contribution_percent")
    return rows.select(
        "user_name",
        "user_id",
        "cloud",
        "billing_date",
        "account_id",
        "warehouse_id",
        "workspace_id",
        money_share(pct, F.col("quantity"), "decimal(20,6)").alias("dbu"),
        money_share(pct, F.col("amount"), "decimal(20,6)").alias("dbu_cost"),
        money_share(pct, F.col("cost"), "decimal(20,2)").alias("cloud_cost"),
        "currency_code",
        "dbu_contribution_percent",
    ).select(*COST_AGG_DAY_COLUMNS)


def bill_inputs(
    inputs: Inputs,
    as_of: dt.date | str,
    after: dt.date | str | None = None,
    unit: str = "DBU",
) -> tuple[DataFrame, DataFrame]:
    """Priced usage and daily infra cost for the days ``after`` < day < ``as_of``."""
    usage = prepare.usage_daily(inputs.billing_usage, after=after, before=as_of)
    calendar = pricing.price_calendar(inputs.list_prices, as_of, first_day=day_after(after) if after else None)
    priced = pricing.usage_priced(usage, calendar, unit)
    infra = prepare.infra_cost_daily(inputs.cloud_infra_cost, after=after, before=as_of)
    return priced, infra


def cost_agg_day(
    inputs: Inputs,
    as_of: dt.date | str,
    weights: Mapping[str, float] | None = None,
    after: dt.date | str | None = None,
    unit: str = "DBU",
) -> DataFrame:
    """The daily cost table for closed days after ``after`` (all when None) and before ``as_of``."""
    weights = validate_weights(weights)
    prepared = prepare.history_prepared(inputs.query_history, as_of, after)
    shares = user_shares(prepared, weights)
    priced, infra = bill_inputs(inputs, as_of, after, unit)
    return allocate_costs(shares, pool_bill(priced), infra)


def usage_allocated(
    inputs: Inputs,
    as_of: dt.date | str,
    weights: Mapping[str, float] | None = None,
    unit: str = "DBU",
) -> DataFrame:
    """Users' prorated quantity and DBU cost per pool, without infrastructure cost."""
    weights = validate_weights(weights)
    prepared = prepare.history_prepared(inputs.query_history, as_of)
    priced, _ = bill_inputs(inputs, as_of, None, unit)
    return allocate_costs(user_shares(prepared, weights), pool_bill(priced), None).drop("cloud_cost")


def pool_reconciliation(
    inputs: Inputs,
    as_of: dt.date | str,
    weights: Mapping[str, float] | None = None,
    unit: str = "DBU",
) -> DataFrame:
    """Each pool's priced bill beside what was allocated to its users.

    Covers every usage day the price calendar covers, including days not yet
    allocated, so bills without statements show a full residual. Shares are
    joined onto the bills once and summed per bill row, which gives both the
    allocated amounts and whether the pool had statements.
    """
    weights = validate_weights(weights)
    usage = prepare.usage_daily(inputs.billing_usage)
    calendar = pricing.price_calendar(inputs.list_prices, as_of)
    bill = pool_bill(pricing.usage_priced(usage, calendar, unit))
    shares = user_shares(prepare.history_prepared(inputs.query_history, as_of), weights)
    pct = F.col("dbu_contribution_percent")
    rows = bill.join(shares.select(*POOL, "dbu_contribution_percent"), POOL, "left")
    per_bill = rows.groupBy(*POOL, "cloud", "currency_code").agg(
        F.max("quantity").alias("quantity"),
        F.max("amount").alias("amount"),
        F.sum(money_share(pct, F.col("quantity"), "decimal(20,6)")).alias("allocated_dbu"),
        F.sum(money_share(pct, F.col("amount"), "decimal(20,6)")).alias("allocated_dbu_cost"),
        F.count(pct).alias("users"),
    )
    zero = F.lit(0).cast("decimal(38,2)")
    billed_cost = F.round(F.col("amount"), 2).cast("decimal(38,2)")
    a_dbu = F.coalesce(F.col("allocated_dbu"), zero).cast("decimal(38,2)")
    a_cost = F.coalesce(F.col("allocated_dbu_cost"), zero).cast("decimal(38,2)")
    return per_bill.select(
        "account_id",
        "workspace_id",
        "warehouse_id",
        "billing_date",
        "cloud",
        "currency_code",
        F.col("quantity").cast("decimal(20,4)").alias("billed_dbu"),
        billed_cost.alias("billed_dbu_cost"),
        a_dbu.alias("allocated_dbu"),
        a_cost.alias("allocated_dbu_cost"),
        (billed_cost - a_cost).cast("decimal(38,2)").alias("residual_dbu_cost"),
        (F.col("users") > 0).alias("has_statements"),
    )
