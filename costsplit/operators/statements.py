"""Per-statement views of the allocation: normalised metrics, scores, statement costs.

Per-statement values need each statement's pool maximum. Instead of a window
over raw statements (which would put every statement of a pool in one task,
and a hot warehouse-day can be very large), pool statistics are aggregated
first and joined back. The statistics side has one row per pool, so Spark's
adaptive planner can broadcast it after measuring it, and a skewed sort-merge
join is split by the skew-join optimisation.
"""

from __future__ import annotations

import string
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costsplit.functions.dates import month_start
from costsplit.functions.weights import validate_weights
from costsplit.operators.allocation import counted_statements, pool_bill, pool_sums, weighted_score, with_bills
from costsplit.sources.schemas import POOL

STATEMENT_COLUMNS = [
    "statement_id",
    "executed_by",
    "executed_by_user_id",
    "account_id",
    "workspace_id",
    "warehouse_id",
    "billing_date",
]


def _null_safe_join(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = [left[k].eqNullSafe(r[f"_r_{k}"]) for k in keys]
    return left.join(r, cond, "inner").drop(*[f"_r_{k}" for k in keys])


def metrics_normalized(prepared: DataFrame, metrics: Mapping[str, float] | list[str]) -> DataFrame:
    """Each metric over its pool maximum, as a double; NULL for a NULL value or a 0/NULL maximum.

    Statements without a warehouse form their own pool per account,
    workspace and day.
    """
    names = list(metrics)
    maxima = prepared.groupBy(*POOL).agg(*[F.max(m).alias(f"px_{m}") for m in names])
    joined = _null_safe_join(prepared.select(*STATEMENT_COLUMNS, *names), maxima, POOL)
    return joined.select(
        *STATEMENT_COLUMNS,
        *[F.try_divide(F.col(m).cast("double"), F.col(f"px_{m}").cast("double")).alias(m) for m in names],
    )


def score_column(weights: Mapping[str, float]) -> F.Column:
    total = None
    for m, w in weights.items():
        term = F.coalesce(F.col(m) * F.lit(float(w)), F.lit(0.0))
        total = term if total is None else total + term
    return total


def query_scores(prepared: DataFrame, weights: Mapping[str, float] | None = None) -> DataFrame:
    """Per-statement weighted score of the normalised metrics, NULL terms as 0."""
    weights = validate_weights(weights)
    norm = metrics_normalized(prepared, weights)
    return norm.select(*STATEMENT_COLUMNS, score_column(weights).alias("score"))


def statement_costs(
    prepared: DataFrame,
    priced: DataFrame,
    infra_daily: DataFrame | None,
    weights: Mapping[str, float] | None = None,
) -> DataFrame:
    """Each counted statement's unrounded share of its pool's bill.

    One row per statement row and bill row (cloud, currency) of its pool.
    """
    weights = validate_weights(weights)
    stmts = counted_statements(prepared)
    stats = stmts.groupBy(*POOL).agg(
        *[F.max(m).alias(f"px_{m}") for m in weights], *[F.sum(m).alias(f"ps_{m}") for m in weights]
    )
    stats = stats.select(*POOL, *[f"px_{m}" for m in weights], weighted_score(weights, "ps", "px").alias("pool_score"))
    # Everything known per pool is joined first, so statements meet one small table once.
    pools = with_bills(stats, pool_bill(priced), infra_daily)
    named = stmts.select(*STATEMENT_COLUMNS, *[F.col(m).alias(f"v_{m}") for m in weights])
    percent = F.lit(100.0) * weighted_score(weights, "v", "px") / F.col("pool_score")
    rows = named.join(pools, POOL, "inner").withColumn(
        "share_percent", F.when(F.col("pool_score") == 0, F.lit(0.0)).otherwise(percent)
    )
    share = F.col("share_percent")
    return rows.select(
        "statement_id",
        F.col("executed_by").alias("user_name"),
        F.col("executed_by_user_id").alias("user_id"),
        "account_id",
        "workspace_id",
        "warehouse_id",
        "billing_date",
        "cloud",
        "currency_code",
        "share_percent",
        (share * F.col("quantity").cast("double") / F.lit(100.0)).alias("dbu"),
        (share * F.col("amount").cast("double") / F.lit(100.0)).alias("dbu_cost"),
        (share * F.col("cost").cast("double") / F.lit(100.0)).alias("cloud_cost"),
    )


FAILED_STATUSES = ["FAILED", "CANCELED"]


def failed_query_cost(
    prepared: DataFrame,
    priced: DataFrame,
    weights: Mapping[str, float] | None = None,
    failed_statuses: list[str] = FAILED_STATUSES,
) -> DataFrame:
    """Each user's monthly DBU cost and the part of it from failed or cancelled statements.

    A statement's cost is linear in its metrics, so they are summed per pool,
    user and outcome before anything is shuffled.
    """
    weights = validate_weights(weights)
    failed = F.coalesce(F.col("execution_status").isin(*failed_statuses), F.lit(False))
    sums = pool_sums(counted_statements(prepared).withColumn("failed", failed), weights, by=["failed"])
    pool_score = weighted_score(weights, "ps", "px")
    share = F.when(pool_score == 0, F.lit(0.0)).otherwise(weighted_score(weights, "s", "px") / pool_score)
    shares = sums.select(*POOL, "user_name", "user_id", "failed", share.alias("share"))
    cost = F.col("share") * F.col("amount").cast("double")
    return (
        shares.join(pool_bill(priced), POOL, "inner")
        .groupBy("user_name", "user_id", month_start("billing_date").alias("month"), "currency_code")
        .agg(
            F.sum(cost).alias("total_dbu_cost"),
            F.coalesce(F.sum(F.when(F.col("failed"), cost).otherwise(F.lit(0.0))), F.lit(0.0)).alias("failed_dbu_cost"),
        )
    )


def statement_template(text: Column) -> Column:
    """A statement without what differs between its runs: literals, spacing and the case of A-Z."""
    text = F.regexp_replace(text, "'[^']*'", "?")
    text = F.regexp_replace(text, "(?<![A-Za-z0-9_])[0-9]+(?![A-Za-z0-9_])", "?")
    text = F.trim(F.regexp_replace(text, "[ \\t\\r\\n]+", " "))
    text = F.regexp_replace(text, r"\?(?: ?, ?\?)+", "?")  # a list of literals, however long
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def recurring_costs(
    prepared: DataFrame, priced: DataFrame, infra_daily: DataFrame | None, weights: Mapping[str, float] | None = None
) -> DataFrame:
    """Runs, users and unrounded cost per statement template and currency.

    Statements are summed up per pool, user and template before they meet the
    bills, because a statement's cost is linear in its metrics.
    """
    weights = validate_weights(weights)
    stmts = counted_statements(prepared).select(
        *POOL, "executed_by", "executed_by_user_id", *weights, statement_template(F.col("statement_text")).alias("template"), F.lit(1).alias("runs")
    )
    sums = pool_sums(stmts, [*weights, "runs"], by=["template"])
    pool_score = weighted_score(weights, "ps", "px")
    share = F.when(pool_score == 0, F.lit(0.0)).otherwise(weighted_score(weights, "s", "px") / pool_score)
    shares = sums.select(*POOL, "user_name", "template", F.col("s_runs").alias("runs"), share.alias("share"))
    bill = F.coalesce(F.col("amount").cast("double"), F.lit(0.0)) + F.coalesce(F.col("cost").cast("double"), F.lit(0.0))
    return with_bills(shares, pool_bill(priced), infra_daily).groupBy("template", "currency_code").agg(
        F.sum("runs").alias("runs"), F.count_distinct("user_name").alias("users"), F.sum(F.col("share") * bill).alias("total_cost")
    )
