"""Data-quality checks and audits of inputs and owned tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from costsplit.functions.dates import utc_date
from costsplit.functions.money import money_share
from costsplit.functions.weights import validate_weights
from costsplit.operators.allocation import bill_inputs, counted_statements, pool_bill, share_percent
from costsplit.operators.prepare import history_prepared
from costsplit.sources.readers import Inputs
from costsplit.sources.schemas import (
    BUDGET_KEY,
    BUDGET_REQUIRED,
    COST_AGG_DAY_KEY,
    COST_AGG_DAY_REQUIRED,
    POOL,
    USER_INFO_COLUMNS,
)


def leaf_columns(schema: T.StructType, prefix: str = "") -> list[str]:
    """All columns of a schema and all fields inside its structs, by path."""
    names = []
    for field in schema.fields:
        names.append(f"{prefix}{field.name}")
        if isinstance(field.dataType, T.StructType):
            names += leaf_columns(field.dataType, f"{names[-1]}.")
    return names


def row_fingerprint(columns: list[str]) -> Column:
    """A 64-bit hash of a whole row that also tells which columns are NULL.

    ``xxhash64`` skips NULL inputs, so the NULL pattern is hashed alongside
    the values. ``columns`` must name the fields inside structs too (see
    ``leaf_columns``), because a NULL there is skipped as well; two rows that differ in any column differ in their
    fingerprint except with probability about 2^-64.
    """
    return F.xxhash64(*[F.col(c) for c in columns], _null_pattern(columns))


def row_check_hash(columns: list[str]) -> Column:
    """A second, independent 32-bit (Murmur3) hash of the row and its NULL pattern."""
    return F.hash(*[F.col(c) for c in columns], _null_pattern(columns))


def _null_pattern(columns: list[str]) -> Column:
    return F.concat(*[F.when(F.col(c).isNull(), F.lit("1")).otherwise(F.lit("0")) for c in columns])


def history_duplicates(history_with_day: DataFrame) -> DataFrame:
    """Re-delivered statements per billing day of the raw history.

    ``conflicting_statements`` counts statement ids whose rows are not all
    identical; rows are compared through two independent whole-row hashes
    (96 bits together), computed on the columns without encoding them.
    Rows are first combined per statement and day (copies collapse on the
    map side), then per statement over those few rows, so only one shuffle
    carries data proportional to the history.
    """
    columns = leaf_columns(history_with_day.drop("billing_date").schema)
    rows = history_with_day.select(
        "billing_date",
        "statement_id",
        row_fingerprint(columns).alias("h1"),
        row_check_hash(columns).alias("h2"),
    )
    per_day = rows.groupBy("statement_id", "billing_date").agg(
        F.count(F.lit(1)).alias("n"),
        F.min(F.struct("h1", "h2")).alias("lo"),
        F.max(F.struct("h1", "h2")).alias("hi"),
    )
    per_statement = per_day.groupBy("statement_id").agg(
        (F.min("lo") != F.max("hi")).alias("conflict"),
        F.collect_list(F.struct("billing_date", "n")).alias("days"),
    )
    exploded = per_statement.select("conflict", F.explode("days").alias("d"))
    return exploded.groupBy(F.col("d.billing_date").alias("billing_date")).agg(
        F.sum("d.n").cast("bigint").alias("rows"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_statements"),
        (F.sum("d.n") - F.count(F.lit(1))).cast("bigint").alias("repeated_rows"),
        F.count_if(F.col("conflict")).cast("bigint").alias("conflicting_statements"),
    )


def unbilled_pools(prepared: DataFrame, priced: DataFrame) -> DataFrame:
    """Pools with statements but no priced bill; their users are charged nothing."""
    per_user = counted_statements(prepared).groupBy(*POOL, "executed_by").agg(F.count(F.lit(1)).alias("n"))
    pools = per_user.groupBy(*POOL).agg(F.sum("n").alias("statements"), F.count("executed_by").alias("users"))
    return pools.join(priced.select(*POOL).distinct(), POOL, "left_anti")


# The daily job runs at 01:00:11 UTC, one hour after the day closes, and
# allocates the previous day; history that arrives later is never charged.
ALLOCATION_DELAY = dt.timedelta(hours=1, seconds=11)


def late_history(prepared: DataFrame, delay: dt.timedelta = ALLOCATION_DELAY) -> DataFrame:
    """Statements that arrived (``update_time``) after their day was allocated.

    A day is allocated at the start of the next day plus ``delay``. The
    output says how late each such statement was and carries the metrics
    that were left out of that day's shares.
    """
    stmts = counted_statements(prepared)
    cutoff = allocation_cutoff(F.col("end_time"), delay)
    late = stmts.where(F.col("update_time") > cutoff)
    return late.select(
        "statement_id",
        F.col("executed_by").alias("user_name"),
        F.col("executed_by_user_id").alias("user_id"),
        *POOL,
        "execution_status",
        "end_time",
        "update_time",
        cutoff.alias("allocated_at"),
        ((F.unix_micros("update_time") - F.unix_micros(cutoff)) / F.lit(3_600_000_000.0)).alias("hours_late"),
        "total_task_duration_ms",
        "execution_duration_ms",
        "compilation_duration_ms",
    )


def allocation_cutoff(end_time: Column, delay: dt.timedelta = ALLOCATION_DELAY) -> Column:
    """The instant a statement's billing day was allocated by the scheduled job."""
    day = utc_date(end_time)
    return F.timestamp_seconds((F.unix_date(day).cast("long") + 1) * 86400 + F.lit(int(delay.total_seconds())))


def late_history_recharge(
    inputs: Inputs,
    as_of,
    weights=None,
    delay: dt.timedelta = ALLOCATION_DELAY,
) -> DataFrame:
    """What reprocessing would change in pools that received late statements.

    ``charged`` is the allocation the scheduled job made from the statements
    that had arrived by its run (``update_time`` at or before the cutoff, or
    unknown); ``restated`` is the allocation from the full history. One row
    per user, pool, cloud and currency of a pool with late statements, with
    both amounts (0 where the scheduled run charged nothing) and the change.

    Both allocations come from one scan: the per-(pool, user) aggregation
    keeps the sums and maxima of all statements and of the on-time ones side
    by side, and one pool window yields both sets of shares.
    """
    weights = validate_weights(weights)
    stmts = counted_statements(history_prepared(inputs.query_history, as_of))
    on_time = F.col("update_time").isNull() | (F.col("update_time") <= allocation_cutoff(F.col("end_time"), delay))
    per_user = stmts.groupBy(*POOL, "executed_by", "executed_by_user_id").agg(
        *[F.sum(m).alias(f"s_{m}") for m in weights],
        *[F.max(m).alias(f"x_{m}") for m in weights],
        *[F.sum(F.when(on_time, F.col(m))).alias(f"os_{m}") for m in weights],
        *[F.max(F.when(on_time, F.col(m))).alias(f"ox_{m}") for m in weights],
        F.count_if(~on_time).alias("late"),
    )
    pool = Window.partitionBy(*POOL)
    windowed = per_user.select(
        "*",
        *[F.sum(f"s_{m}").over(pool).alias(f"ps_{m}") for m in weights],
        *[F.max(f"x_{m}").over(pool).alias(f"px_{m}") for m in weights],
        *[F.sum(f"os_{m}").over(pool).alias(f"pos_{m}") for m in weights],
        *[F.max(f"ox_{m}").over(pool).alias(f"pox_{m}") for m in weights],
        F.sum("late").over(pool).alias("pool_late"),
    ).where(F.col("pool_late") > 0)
    shares = windowed.select(
        *POOL,
        F.col("executed_by").alias("user_name"),
        F.col("executed_by_user_id").alias("user_id"),
        share_percent(weights, "s", "ps", "px").alias("restated_pct"),
        share_percent(weights, "os", "pos", "pox").alias("charged_pct"),
    )
    priced, infra = bill_inputs(inputs, as_of)
    rows = shares.join(pool_bill(priced), POOL, "inner").join(
        infra.select(*POOL, "cloud", "currency_code", "cost"), [*POOL, "cloud", "currency_code"], "left"
    )
    charged = money_share(F.col("charged_pct"), F.col("amount"), "decimal(20,6)")
    restated = money_share(F.col("restated_pct"), F.col("amount"), "decimal(20,6)")
    return rows.select(
        "user_name",
        "user_id",
        "cloud",
        *POOL,
        "currency_code",
        charged.alias("charged_dbu_cost"),
        restated.alias("restated_dbu_cost"),
        (restated - charged).cast("decimal(38,2)").alias("dbu_cost_change"),
        money_share(F.col("charged_pct"), F.col("cost"), "decimal(20,2)").alias("charged_cloud_cost"),
        money_share(F.col("restated_pct"), F.col("cost"), "decimal(20,2)").alias("restated_cloud_cost"),
    )


def _nulls(columns: list[str]) -> Column:
    cond = F.lit(False)
    for c in columns:
        cond = cond | F.col(c).isNull()
    return F.count_if(cond).cast("bigint")


def _duplicate_keys(df: DataFrame, key: list[str]) -> DataFrame:
    return df.groupBy(*key).agg(F.count(F.lit(1)).alias("n")).agg(F.count_if(F.col("n") > 1).cast("bigint").alias("v"))


def _cost_violations(costs: DataFrame, user_info: DataFrame) -> DataFrame:
    """The cost table's three rules, counted in one pass over its keys."""
    known = user_info.select("user_name").distinct().withColumn("known", F.lit(True))
    keys = costs.groupBy(*COST_AGG_DAY_KEY).agg(F.count("*").alias("n"), _nulls(COST_AGG_DAY_REQUIRED).alias("missing"))
    counts = {
        "cost_agg_day_not_null": F.sum("missing"),
        "cost_agg_day_pk": F.count_if(F.col("n") > 1),
        "cost_agg_day_user_fk": F.sum(F.when(F.col("known").isNull(), F.col("n"))),
    }
    totals = keys.join(known, "user_name", "left").agg(*[v.alias(rule) for rule, v in counts.items()])
    rows = [F.struct(F.lit(rule).alias("rule"), F.coalesce(rule, F.lit(0)).cast("bigint").alias("violations")) for rule in counts]
    return totals.select(F.inline(F.array(*rows)))


def constraint_audit(user_info: DataFrame, costs: DataFrame, budget: DataFrame) -> DataFrame:
    """Violations of the owned tables' NOT NULL, primary-key and foreign-key rules.

    One row per rule, 0 when clean. The storage format does not enforce
    these, so the audit counts them with aggregations and anti-joins.
    """
    rules: list[tuple[str, DataFrame]] = [
        ("user_info_not_null", user_info.agg(_nulls(USER_INFO_COLUMNS).alias("v"))),
        ("budget_not_null", budget.agg(_nulls(BUDGET_REQUIRED).alias("v"))),
        ("user_info_pk", _duplicate_keys(user_info, ["user_name"])),
        ("budget_pk", _duplicate_keys(budget, BUDGET_KEY)),
        (
            "budget_entity_fk",
            budget.join(
                user_info.select("organizational_entity_name", "organizational_entity_value").distinct(),
                ["organizational_entity_name", "organizational_entity_value"],
                "left_anti",
            ).agg(F.count(F.lit(1)).cast("bigint").alias("v")),
        ),
    ]
    out = _cost_violations(costs, user_info)
    for name, df in rules:
        row = df.select(F.lit(name).alias("rule"), F.coalesce(F.col("v"), F.lit(0)).cast("bigint").alias("violations"))
        out = out.unionByName(row)
    return out
