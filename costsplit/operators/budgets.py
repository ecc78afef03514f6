"""Budgets: loading the finance plan, monthly spend, budget report and alerts.

Budgets are effective-dated monthly limits per department and currency. A
month is compared with every budget whose interval contains the month's
first day, so a budget that starts mid-month first applies to the next
month, and overlapping budgets repeat the month (``budget_overlaps`` finds
those). Currencies are never converted.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from costsplit.functions.dates import as_date, month_start
from costsplit.operators.directory import ENTITY, entity_members
from costsplit.sources.schemas import BUDGET_COLUMNS, BUDGET_KEY, BUDGET_REQUIRED

def validate_plan(plan: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Check the finance plan.

    Returns (valid budget rows, quarantined rows with a reason, keys that
    occur more than once). Rows missing a required value, or ending before
    they start, are quarantined; duplicate keys are loaded and reported.
    """
    problems = [F.when(F.col(c).isNull(), F.lit(f"missing {c}")) for c in BUDGET_REQUIRED]
    problems.append(
        F.when(F.col("effective_end_date") < F.col("effective_start_date"), F.lit("end date before start date"))
    )
    checked = plan.select(*BUDGET_COLUMNS, F.array_compact(F.array(*problems)).alias("problems"))
    valid = checked.where(F.size("problems") == 0).select(*BUDGET_COLUMNS)
    quarantine = checked.where(F.size("problems") > 0).select(
        *BUDGET_COLUMNS, F.array_join("problems", "; ").alias("reason")
    )
    duplicates = valid.groupBy(*BUDGET_KEY).agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > 1)
    return valid, quarantine, duplicates


def budget_intervals(budget: DataFrame, as_of: dt.date | str, entity: str = ENTITY) -> DataFrame:
    """Budgets of one entity name with open ends closed at ``as_of``."""
    return budget.where(F.col("organizational_entity_name") == entity).select(
        F.col("organizational_entity_value").alias("department"),
        "effective_start_date",
        F.coalesce("effective_end_date", F.lit(as_date(as_of))).alias("effective_end_date"),
        "dbu_cost_limit",
        "cloud_cost_limit",
        "currency_code",
    )


def budget_overlaps(intervals: DataFrame) -> DataFrame:
    """Pairs of budgets of one department and currency whose intervals share a day."""
    order = Window.partitionBy("department", "currency_code").orderBy(
        "effective_start_date", "effective_end_date", "dbu_cost_limit", "cloud_cost_limit"
    )
    numbered = intervals.withColumn("rn", F.row_number().over(order))
    a = numbered.select(
        "department", "currency_code", F.col("rn").alias("a_rn"),
        F.col("effective_start_date").alias("a_s"), F.col("effective_end_date").alias("a_e"),
    )
    b = numbered.select(
        "department", "currency_code", F.col("rn").alias("b_rn"),
        F.col("effective_start_date").alias("b_s"), F.col("effective_end_date").alias("b_e"),
    )
    pairs = a.join(b, ["department", "currency_code"]).where(
        (F.col("a_rn") < F.col("b_rn")) & (F.col("a_s") <= F.col("b_e")) & (F.col("b_s") <= F.col("a_e"))
    )
    return pairs.select(
        "department",
        "currency_code",
        F.least("a_s", "b_s").alias("first_start"),
        F.greatest("a_s", "b_s").alias("second_start"),
        (F.datediff(F.least("a_e", "b_e"), F.greatest("a_s", "b_s")) + 1).cast("int").alias("overlap_days"),
    )


def department_costs(costs: DataFrame, user_info: DataFrame, entity: str = ENTITY) -> DataFrame:
    """Cost rows of users with a department, with that department attached."""
    return costs.join(entity_members(user_info, entity), "user_name", "inner")


def department_monthly_spend(costs: DataFrame, user_info: DataFrame, entity: str = ENTITY) -> DataFrame:
    """Monthly DBU and cloud spend per department and currency."""
    return (
        department_costs(costs, user_info, entity)
        .groupBy("department", "currency_code", month_start("billing_date").alias("month"))
        .agg(
            F.sum("dbu_cost").cast("decimal(38,2)").alias("total_dbu_cost"),
            F.sum("cloud_cost").cast("decimal(38,2)").alias("total_cloud_cost"),
        )
    )


def budget_months(intervals: DataFrame) -> DataFrame:
    """Each budget once per month whose first day its interval contains.

    Turning the interval into its month starts makes the report an
    equi-join on the month instead of a range condition.
    """
    start = F.col("effective_start_date")
    first = F.when(F.dayofmonth(start) == 1, start).otherwise(F.add_months(F.trunc(start, "month"), 1))
    return (
        intervals.withColumn("first_month", first)
        .where(F.col("first_month") <= F.col("effective_end_date"))
        .select(
            "department",
            "currency_code",
            F.explode(F.sequence("first_month", "effective_end_date", F.expr("INTERVAL 1 MONTH"))).alias("month"),
            "dbu_cost_limit",
            "cloud_cost_limit",
        )
    )


def budget_report(spend: DataFrame, intervals: DataFrame) -> DataFrame:
    """Each month's spend beside every budget in force on the month's first day."""
    joined = spend.join(budget_months(intervals), ["department", "currency_code", "month"], "inner")
    return joined.select(
        "department",
        "month",
        "currency_code",
        "total_dbu_cost",
        "dbu_cost_limit",
        "total_cloud_cost",
        "cloud_cost_limit",
        (F.col("total_dbu_cost") > F.col("dbu_cost_limit")).alias("dbu_cost_over_budget"),
        (F.col("total_cloud_cost") > F.col("cloud_cost_limit")).alias("cloud_cost_over_budget"),
    ).orderBy("department", "month", "currency_code", "dbu_cost_limit", "cloud_cost_limit")


def alert_month(as_of: dt.date | str) -> dt.date:
    """The month being alerted on: the month containing the day before ``as_of``."""
    d = as_date(as_of) - dt.timedelta(days=1)
    return d.replace(day=1)


def budget_current_month(report: DataFrame, as_of: dt.date | str) -> DataFrame:
    return report.where(F.col("month") == F.lit(alert_month(as_of))).orderBy(
        "department", "currency_code", "dbu_cost_limit", "cloud_cost_limit"
    )


def violation_counts(current: DataFrame) -> DataFrame:
    """One row with the number of DBU and cloud budget violations."""
    return current.agg(
        F.count_if(F.col("dbu_cost_over_budget")).alias("dbu_cost"),
        F.count_if(F.col("cloud_cost_over_budget")).alias("cloud_cost"),
    )


def budget_alerts(current: DataFrame) -> DataFrame:
    """The two alerts, DBU cost and cloud cost, each with its count and whether it fires."""
    counts = violation_counts(current)
    rows = counts.select(
        F.explode(
            F.array(
                F.struct(F.lit("dbu_cost").alias("alert"), F.col("dbu_cost").alias("violations")),
                F.struct(F.lit("cloud_cost").alias("alert"), F.col("cloud_cost").alias("violations")),
            )
        ).alias("a")
    )
    return rows.select(
        F.col("a.alert").alias("alert"),
        F.col("a.violations").cast("bigint").alias("violations"),
        (F.col("a.violations") > 0).alias("triggered"),
    )


def violations(current: DataFrame, flag: str) -> DataFrame:
    """Alert query: one row with the number of rows whose ``flag`` is true."""
    return current.agg(F.count_if(F.col(flag)).cast("bigint").alias("number_of_budget_violations"))


def first_breach_days(costs: DataFrame, user_info: DataFrame, intervals: DataFrame, entity: str = ENTITY) -> DataFrame:
    """For each budget report row, the first day month-to-date spend exceeded each limit.

    Running totals meet the budgets' months directly, so costs are read once.
    Equal budgets are judged once and repeated afterwards, as in the report.
    """
    daily = (
        department_costs(costs, user_info, entity)
        .groupBy("department", "currency_code", month_start("billing_date").alias("month"), "billing_date")
        .agg(F.sum("dbu_cost").alias("d_dbu"), F.sum("cloud_cost").alias("d_cloud"))
    )
    w = Window.partitionBy("department", "currency_code", "month").orderBy("billing_date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    cumulative = daily.select(
        "department",
        "currency_code",
        "month",
        "billing_date",
        F.sum("d_dbu").over(w).alias("mtd_dbu"),
        F.sum("d_cloud").over(w).alias("mtd_cloud"),
    )
    keys = ["department", "month", "currency_code", "dbu_cost_limit", "cloud_cost_limit"]
    limits = budget_months(intervals).groupBy(*keys).agg(F.count("*").cast("int").alias("copies"))
    breaches = (
        limits.join(cumulative, ["department", "currency_code", "month"], "inner")
        .groupBy(*keys, "copies")
        .agg(
            F.min(F.when(F.col("mtd_dbu") > F.col("dbu_cost_limit"), F.col("billing_date"))).alias("first_dbu_breach"),
            F.min(F.when(F.col("mtd_cloud") > F.col("cloud_cost_limit"), F.col("billing_date"))).alias(
                "first_cloud_breach"
            ),
        )
    )
    repeated = breaches.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    return repeated.select(*keys, "first_dbu_breach", "first_cloud_breach")
