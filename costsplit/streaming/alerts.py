"""Budget alerts re-evaluated whenever the streaming allocation changes costs.

After every micro-batch that restates days of the cost table, the alert
counts of the alert month are recomputed from the stored costs, the user
directory and the budgets, and the two-row alert table is replaced. The
inputs of one evaluation are a month of costs and two small dimension
tables, so each evaluation is a short batch job.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costsplit.operators import budgets
from costsplit.plans.store import CostStore


class AlertTable:
    def __init__(self, path: str, store: CostStore, user_info: DataFrame, budget: DataFrame, as_of: dt.date):
        self.path = path
        self.store = store
        self.user_info = user_info
        self.budget = budget
        self.as_of = as_of

    def evaluate(self) -> DataFrame:
        first = budgets.alert_month(self.as_of)
        following = (first.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
        costs = self.store.read_costs().where(
            (F.col("billing_date") >= F.lit(first)) & (F.col("billing_date") < F.lit(following))
        )
        spend = budgets.department_monthly_spend(costs, self.user_info)
        report = budgets.budget_report(spend, budgets.budget_intervals(self.budget, self.as_of))
        return budgets.budget_alerts(budgets.budget_current_month(report, self.as_of))

    def refresh(self, spark: SparkSession) -> None:
        self.evaluate().coalesce(1).write.mode("overwrite").parquet(self.path)

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self.path).select("alert", "violations", "triggered")
