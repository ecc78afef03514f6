"""Restating costs without the statement history.

Statement history is large and expires; what an allocation needs of it is small.
``StatementSums`` keeps, by day, each user's metric sums and maxima per
warehouse, whether or not the warehouse was billed. Together with usage, charges
and prices they give the same costs as the history.

``apply_price_correction`` allocates all kept days anew under corrected prices,
credits or charges each user the difference, and replaces the stored costs of
the days that changed.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from costsplit.functions.dates import as_date, month_start
from costsplit.functions.weights import DEFAULT_WEIGHTS, validate_weights
from costsplit.operators.allocation import USER_KEY, allocate_costs, bill_inputs, counted_statements, pool_bill, shares_of_sums, user_sums
from costsplit.operators.reports import MONEY, total_cost_expr
from costsplit.plans.partitions import PartitionedTable
from costsplit.plans.store import PARTITION, CostStore
from costsplit.sources.readers import Inputs, path_exists
from costsplit.sources.schemas import COST_AGG_DAY_COLUMNS, POOL

CREDITS = "user_name string, user_id string, month date, currency_code string, charged decimal(38,2), corrected decimal(38,2), adjustment decimal(38,2)"
PROGRESS = "correction string, step string, days array<date>"


@dataclass(frozen=True)
class StatementSums:
    """Metric sums and maxima per day, warehouse and user, stored under ``store.root``."""

    store: CostStore
    metrics: tuple[str, ...] = tuple(DEFAULT_WEIGHTS)

    @property
    def table(self) -> PartitionedTable:
        keys = [T.StructField(c, T.DateType() if c == PARTITION else T.StringType()) for c in [*POOL, *USER_KEY]]
        numbers = [T.StructField(f"{kind}_{m}", T.LongType()) for kind in "sx" for m in self.metrics]
        return PartitionedTable(self.store.spark, f"{self.store.root}/statement_sums", T.StructType(keys + numbers), PARTITION)

    def replace(self, prepared: DataFrame, after: dt.date | None) -> list[dt.date]:
        """Keep the sums of all ``prepared`` statements, which are those of the days after ``after``; returns these days."""
        table = self.table
        stale = [d for d in table.dates() if after is not None and d > after]
        return table.replace(user_sums(counted_statements(prepared), self.metrics), stale)

    def add(self, late: DataFrame) -> None:
        """Add statements that arrived after their day was summed up; the day's other statements aren't read."""
        self.table.add(user_sums(counted_statements(late), self.metrics))

    def read(self, dates: Iterable[dt.date] | None = None) -> DataFrame:
        """One row per day, warehouse and user, as ``user_sums`` gives it for all statements at once."""
        return self.table.read(dates).groupBy(*POOL, *USER_KEY).agg(
            *[F.sum(f"s_{m}").alias(f"s_{m}") for m in self.metrics],
            *[F.max(f"x_{m}").alias(f"x_{m}") for m in self.metrics],
        )

    def allocate(
        self, bills: Inputs, as_of: dt.date | str, weights: Mapping[str, float] | None = None, after: dt.date | None = None,
        dates: Iterable[dt.date] | None = None,
    ) -> DataFrame:
        """The rows of ``cost_agg_day`` for the kept days, or ``dates`` among them; ``bills.query_history`` isn't read."""
        weights = validate_weights(weights)
        priced, infra = bill_inputs(bills, as_of, after)
        return allocate_costs(shares_of_sums(self.read(dates), weights), pool_bill(priced), infra)


def changed_days(old: DataFrame, new: DataFrame) -> list[dt.date]:
    """Days on which two versions of the cost table differ, found from one digest per day and version."""
    row = F.xxhash64(*COST_AGG_DAY_COLUMNS).cast("decimal(20,0)")
    both = old.select(PARTITION, row.alias("h"), F.lit(1).alias("n")).unionByName(new.select(PARTITION, (-row).alias("h"), F.lit(-1).alias("n")))
    found = both.groupBy(PARTITION).agg(F.sum("h").alias("h"), F.sum("n").alias("n")).where("h != 0 OR n != 0")
    return sorted(r[0] for r in found.select(PARTITION).collect())


def credits(old: DataFrame, new: DataFrame) -> DataFrame:
    """What each user was charged per month and currency, what is right, and the difference where there is one."""
    zero = F.lit(0).cast(MONEY)
    keys = ["user_name", "user_id", month_start(PARTITION).alias("month"), "currency_code"]
    both = old.select(*keys, total_cost_expr().alias("charged"), zero.alias("corrected")).unionByName(
        new.select(*keys, zero.alias("charged"), total_cost_expr().alias("corrected"))
    )
    sums = both.groupBy("user_name", "user_id", "month", "currency_code").agg(
        F.sum("charged").cast(MONEY).alias("charged"), F.sum("corrected").cast(MONEY).alias("corrected")
    )
    return sums.where("charged != corrected").withColumn("adjustment", (F.col("corrected") - F.col("charged")).cast(MONEY))


def apply_price_correction(
    sums: StatementSums, bills: Inputs, as_of: dt.date | str, correction: str, weights: Mapping[str, float] | None = None
) -> DataFrame:
    """Charge all kept days by the prices in ``bills`` and return the credits, as ``credits`` describes them.

    ``correction`` names this correction. Its credits and restated days are
    stored before any cost row is replaced. So a run that stops goes on from
    there under the same name, and a finished correction only returns its credits.
    """
    store, spark = sums.store, sums.store.spark
    folder = f"{store.root}/price_corrections"

    def steps() -> dict[str, list[dt.date]]:
        if not path_exists(spark, f"{folder}/progress"):
            return {}
        rows = spark.read.schema(PROGRESS).parquet(f"{folder}/progress").where(F.col("correction") == correction)
        return {r.step: r.days for r in rows.collect()}

    def finish(step: str, days: list[dt.date]) -> None:
        spark.createDataFrame([(correction, step, days)], PROGRESS).coalesce(1).write.mode("append").parquet(f"{folder}/progress")

    restated, credited = f"{folder}/restated/{correction}", f"{folder}/credits/{correction}"
    done = steps()
    if "stored" not in done:
        old = store.read_costs()
        new = sums.allocate(bills, as_of, weights)
        new.write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(restated)
        new = spark.read.schema(new.schema).parquet(restated)
        days = changed_days(old.where(F.col(PARTITION) < F.lit(as_date(as_of))), new)
        months = sorted({d.replace(day=1) for d in days})
        touched = month_start(PARTITION).isin(months) & (F.col(PARTITION) < F.lit(as_date(as_of)))
        lines = credits(old.where(touched), new.where(touched))
        lines.write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(credited)
        finish("stored", days)
        done = steps()
    if "replaced" not in done:
        days = done["stored"]
        new = spark.read.schema(store.read_costs().schema).parquet(restated).where(F.col(PARTITION).isin(days))
        store.replace_listed_days(new, days, sorted(r[0] for r in new.select(PARTITION).distinct().collect()))
        finish("replaced", days)
    return spark.read.schema(CREDITS).parquet(credited)
