"""Exact numbers of active users for any dates and filters, without reading cost rows.

Users are numbered once. Each day's users are kept as bitmaps of these numbers,
one per combination of the dashboard's filter values. A user in several bitmaps
counts once when they are merged, which sums of daily numbers can't do.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from costsplit.functions.dates import as_date
from costsplit.operators.reports import cost_detail, detail_filter
from costsplit.plans.dashboard import dimension_values
from costsplit.plans.partitions import PartitionedTable
from costsplit.plans.store import PARTITION, CostStore
from costsplit.sources.readers import path_exists

FILTERS = ["department", "cloud", "warehouse_id", "account_id"]
BITS = 32768  # users in one bitmap
NUMBERS = "user_name string, number long"


@dataclass(frozen=True)
class ActiveUsers:
    """The stored bitmaps of one deployment's cost table."""

    store: CostStore

    @property
    def bitmaps(self) -> PartitionedTable:
        columns = ", ".join([*[f"{c} string" for c in FILTERS], "bucket long", "users binary", f"{PARTITION} date"])
        schema = self.store.spark.createDataFrame([], columns).schema
        return PartitionedTable(self.store.spark, f"{self.store.root}/active_users", schema, PARTITION)

    def numbers(self) -> DataFrame:
        """Each user's number, from 1."""
        path = f"{self.store.root}/user_numbers"
        spark = self.store.spark
        return spark.read.schema(NUMBERS).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], NUMBERS)

    def _number(self, names: DataFrame) -> None:
        """Give new users the next numbers. Many new ones are numbered in groups, each filling bitmaps of its own."""
        new = names.where("user_name IS NOT NULL").distinct().join(self.numbers(), "user_name", "left_anti")
        count = new.count()
        if not count:
            return
        groups = -(-2 * count // BITS)
        taken = self.numbers().agg(F.coalesce(F.max("number"), F.lit(0))).first()[0]
        if groups > 1:
            taken = -(-taken // BITS) * BITS
        group = F.pmod(F.xxhash64("user_name"), F.lit(groups))
        place = F.row_number().over(Window.partitionBy(group).orderBy("user_name")) - 1
        number = F.floor(place / BITS) * (groups * BITS) + group * BITS + place % BITS + (taken + 1)
        new.select("user_name", number.cast("long").alias("number")).write.mode("append").parquet(f"{self.store.root}/user_numbers")

    def refresh(self, user_info: DataFrame, days: Iterable[dt.date]) -> None:
        """Replace the bitmaps of ``days`` by those of their cost rows."""
        days = list(days)
        detail = cost_detail(self.store.read_costs().where(F.col(PARTITION).isin(days)), user_info)
        self._number(detail.select("user_name"))
        cells = detail.join(self.numbers(), "user_name").groupBy(*FILTERS, PARTITION, F.bitmap_bucket_number("number").alias("bucket"))
        self.bitmaps.replace(cells.agg(F.bitmap_construct_agg(F.bitmap_bit_position("number")).alias("users")), days)

    def count(self, first: dt.date | str, last: dt.date | str, **filters: str) -> int:
        """Distinct users with a cost row between two days, both included, that passes the dashboard's filters."""
        rows = self.bitmaps.read().where(detail_filter(date_from=first, date_to=last, **filters))
        merged = rows.groupBy("bucket").agg(F.bitmap_count(F.bitmap_or_agg("users")).alias("users"))
        return merged.agg(F.coalesce(F.sum("users"), F.lit(0))).first()[0]

    def trailing(self, last: dt.date | str) -> DataFrame:
        """Users of the last 7 and 28 days, per filter value and day from the value's first to ``last``.

        Each day's bitmaps are merged into weeks, and four weeks into 28 days.
        """
        end, key = F.lit(as_date(last)), ["dimension", "value"]
        cells = dimension_values(self.bitmaps.read(), FILTERS)
        daily = cells.groupBy(*key, PARTITION, "bucket").agg(F.bitmap_or_agg("users").alias("users"))

        def spread(rows: DataFrame, since: str, steps: list[int]) -> DataFrame:
            """Each row on its own day and on later ones, with the number of days between."""
            later = rows.withColumn("step", F.explode(F.array(*[F.lit(s) for s in steps])))
            return later.withColumn("day", F.date_add(since, F.col("step"))).where(F.col("day") <= end)

        weeks = spread(daily, PARTITION, list(range(7))).groupBy(*key, "day", "bucket").agg(F.bitmap_or_agg("users").alias("users"))
        weeks = weeks.withColumnRenamed("day", "week_end")
        own = F.when(F.col("step") == 0, F.col("users"))
        merged = spread(weeks, "week_end", [0, 7, 14, 21]).groupBy(*key, "day", "bucket").agg(
            F.bitmap_count(F.bitmap_or_agg(own)).alias("week"), F.bitmap_count(F.bitmap_or_agg("users")).alias("month")
        )
        counts = merged.groupBy(*key, "day").agg(F.sum("week").alias("week"), F.sum("month").alias("month"))
        days = daily.groupBy(*key).agg(F.min(PARTITION).alias("first")).where(F.col("first") <= end)
        days = days.select(*key, F.explode(F.sequence("first", end)).alias("day"))
        named = [F.coalesce(c, F.lit(0)).cast("long").alias(n) for c, n in (("week", "users_7d"), ("month", "users_28d"))]
        return days.join(counts, [*key, "day"], "left").select(*key, "day", *named)
