"""Validated ingestion: declared types, quarantine, exact-copy removal, day partitions."""

import datetime as dt
from collections import Counter
from decimal import Decimal

from pyspark.sql import functions as F

from costsplit.plans import deliveries
from costsplit.sources import ingest, schemas
from costsplit.sources.readers import read_optional_input
from tests.factories import history, statement, ts, usage, usage_row


def test_history_load_quarantines_and_drops_exact_copies(spark, tmp_path):
    rows = [
        statement("a", "w", "wh", "u", ts(2025, 1, 10), statement_id="s1", total_task_duration_ms=5),
        statement("a", "w", "wh", "u", ts(2025, 1, 10), statement_id="s1", total_task_duration_ms=5),
        statement("a", "w", "wh", "u", ts(2025, 1, 10), statement_id="s1", total_task_duration_ms=6),
        statement("a", "w", "wh", "u", ts(2025, 1, 11, 23, 59, 59), statement_id="s2"),
    ]
    broken = list(statement("a", "w", "wh", "u", ts(2025, 1, 12), statement_id="s3"))
    broken[8] = None
    raw = history(spark, rows + [tuple(broken)])
    out = ingest.ingest(spark, raw, "query_history", str(tmp_path)).collect()
    assert sorted((r.statement_id, r.total_task_duration_ms, r.billing_date) for r in out) == [
        ("s1", 5, dt.date(2025, 1, 10)), ("s1", 6, dt.date(2025, 1, 10)), ("s2", None, dt.date(2025, 1, 11)),
    ]
    quarantine = spark.read.parquet(f"{tmp_path}/query_history_quarantine").collect()
    assert [r.reason for r in quarantine] == ["missing statement_text"]
    assert sorted(p.name for p in (tmp_path / "query_history").iterdir() if p.is_dir()) == [
        "billing_date=2025-01-10", "billing_date=2025-01-11",
    ]


def test_values_that_do_not_fit_their_type_are_quarantined(spark, tmp_path):
    raw = usage(spark, [usage_row("a", "w", "wh", dt.date(2025, 1, 10), 1, record="r1")])
    raw = raw.withColumn("usage_quantity", F.lit("not a number"))
    valid, quarantine = ingest.validate(raw, "billing_usage")
    assert valid.count() == 0
    assert [r.reason for r in quarantine.collect()] == [
        "usage_quantity does not fit decimal(10,4); missing usage_quantity"
    ]


def test_usage_copies_with_tags_are_kept_once(spark, tmp_path):
    row = list(usage_row("a", "w", "wh", dt.date(2025, 1, 10), 2, record="r1"))
    row[8] = {"team": "bi", "env": "prod"}
    other = list(row)
    other[8] = {"env": "prod", "team": "ml"}
    raw = spark.createDataFrame([tuple(row), tuple(row), tuple(other)], schemas.BILLING_USAGE)
    out = ingest.ingest(spark, raw, "billing_usage", str(tmp_path)).collect()
    assert sorted(r.custom_tags["team"] for r in out) == ["bi", "ml"]
    assert all(r.usage_quantity == Decimal("2.0000") for r in out)


def test_missing_infra_source_is_an_empty_table(spark, tmp_path):
    raw = read_optional_input(spark, str(tmp_path / "nothing-here"), "cloud_infra_cost")
    out = ingest.ingest(spark, raw, "cloud_infra_cost", str(tmp_path / "out"))
    assert out.count() == 0
    assert out.columns == [f.name for f in schemas.CLOUD_INFRA_COST.fields]


def test_a_delivery_is_read_once_in_full(spark, tmp_path):
    """Besides finding its days and its invalid rows; later deliveries too."""
    read = spark.sparkContext.accumulator(0)
    rows = [usage_row("a", "w", "wh", dt.date(2025, 1, 1 + i % 20), i, record=f"r{i:03}") for i in range(400)]

    def counted(row):
        read.add(1)
        return row

    raw = spark.createDataFrame(spark.sparkContext.parallelize(rows, 2).map(counted), schemas.BILLING_USAGE)
    for loads in (1, 2):
        deliveries.load(spark, {"billing_usage": raw}, str(tmp_path))
        assert read.value == loads * 3 * len(rows)
    assert ingest.read_ingested(spark, str(tmp_path), "billing_usage").count() == len(rows)


def test_write_tasks_get_equal_parts_of_long_and_short_days(spark, tmp_path):
    days = [1] * 6000 + [2 + i % 20 for i in range(4000)]  # one day has most of the rows
    rows = spark.createDataFrame([usage_row("a", "w", "wh", dt.date(2025, 1, d), 1, record=f"r{i}") for i, d in enumerate(days)], schemas.BILLING_USAGE)
    sizes = ingest.day_sizes(rows, "billing_usage")
    assert sizes == Counter(dt.date(2025, 1, d) for d in days)
    dealt = ingest.deduplicate(rows.union(rows), "billing_usage", sizes, 10).groupBy(F.spark_partition_id()).count().collect()
    assert len(dealt) == 10 and all(850 <= r["count"] <= 1150 for r in dealt)
    ingest.ingest(spark, rows, "billing_usage", str(tmp_path), 10)
    assert len(list(tmp_path.glob("billing_usage/*/*.parquet"))) <= 10 + len(sizes)
