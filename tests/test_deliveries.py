"""Several deliveries into one table, and values that must not be stored or merged by mistake."""

import datetime as dt
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from costsplit.operators.allocation import cost_agg_day
from costsplit.operators.directory import parse_exports
from costsplit.operators.quality import leaf_columns, row_fingerprint
from costsplit.plans import quarter_close as qc
from costsplit.plans.store import CostStore
from costsplit.sources.ingest import ingest, read_raw, validate
from costsplit.sources.readers import read_allocation_inputs, read_input
from costsplit.streaming.chargeback import start_chargeback


@pytest.mark.parametrize("mode", ["static", "dynamic"])
def test_later_deliveries_add_to_stored_days(spark, sf0001, tmp_path, mode):
    before = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", mode)
    try:
        raw = read_raw(spark, sf0001, "query_history")
        late = F.crc32("statement_id") % 3 == 0
        for part in (raw.where(~late), raw.where(late), raw.where(late)):
            stored = ingest(spark, part, "query_history", str(tmp_path))
        assert stored.count() == raw.drop("compute").distinct().count()
        inputs = read_allocation_inputs(spark, sf0001)
        history = read_input(spark, str(tmp_path), "query_history")
        costs = cost_agg_day(replace(inputs, query_history=history), "2025-04-01")
        expected = cost_agg_day(replace(inputs, query_history=inputs.query_history.dropDuplicates(["statement_id"])), "2025-04-01")
        assert sorted(map(str, costs.collect())) == sorted(map(str, expected.collect()))
        plan = costs._jdf.queryExecution().executedPlan().toString()
        assert "PartitionFilters: [isnotnull(billing_date" in plan
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", before)


def test_rows_that_differ_only_inside_a_struct_differ(spark):
    frame = spark.createDataFrame([(("w", None),), ((None, "w"),), (None,)], "compute struct<warehouse_id:string,cluster_id:string>")
    assert frame.select(row_fingerprint(leaf_columns(frame.schema))).distinct().count() == 3


def test_rounded_numbers_are_quarantined(spark, sf0001):
    raw = read_raw(spark, sf0001, "billing_usage").limit(3).withColumn("usage_quantity", F.lit("1.23456789").cast("decimal(12,8)"))
    valid, quarantine = validate(raw, "billing_usage")
    assert (valid.count(), quarantine.count()) == (0, 3)


def test_json_with_repeated_keys_but_without_other_text_is_valid(spark):
    payloads = ['{"userPrincipalName": "b", "userPrincipalName": "a"}', '{"a":1} x', '{"a":1}, {"a":2}', '{"a":', ""]  # made up for the test
    exports = spark.createDataFrame([(str(i), dt.datetime(2025, 1, 1), p) for i, p in enumerate(payloads)], "object_id string, exported_at timestamp, payload string")
    good, quarantine = parse_exports(exports)
    assert [r.principal for r in good.collect()] == ["a"] and quarantine.count() == 4


def test_days_are_allocated_when_the_clock_passes_them(spark, sf0001, tmp_path):
    inputs = read_allocation_inputs(spark, sf0001)
    folders = {}
    for name in ("query_history", "billing_usage", "cloud_infra_cost"):
        folders[name] = f"{tmp_path}/{name}"
        getattr(inputs, name).coalesce(1).write.parquet(folders[name])
    store = CostStore(spark, f"{tmp_path}/store")
    for clock in (dt.date(2025, 2, 1), dt.date(2025, 4, 1)):  # no file arrives in between
        start_chargeback(spark, folders, inputs.list_prices, store, f"{tmp_path}/progress", lambda clock=clock: clock, partitions=4).awaitTermination()
    expected = cost_agg_day(inputs, "2025-04-01")
    assert sorted(map(str, store.read_costs().collect())) == sorted(map(str, expected.select(*store.read_costs().columns).collect()))


def test_replaced_days_are_not_read_back(spark, sf0001, tmp_path, monkeypatch):
    store = CostStore(spark, str(tmp_path))
    costs = cost_agg_day(read_allocation_inputs(spark, sf0001), "2025-02-01").checkpoint()
    days = sorted(r[0] for r in costs.select("billing_date").distinct().collect())
    with monkeypatch.context() as patched:
        patched.setattr(CostStore, "read_costs", lambda self: pytest.fail("the stored costs were read"))
        store.replace_listed_days(costs, days, days)
    store.replace_listed_days(costs.where(F.col("billing_date") == days[0]), days[:2], days[:1])
    assert store.stored_days() == [days[0], *days[2:]]


def test_a_stop_while_saving_leaves_a_readable_checkpoint(spark, tmp_path, monkeypatch):
    store = CostStore(spark, str(tmp_path))
    assert store.read_checkpoint() is None
    store.save_checkpoint("2025-01-01")
    write = CostStore._write_checkpoint

    def stop(self, day, path):
        if path == self.checkpoint_path:
            raise KeyboardInterrupt
        write(self, day, path)

    monkeypatch.setattr(CostStore, "_write_checkpoint", stop)
    with pytest.raises(KeyboardInterrupt):
        store.save_checkpoint("2025-01-02")
    assert store.read_checkpoint() == dt.date(2025, 1, 2)


def test_checkpoint_is_found_without_success_markers(spark, tmp_path):
    markers = "spark.hadoop.mapreduce.fileoutputcommitter.marksuccessfuljobs"
    settings = spark.sparkContext._jsc.hadoopConfiguration()
    settings.set(markers.removeprefix("spark.hadoop."), "false")
    try:
        store = CostStore(spark, str(tmp_path))
        for day in (dt.date(2025, 1, 1), dt.date(2025, 1, 3), dt.date(2025, 1, 2)):
            store.save_checkpoint(day)
            assert store.read_checkpoint() == day
        assert not list(tmp_path.glob("*/_SUCCESS"))
    finally:
        settings.unset(markers.removeprefix("spark.hadoop."))


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_deliveries_end_in_one_allocation_of_distinct_rows(spark, folder, request):
    data_dir = request.getfixturevalue(folder)
    inputs = read_allocation_inputs(spark, data_dir)

    def distinct(frame):  # maps can't be compared, their text can
        return frame.withColumn("_row", F.to_json(F.struct("*"))).dropDuplicates(["_row"]).drop("_row")

    once = {name: distinct(getattr(inputs, name)) for name in ("query_history", "billing_usage", "cloud_infra_cost")}
    expected = cost_agg_day(replace(inputs, **once), "2025-04-01")
    found = qc.chargeback_from_deliveries(spark, data_dir)
    assert sorted(map(str, found.select(*expected.columns).collect())) == sorted(map(str, expected.collect()))
