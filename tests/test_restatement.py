"""Restating costs from stored statement sums, without the history."""

import datetime as dt
from dataclasses import replace
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from costsplit.operators.allocation import cost_agg_day
from costsplit.operators.prepare import history_prepared
from costsplit.plans import daily, restatement
from costsplit.plans.restatement import StatementSums, apply_price_correction
from costsplit.plans.store import CostStore
from costsplit.sources.readers import read_allocation_inputs

AS_OF = "2025-04-01"


def rows(frame):
    return sorted(map(str, frame.collect()))


def doubled(inputs, since="2025-03-01"):
    """The inputs with every price that holds in March doubled, for all its days."""
    late = F.col("price_end_time").isNull() | (F.col("price_end_time") > F.lit(since))
    price = F.struct((F.col("pricing.default") * 2).cast("decimal(10,2)").alias("default"))
    return replace(inputs, list_prices=inputs.list_prices.withColumn("pricing", F.when(late, price).otherwise(F.col("pricing"))))


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_sums_of_separate_statements_merge(spark, folder, request, tmp_path):
    inputs = read_allocation_inputs(spark, request.getfixturevalue(folder))
    prepared = history_prepared(inputs.query_history, AS_OF)
    late = F.crc32("statement_id") % 4 == 0
    sums = StatementSums(CostStore(spark, str(tmp_path)))
    sums.replace(prepared.where(~late), None)
    sums.add(prepared.where(late))
    assert rows(sums.allocate(inputs, AS_OF)) == rows(cost_agg_day(inputs, AS_OF))
    days = [dt.date(2025, 2, 3), dt.date(2025, 2, 4)]
    expected = cost_agg_day(inputs, AS_OF).where(F.col("billing_date").isin(days))
    assert rows(sums.allocate(inputs, AS_OF, dates=days)) == rows(expected)


def test_days_are_replaced_after_the_checkpoint(spark, sf0001, tmp_path):
    inputs, store = read_allocation_inputs(spark, sf0001), CostStore(spark, str(tmp_path))
    sums = StatementSums(store)
    for as_of in ("2025-02-10", AS_OF):
        daily.run_daily(store, inputs, as_of, sums=sums)
    assert rows(store.read_costs()) == rows(cost_agg_day(inputs, AS_OF))
    shorter = history_prepared(inputs.query_history, "2025-03-20", after="2025-03-10")
    sums.replace(shorter, dt.date(2025, 3, 10))
    assert sums.read().agg(F.max("billing_date")).first()[0] < dt.date(2025, 3, 20)


def test_correction_restates_without_history_and_once(spark, sf0001, tmp_path):
    inputs, store = read_allocation_inputs(spark, sf0001), CostStore(spark, str(tmp_path))
    sums = StatementSums(store)
    daily.run_daily(store, inputs, AS_OF, sums=sums)
    before = {r.billing_date: r.c for r in store.read_costs().groupBy("billing_date").agg(F.sum("dbu_cost").alias("c")).collect()}
    corrected = doubled(inputs)
    read = {part for file in sums.allocate(corrected, AS_OF).inputFiles() for part in file.split("/")}
    assert "statement_sums" in read and "query_history.parquet" not in read
    found = apply_price_correction(sums, corrected, AS_OF, "double")
    assert found.count() > 0 and found.where("adjustment != corrected - charged OR adjustment = 0").count() == 0
    expected = cost_agg_day(corrected, AS_OF)
    assert rows(store.read_costs()) == rows(expected)
    total = sum((r.adjustment for r in found.collect()), Decimal(0))
    assert total == expected.agg(F.sum("dbu_cost")).first()[0] - sum(before.values())
    assert rows(apply_price_correction(sums, corrected, AS_OF, "double")) == rows(found)
    assert apply_price_correction(sums, corrected, AS_OF, "double again").count() == 0


def test_a_stopped_correction_keeps_its_credits(spark, sf0001, tmp_path, monkeypatch):
    inputs, store = read_allocation_inputs(spark, sf0001), CostStore(spark, str(tmp_path))
    sums = StatementSums(store)
    daily.run_daily(store, inputs, AS_OF, sums=sums)
    expected = rows(restatement.credits(cost_agg_day(inputs, AS_OF), cost_agg_day(doubled(inputs), AS_OF)))
    whole = CostStore.replace_listed_days

    def stop(self, costs, days, written):
        whole(self, costs.where(F.col("billing_date") == written[0]), written[:1], written[:1])
        raise KeyboardInterrupt

    monkeypatch.setattr(CostStore, "replace_listed_days", stop)
    with pytest.raises(KeyboardInterrupt):
        apply_price_correction(sums, doubled(inputs), AS_OF, "double")
    monkeypatch.setattr(CostStore, "replace_listed_days", whole)
    assert rows(apply_price_correction(sums, doubled(inputs), AS_OF, "double")) == expected
    assert rows(store.read_costs()) == rows(cost_agg_day(doubled(inputs), AS_OF))
