"""Registering the stored tables in the catalog."""

import datetime as dt
from dataclasses import fields

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from costsplit.operators.allocation import cost_agg_day
from costsplit.plans import daily
from costsplit.plans import quarter_close as qc
from costsplit.plans.catalog import create_tables, open_store
from costsplit.plans.store import CostStore
from costsplit.session import new_work_dir
from costsplit.sources.readers import Inputs, read_allocation_inputs, read_named_inputs


def test_stored_tables_are_queryable_by_name(spark, sf0001):
    store = CostStore(spark, new_work_dir(spark, "test-catalog"))
    daily.run_daily(store, read_allocation_inputs(spark, sf0001), dt.date(2025, 4, 1))
    names = create_tables(spark, "chargeback_test", store.root)
    assert "chargeback_test.cost_agg_day" in names
    n = spark.sql("SELECT count(*) FROM chargeback_test.cost_agg_day").first()[0]
    assert n == store.read_costs().count() > 0
    cp = spark.sql("SELECT last_processed_date FROM chargeback_test.checkpoint").first()[0]
    assert cp == store.read_checkpoint()
    again = create_tables(spark, "chargeback_test", store.root, recreate=True)
    assert again == names
    assert spark.sql("SELECT count(*) FROM chargeback_test.cost_agg_day").first()[0] == n


def test_each_run_is_visible_by_name(spark, sf0001):
    root = new_work_dir(spark, "test-named")
    names = {f.name: f"named_inputs_{f.name}" for f in fields(Inputs)}
    inputs = read_allocation_inputs(spark, sf0001)
    for name, view in names.items():  # other column order, and one more column
        frame = getattr(inputs, name)
        frame.select(*reversed(frame.columns), F.lit(1).alias("extra")).createOrReplaceTempView(view)
    for as_of in ("2025-03-01", "2025-04-01", "2025-04-01"):
        store = open_store(spark, "chargeback_named", root)
        daily.run_daily(store, read_named_inputs(spark, names), as_of)
        stored = spark.table("chargeback_named.cost_agg_day")
        expected = cost_agg_day(inputs, as_of)
        assert sorted(map(str, stored.select(*expected.columns).collect())) == sorted(map(str, expected.collect()))
        assert [r[0] for r in spark.table("chargeback_named.checkpoint").collect()] == [expected.agg(F.max("billing_date")).first()[0]]
    with pytest.raises(AnalysisException):
        read_named_inputs(spark, names | {"list_prices": "no_such_table"})
    with pytest.raises(ValueError, match="not under"):
        open_store(spark, "chargeback_named", root + "-other")


def test_catalog_job_equals_one_allocation(spark, odd):
    found, expected = qc.catalog_chargeback_run(spark, odd), qc.cost_agg_day(spark, odd)
    assert sorted(map(str, found.collect())) == sorted(map(str, expected.collect()))


def earlier_table(spark, root, database, columns):
    """A stored table of one day, made up for the test."""
    spark.sql(f"CREATE DATABASE {database}")
    spark.sql(f"CREATE TABLE {database}.cost_agg_day ({columns}, billing_date date) USING parquet PARTITIONED BY (billing_date) LOCATION '{root}/cost_agg_day'")
    spark.sql(f"INSERT INTO {database}.cost_agg_day (user_name, billing_date) VALUES ('earlier', DATE '2025-01-05')")
    CostStore(spark, root).save_checkpoint("2025-03-01")


def test_earlier_table_gains_columns(spark, sf0001):
    root = new_work_dir(spark, "test-upgrade")
    earlier_table(spark, root, "chargeback_earlier", "note string, user_name string, dbu decimal(38,2), dbu_contribution_percent decimal(20,15)")
    for _ in range(2):
        store = open_store(spark, "chargeback_earlier", root)
        daily.run_daily(store, read_allocation_inputs(spark, sf0001), "2025-04-01")
    stored = spark.table("chargeback_earlier.cost_agg_day")
    assert [(r.user_name, r.note, r.dbu_cost) for r in stored.where("billing_date <= '2025-03-01'").collect()] == [("earlier", None, None)]
    expected = cost_agg_day(read_allocation_inputs(spark, sf0001), "2025-04-01", after="2025-03-01")
    found = store.read_costs().where("billing_date > '2025-03-01'")
    assert sorted(map(str, found.collect())) == sorted(map(str, expected.collect())) != []
    assert stored.where("billing_date > '2025-03-01' AND note IS NULL").count() == expected.count()


def test_column_that_does_not_fit_stops_the_job(spark):
    root = new_work_dir(spark, "test-upgrade")
    earlier_table(spark, root, "chargeback_misfit", "user_name string, dbu_cost date")
    before = spark.table("chargeback_misfit.cost_agg_day").schema
    with pytest.raises(ValueError, match="dbu_cost is date"):
        open_store(spark, "chargeback_misfit", root)
    assert spark.table("chargeback_misfit.cost_agg_day").schema == before
    assert spark.table("chargeback_misfit.cost_agg_day").count() == 1 and CostStore(spark, root).read_checkpoint() == dt.date(2025, 3, 1)
