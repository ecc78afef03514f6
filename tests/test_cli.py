"""The command-line runner."""

import pytest

from costsplit.__main__ import main


def test_lists_jobs(capsys):
    assert main(["jobs"]) == 0
    names = capsys.readouterr().out.split()
    assert "cost_agg_day" in names and "budget_alerts" in names


def test_daily_run_and_rewind(spark, sf0001, tmp_path, capsys):
    store = str(tmp_path / "store")
    assert main(["daily", "--data", sf0001, "--store", store, "--as-of", "2025-04-01"]) == 0
    first = capsys.readouterr().out
    assert first.startswith("checkpoint None -> 2025-")
    assert main(["daily", "--data", sf0001, "--store", store, "--as-of", "2025-04-01"]) == 0
    assert "0 days written" in capsys.readouterr().out
    assert main(["daily", "--data", sf0001, "--store", store, "--as-of", "2025-04-01", "--rewind-to", "2025-03-01"]) == 0
    assert capsys.readouterr().out.startswith("checkpoint 2025-03-01 -> ")


def test_job_writes_its_result(spark, sf0001, tmp_path):
    out = str(tmp_path / "total")
    assert main(["job", "total_cost", "--data", sf0001, "--out", out]) == 0
    assert spark.read.parquet(out).columns == ["currency_code", "total_cost"]
    with pytest.raises(Exception):
        main(["job", "total_cost", "--data", sf0001, "--out", out])


def test_daily_run_on_named_tables(spark, sf0001, tmp_path, capsys):
    names = ["query_history", "billing_usage", "list_prices", "cloud_infra_cost"]
    for name in names:
        spark.read.parquet(f"{sf0001}/{name}.parquet").createOrReplaceTempView(f"cli_{name}")
    tables = [part for name in names for part in ("--table", f"{name}=cli_{name}")]
    command = ["daily", "--store", str(tmp_path / "store"), "--database", "chargeback_cli", "--as-of", "2025-02-01"]
    assert main([*command, *tables]) == 0
    assert capsys.readouterr().out.startswith("checkpoint None -> 2025-01-31")
    assert spark.table("chargeback_cli.cost_agg_day").count() > 0
    with pytest.raises(SystemExit):
        main([*command, *tables[:2]])
