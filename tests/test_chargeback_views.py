"""Cluster charges, changed weights and cost-centre invoices, against plainer computations."""

from decimal import Decimal

import duckdb
import pytest
from pyspark.sql import functions as F

from costsplit.operators.allocation import cost_agg_day
from costsplit.plans import quarter_close as qc
from costsplit.sources.readers import read_allocation_inputs

CLUSTER_SQL = """
WITH statements AS (
    SELECT *, compute.cluster_id AS cluster_id, CAST(end_time AS DATE) AS day FROM read_parquet('{0}/query_history.parquet')
    WHERE compute.cluster_id IS NOT NULL AND compute.warehouse_id IS NULL AND end_time < TIMESTAMP '2025-04-01'
), scored AS (
    SELECT *, coalesce(0.80 * total_task_duration_ms / nullif(max(total_task_duration_ms) OVER pool, 0), 0)
            + coalesce(0.15 * execution_duration_ms / nullif(max(execution_duration_ms) OVER pool, 0), 0)
            + coalesce(0.05 * compilation_duration_ms / nullif(max(compilation_duration_ms) OVER pool, 0), 0) AS score
    FROM statements WINDOW pool AS (PARTITION BY account_id, workspace_id, cluster_id, day)
), users AS (
    SELECT account_id, workspace_id, cluster_id, day, executed_by, executed_by_user_id, sum(score) AS score FROM scored GROUP BY ALL
), shares AS (
    SELECT *, coalesce(100 * score / nullif(sum(score) OVER (PARTITION BY account_id, workspace_id, cluster_id, day), 0), 0) AS percent FROM users
), charges AS (
    SELECT account_id, workspace_id, usage_metadata.cluster_id AS cluster_id, usage_date AS day, cloud, currency_code, sum(cost) AS cost
    FROM read_parquet('{0}/cloud_infra_cost.parquet')
    WHERE usage_metadata.cluster_id IS NOT NULL AND usage_metadata.warehouse_id IS NULL GROUP BY ALL
)
SELECT executed_by, cluster_id, day, currency_code, percent, percent * cost / 100 AS cost
FROM shares JOIN charges USING (account_id, workspace_id, cluster_id, day)
"""


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_cluster_charges_match_per_statement_scores(spark, folder, request):
    data_dir = request.getfixturevalue(folder)
    found = sorted((str(r.user_name), r.cluster_id, r.billing_date, r.currency_code, float(r.contribution_percent), float(r.cloud_cost)) for r in qc.cluster_infra_chargeback(spark, data_dir).collect())
    wanted = sorted((str(r[0]), *r[1:4], float(r[4]), float(r[5])) for r in duckdb.sql(CLUSTER_SQL.format(data_dir)).fetchall())
    assert len(found) == len(wanted) > 0
    for one, other in zip(found, wanted, strict=True):
        assert one[:4] == other[:4] and one[4] == pytest.approx(other[4], abs=1e-9) and abs(one[5] - other[5]) <= 0.00501


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_weight_change_equals_two_allocations(spark, folder, request):
    data_dir = request.getfixturevalue(folder)
    inputs, total = read_allocation_inputs(spark, data_dir), F.coalesce("dbu_cost", F.lit(0)) + F.coalesce("cloud_cost", F.lit(0))
    found = {(r.user_name, r.user_id, r.month, r.currency_code): (r.current_cost, r.proposed_cost, r.change) for r in qc.weight_change_impact(spark, data_dir).collect()}
    keys = ["user_name", "user_id", F.trunc("billing_date", "month").alias("month"), "currency_code"]
    before, after = ({tuple(r)[:4]: r.total for r in cost_agg_day(inputs, qc.AS_OF, w).groupBy(*keys).agg(F.sum(total).alias("total")).collect()} for w in (qc.WEIGHTS, qc.PROPOSED_WEIGHTS))
    assert found == {k: (before[k], after[k], after[k] - before[k]) for k in before} and any(c for _, _, c in found.values())


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_invoices_split_the_bill(spark, folder, request):
    data_dir = request.getfixturevalue(folder)
    rows = qc.cost_center_invoices(spark, data_dir).collect()
    assert {r.line for r in rows} == {"cost_center", "unassigned", "unallocated"}
    assert all((r.cost_center == "") == (r.line != "cost_center") for r in rows)
    charged = cost_agg_day(read_allocation_inputs(spark, data_dir), qc.AS_OF).agg(F.sum("dbu_cost"), F.sum("cloud_cost")).first()
    for i, name in enumerate(["dbu_cost", "cloud_cost"]):
        assert sum((r[name] for r in rows if r.line != "unallocated"), Decimal(0)) == charged[i]
    priced = qc.usage_priced(spark, data_dir).where("billing_date < '2025-04-01'")
    bills = priced.groupBy(F.trunc("billing_date", "month").alias("month"), "currency_code").agg(F.round(F.sum("usage_quantity_cost"), 2).alias("bill"))
    for bill in bills.collect():
        assert sum(r.dbu_cost for r in rows if (r.month, r.currency_code) == (bill.month, bill.currency_code)) == bill.bill
