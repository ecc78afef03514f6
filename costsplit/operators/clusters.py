"""Splitting the infrastructure charges of all-purpose and job clusters among their users.

A pool here is one cluster on one day. Users are scored as in the warehouse
allocation; usage records name no cluster, so there is no DBU cost to split.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costsplit.functions.dates import as_date
from costsplit.functions.money import money_share
from costsplit.functions.weights import validate_weights
from costsplit.operators.allocation import pool_sums, share_percent
from costsplit.operators.prepare import history_prepared

CLUSTER_POOL = ["account_id", "workspace_id", "cluster_id", "billing_date"]


def cluster_costs(
    history: DataFrame, infra: DataFrame, as_of: dt.date | str, weights: Mapping[str, float] | None = None
) -> DataFrame:
    """Each user's part of a cluster-day's charges, per cloud and currency, for days before ``as_of``.

    Statements and charges that name a warehouse are left to the warehouse
    allocation. Cluster-days without statements or without charges give no rows.
    """
    weights = validate_weights(weights)
    statements = history_prepared(history.withColumn("cluster_id", F.col("compute.cluster_id")), as_of)
    statements = statements.where("cluster_id IS NOT NULL AND warehouse_id IS NULL")
    cluster = F.col("usage_metadata.cluster_id")
    charges = infra.where(cluster.isNotNull() & F.col("usage_metadata.warehouse_id").isNull() & (F.col("usage_date") < F.lit(as_date(as_of))))
    keys = ["account_id", "workspace_id", cluster.alias("cluster_id"), F.col("usage_date").alias("billing_date")]
    charges = charges.groupBy(*keys, "cloud", "currency_code").agg(F.sum("cost").alias("cost"))
    percent = share_percent(weights, "s", "ps", "px").alias("contribution_percent")
    shares = pool_sums(statements, weights, CLUSTER_POOL).select(*CLUSTER_POOL, "user_name", "user_id", percent)
    return shares.join(charges, CLUSTER_POOL).select(
        "user_name",
        "user_id",
        "cloud",
        "billing_date",
        "account_id",
        "workspace_id",
        "cluster_id",
        money_share(F.col("contribution_percent"), F.col("cost"), "decimal(20,2)").alias("cloud_cost"),
        "currency_code",
        "contribution_percent",
    )
