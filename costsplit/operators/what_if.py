"""What a change of the metric weights would have cost each user."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costsplit.functions.dates import month_start
from costsplit.functions.money import money_share
from costsplit.functions.weights import validate_weights
from costsplit.operators.allocation import bill_inputs, counted_statements, pool_bill, pool_sums, share_percent, with_bills
from costsplit.operators.prepare import history_prepared
from costsplit.sources.readers import Inputs
from costsplit.sources.schemas import POOL


def weight_change_impact(
    inputs: Inputs, as_of: dt.date | str, current: Mapping[str, float] | None, proposed: Mapping[str, float]
) -> DataFrame:
    """Monthly cost per user and currency under the ``current`` and the ``proposed`` weights, and the change.

    The history is read and summed once for the metrics of both. Nothing is stored.
    """
    current, proposed = validate_weights(current), validate_weights(proposed)
    prepared = history_prepared(inputs.query_history, as_of)
    shares = pool_sums(counted_statements(prepared), {**current, **proposed}).select(
        *POOL,
        "user_name",
        "user_id",
        share_percent(current, "s", "ps", "px").alias("current"),
        share_percent(proposed, "s", "ps", "px").alias("proposed"),
    )
    priced, infra = bill_inputs(inputs, as_of)
    rows = with_bills(shares, pool_bill(priced), infra)

    def cost(percent: str) -> Column:
        parts = [(F.col("amount"), "decimal(20,6)"), (F.col("cost"), "decimal(20,2)")]
        dbu, cloud = (F.coalesce(money_share(F.col(percent), value, kind), F.lit(0)) for value, kind in parts)
        return F.sum(dbu + cloud).cast("decimal(38,2)").alias(f"{percent}_cost")

    costs = rows.groupBy("user_name", "user_id", month_start("billing_date").alias("month"), "currency_code").agg(cost("current"), cost("proposed"))
    return costs.withColumn("change", (F.col("proposed_cost") - F.col("current_cost")).cast("decimal(38,2)"))
