"""Declared schemas of the inputs and of the tables this library owns.

Inputs are read with these schemas rather than inferred ones, so a file
with a missing or renamed column fails loudly instead of silently changing
the plan. ``REQUIRED`` lists the columns the platform documents as NOT NULL;
ingestion quarantines rows that break it.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
L = T.LongType()
TS = T.TimestampType()
D = T.DateType()


def _f(name: str, dtype: T.DataType) -> T.StructField:
    return T.StructField(name, dtype, True)


COMPUTE = T.StructType([_f("type", S), _f("cluster_id", S), _f("warehouse_id", S)])

QUERY_HISTORY = T.StructType(
    [
        _f("account_id", S),
        _f("workspace_id", S),
        _f("statement_id", S),
        _f("executed_by", S),
        _f("session_id", S),
        _f("execution_status", S),
        _f("compute", COMPUTE),
        _f("executed_by_user_id", S),
        _f("statement_text", S),
        _f("statement_type", S),
        _f("error_message", S),
        _f("client_application", S),
        _f("client_driver", S),
        _f("start_time", TS),
        _f("end_time", TS),
        _f("update_time", TS),
        _f("total_duration_ms", L),
        _f("total_task_duration_ms", L),
        _f("waiting_for_compute_duration_ms", L),
        _f("waiting_at_capacity_duration_ms", L),
        _f("execution_duration_ms", L),
        _f("compilation_duration_ms", L),
        _f("result_fetch_duration_ms", L),
        _f("read_partitions", L),
        _f("pruned_files", L),
        _f("read_files", L),
        _f("read_rows", L),
        _f("produced_rows", L),
        _f("read_bytes", L),
        _f("read_io_cache_percent", T.IntegerType()),
        _f("spilled_local_bytes", L),
        _f("written_bytes", L),
        _f("shuffle_read_bytes", L),
        _f("from_results_cache", T.BooleanType()),
    ]
)

LIST_PRICES = T.StructType(
    [
        _f("account_id", S),
        _f("cloud", S),
        _f("sku_name", S),
        _f("currency_code", S),
        _f("usage_unit", S),
        _f("pricing", T.StructType([_f("default", T.DecimalType(10, 2))])),
        _f("price_start_time", TS),
        _f("price_end_time", TS),
    ]
)

BILLING_USAGE = T.StructType(
    [
        _f("record_id", S),
        _f("account_id", S),
        _f("workspace_id", S),
        _f("sku_name", S),
        _f("cloud", S),
        _f("usage_start_time", TS),
        _f("usage_end_time", TS),
        _f("usage_date", D),
        _f("custom_tags", T.MapType(S, S)),
        _f("usage_unit", S),
        _f("usage_quantity", T.DecimalType(10, 4)),
        _f("usage_metadata", T.StructType([_f("warehouse_id", S)])),
    ]
)

CLOUD_INFRA_COST = T.StructType(
    [
        _f("account_id", S),
        _f("cloud", S),
        _f("record_id", S),
        _f("cloud_account_id", S),
        _f("workspace_id", S),
        _f("usage_start_time", TS),
        _f("usage_end_time", TS),
        _f("usage_date", D),
        _f("cost", T.DecimalType(38, 2)),
        _f("currency_code", S),
        _f(
            "usage_metadata",
            T.StructType([_f("cluster_id", S), _f("warehouse_id", S), _f("instance_pool_id", S)]),
        ),
    ]
)

ACCOUNT_USERS = T.StructType(
    [_f("user_name", S), _f("user_id", S), _f("display_name", S), _f("active", T.BooleanType())]
)

DIRECTORY_EXPORT = T.StructType([_f("object_id", S), _f("exported_at", TS), _f("payload", S)])

BUDGET_PLAN = T.StructType(
    [
        _f("organizational_entity_name", S),
        _f("organizational_entity_value", S),
        _f("dbu_cost_limit", T.DecimalType(38, 2)),
        _f("cloud_cost_limit", T.DecimalType(38, 2)),
        _f("currency_code", S),
        _f("effective_start_date", D),
        _f("effective_end_date", D),
    ]
)

INPUTS: dict[str, T.StructType] = {
    "query_history": QUERY_HISTORY,
    "billing_usage": BILLING_USAGE,
    "list_prices": LIST_PRICES,
    "cloud_infra_cost": CLOUD_INFRA_COST,
    "account_users": ACCOUNT_USERS,
    "directory_export": DIRECTORY_EXPORT,
    "budget_plan": BUDGET_PLAN,
}

# Columns the platform documents as always set.
REQUIRED: dict[str, list[str]] = {
    "query_history": [
        "account_id",
        "workspace_id",
        "statement_id",
        "executed_by",
        "session_id",
        "execution_status",
        "executed_by_user_id",
        "statement_text",
        "end_time",
    ],
    "billing_usage": [
        "record_id",
        "account_id",
        "workspace_id",
        "sku_name",
        "cloud",
        "usage_start_time",
        "usage_end_time",
        "usage_date",
        "usage_unit",
        "usage_quantity",
    ],
    "cloud_infra_cost": [
        "account_id",
        "cloud",
        "record_id",
        "cloud_account_id",
        "workspace_id",
        "usage_start_time",
        "usage_end_time",
        "usage_date",
        "cost",
        "currency_code",
    ],
    "list_prices": ["account_id", "cloud", "sku_name", "currency_code", "usage_unit", "price_start_time"],
    "account_users": ["user_name", "user_id", "display_name", "active"],
    "directory_export": ["object_id", "exported_at", "payload"],
    "budget_plan": [
        "organizational_entity_name",
        "organizational_entity_value",
        "dbu_cost_limit",
        "cloud_cost_limit",
        "currency_code",
        "effective_start_date",
    ],
}

# Owned tables.

COST_AGG_DAY = T.StructType(
    [
        _f("user_name", S),
        _f("user_id", S),
        _f("cloud", S),
        _f("billing_date", D),
        _f("account_id", S),
        _f("warehouse_id", S),
        _f("workspace_id", S),
        _f("dbu", T.DecimalType(38, 2)),
        _f("dbu_cost", T.DecimalType(38, 2)),
        _f("cloud_cost", T.DecimalType(38, 2)),
        _f("currency_code", S),
        _f("dbu_contribution_percent", T.DecimalType(17, 14)),
    ]
)
COST_AGG_DAY_COLUMNS = [f.name for f in COST_AGG_DAY.fields]
COST_AGG_DAY_REQUIRED = [
    "user_name",
    "user_id",
    "cloud",
    "billing_date",
    "account_id",
    "warehouse_id",
    "workspace_id",
    "currency_code",
]
COST_AGG_DAY_KEY = [
    "user_name",
    "cloud",
    "billing_date",
    "account_id",
    "warehouse_id",
    "workspace_id",
    "currency_code",
]

USER_INFO = T.StructType(
    [
        _f("user_name", S),
        _f("user_id", S),
        _f("display_name", S),
        _f("organizational_entity_name", S),
        _f("organizational_entity_value", S),
    ]
)
USER_INFO_COLUMNS = [f.name for f in USER_INFO.fields]

BUDGET = BUDGET_PLAN
BUDGET_COLUMNS = [f.name for f in BUDGET.fields]
BUDGET_REQUIRED = REQUIRED["budget_plan"]
BUDGET_KEY = ["organizational_entity_name", "organizational_entity_value", "effective_start_date"]

CHECKPOINT = T.StructType([_f("last_processed_date", D)])

POOL = ["account_id", "workspace_id", "warehouse_id", "billing_date"]
