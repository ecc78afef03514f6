"""The user directory: which department each user belongs to.

``user_info`` holds one row per user and entity name (here ``department``).
It is built either from identity-provider exports joined to the account's
user list, or, when no identity provider is available, by a deterministic
demo assignment. Both are plain joins and aggregations, so they scale with
the number of users, and nothing is looked up per row on the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from costsplit.functions.dates import MICROS_PER_DAY, month_start
from costsplit.sources.schemas import USER_INFO_COLUMNS

ENTITY = "department"
DEPARTMENT_ATTRIBUTE = "extensionAttribute2"
COST_CENTER_ATTRIBUTE = "extensionAttribute3"

REPEATED_KEYS = "spark.sql.variant.allowDuplicateKeys"

# The three demo departments, in the order the hash picks them.
DEMO_DEPARTMENTS = ["R&D", "FE", "PS"]


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing white space, Unicode spaces included."""
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def principal_key(c: Column) -> Column:
    """Matching key of a user name or principal: trimmed and lower-cased."""
    return F.lower(strip_ws(c))


def parse_exports(directory_export: DataFrame, attribute: str = DEPARTMENT_ATTRIBUTE) -> tuple[DataFrame, DataFrame]:
    """Split exports into parsed rows and quarantined payloads that are not valid JSON.

    Parsed rows carry ``principal`` (userPrincipalName), ``display`` and the
    trimmed ``department`` (``attribute`` of onPremisesExtensionAttributes),
    NULL when missing. Of a key that an object repeats, the last value counts.
    """
    settings = directory_export.sparkSession.conf
    before = settings.get(REPEATED_KEYS)
    settings.set(REPEATED_KEYS, "true")  # Spark fixes this choice when the columns below are named
    try:
        return _parse(directory_export, attribute)
    finally:
        settings.set(REPEATED_KEYS, before)


def _parse(directory_export: DataFrame, attribute: str) -> tuple[DataFrame, DataFrame]:
    # As the only element of an array, a value followed by other text is not valid either.
    alone = F.try_parse_json(F.concat(F.lit("["), "payload", F.lit("]")))
    doc = F.when(F.try_variant_get(alone, "$[1]", "variant").isNull(), F.try_variant_get(alone, "$[0]", "variant"))
    parsed = directory_export.select("object_id", "exported_at", "payload", doc.alias("doc"))
    quarantine = parsed.where(F.col("doc").isNull()).select(
        "object_id", "exported_at", "payload", F.lit("payload is not valid JSON").alias("reason")
    )
    dept = F.try_variant_get("doc", f"$.onPremisesExtensionAttributes.{attribute}", "string")
    good = parsed.where(F.col("doc").isNotNull()).select(
        "object_id",
        "exported_at",
        F.try_variant_get("doc", "$.userPrincipalName", "string").alias("principal"),
        F.try_variant_get("doc", "$.displayName", "string").alias("display"),
        strip_ws(dept).alias("department"),
    )
    return good, quarantine


def matched_exports(
    account_users: DataFrame, directory_export: DataFrame, attribute: str = DEPARTMENT_ATTRIBUTE
) -> tuple[DataFrame, DataFrame]:
    """Export rows joined to the account user whose name matches their principal."""
    good, quarantine = parse_exports(directory_export, attribute)
    users = account_users.select("user_name", "user_id", "display_name", principal_key(F.col("user_name")).alias("k"))
    rows = good.select(principal_key(F.col("principal")).alias("k"), "exported_at", "department")
    return users.join(rows, "k", "inner").drop("k"), quarantine


def user_directory(
    account_users: DataFrame, directory_export: DataFrame, entity: str = ENTITY, attribute: str = DEPARTMENT_ATTRIBUTE
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Build ``user_info`` from the latest export of each account user.

    ``attribute`` is the directory attribute that holds the entity's value, such as the user's department.

    Returns (user_info, quarantined payloads, users dropped for lack of a
    department). Ties on ``exported_at`` keep the greatest department, a
    missing one last; an empty department drops the user.
    """
    matched, quarantine = matched_exports(account_users, directory_export, attribute)
    pick = F.struct("exported_at", F.col("department").isNotNull(), "department")
    latest = matched.groupBy("user_name", "user_id", "display_name").agg(F.max(pick).alias("w"))
    latest = latest.select(
        "user_name", "user_id", "display_name", F.col("w.department").alias("department"), F.col("w.exported_at").alias("exported_at")
    )
    has_dept = F.col("department").isNotNull() & (F.length("department") > 0)
    info = latest.where(has_dept).select(
        "user_name",
        "user_id",
        strip_ws(F.col("display_name")).alias("display_name"),
        F.lit(entity).alias("organizational_entity_name"),
        F.col("department").alias("organizational_entity_value"),
    )
    dropped = latest.where(~has_dept).select(
        "user_name", "user_id", "exported_at", F.lit("latest export has no department").alias("reason")
    )
    return info, quarantine, dropped


def demo_department(user_name: Column) -> Column:
    """A fixed department among the three demo values, from an MD5 hash of the name."""
    bucket = F.pmod(F.conv(F.substring(F.md5(user_name), 1, 8), 16, 10).cast("long"), F.lit(len(DEMO_DEPARTMENTS)))
    return F.element_at(F.array(*[F.lit(d) for d in DEMO_DEPARTMENTS]), (bucket + 1).cast("int"))


def bootstrap_directory(costs: DataFrame, entity: str = ENTITY) -> DataFrame:
    """Demo ``user_info``: every user in the cost table with a hashed department."""
    users = costs.where(F.col("user_name").isNotNull()).groupBy("user_name").agg(F.min("user_id").alias("user_id"))
    return users.select(
        "user_name",
        "user_id",
        F.col("user_name").alias("display_name"),
        F.lit(entity).alias("organizational_entity_name"),
        demo_department(F.col("user_name")).alias("organizational_entity_value"),
    ).select(*USER_INFO_COLUMNS)


def entity_members(user_info: DataFrame, entity: str = ENTITY, name: str = "department") -> DataFrame:
    """``user_name`` and entity value for one entity name."""
    return user_info.where(F.col("organizational_entity_name") == entity).select(
        "user_name", F.col("organizational_entity_value").alias(name)
    )


def department_history(account_users: DataFrame, directory_export: DataFrame) -> DataFrame:
    """Each user's department over time as validity intervals.

    Successive exports with the same department (missing or empty count as
    none) merge into one interval, which lasts until the next change.
    """
    matched, _ = matched_exports(account_users, directory_export)
    pick = F.struct(F.col("department").isNotNull(), "department")
    per_export = matched.groupBy("user_name", "exported_at").agg(F.max(pick).alias("w"))
    dept = F.col("w.department")
    per_export = per_export.select(
        "user_name", "exported_at", F.when(F.length(dept) > 0, dept).alias("department")
    )
    w = Window.partitionBy("user_name").orderBy("exported_at")
    prev = F.lag("department").over(w)
    first = F.row_number().over(w) == 1
    starts = per_export.select(
        "user_name",
        "department",
        "exported_at",
        (first | ~F.coalesce(prev.eqNullSafe(F.col("department")), F.lit(False))).alias("is_start"),
    ).where("is_start")
    return starts.select(
        "user_name",
        "department",
        F.col("exported_at").alias("valid_from"),
        F.lead("exported_at").over(w).alias("valid_to"),
    )


def membership_costs(costs: DataFrame, history: DataFrame) -> DataFrame:
    """Monthly costs per department, each day's charged to the department its user belonged to when the day ended (UTC).

    ``history`` has the rows of ``department_history``. Days before a user's
    first row take that row; costs of users without a row or a department count
    for the department ''. Costs are summed per user and day first, and each sum
    meets exactly one row of its user.
    """
    per_day = costs.groupBy("user_name", "billing_date", "currency_code").agg(F.sum("dbu_cost").alias("dbu"), F.sum("cloud_cost").alias("cloud"))
    first = F.row_number().over(Window.partitionBy("user_name").orderBy("valid_from")) == 1
    since = history.select(F.col("user_name").alias("member"), "department", F.when(~first, F.col("valid_from")).alias("since"), "valid_to")
    day_end = F.timestamp_micros((F.unix_date("billing_date") + 1).cast("long") * MICROS_PER_DAY)
    belongs = (F.col("user_name") == F.col("member")) & (F.col("since").isNull() | (F.col("since") < day_end)) & (
        F.col("valid_to").isNull() | (F.col("valid_to") >= day_end)
    )

    def money(column: str) -> Column:
        return F.coalesce(F.sum(column), F.lit(0)).cast("decimal(38,2)").alias(f"{column}_cost")

    return (
        per_day.join(since, belongs, "left")
        .groupBy(F.coalesce("department", F.lit("")).alias("department"), month_start("billing_date").alias("month"), "currency_code")
        .agg(money("dbu"), money("cloud"))
    )
