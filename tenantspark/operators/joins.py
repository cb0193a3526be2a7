"""Joins between tenants, users, requests and business rows.

Every join between business tables includes ``tenant_id``, so a row never
reaches another tenant's parent. No side is forced into a broadcast: the
registry grows with the platform, so adaptive execution decides from measured
sizes and splits skewed partitions when one tenant dominates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

READ_ACTIONS = ("read_data", "read_users", "read_tenant_audit")
DATA_WRITE_ACTIONS = ("insert_data", "update_data", "delete_data")
USER_WRITE_ACTIONS = ("create_user", "update_user", "delete_user")
PLATFORM_ACTIONS = ("provision_tenant", "deactivate_tenant", "list_tenants",
                    "platform_metrics", "platform_audit")
DATA_WRITERS = ("tenant_admin", "tenant_user")
USER_WRITERS = ("tenant_admin",)


def order_detail(items: DataFrame, products: DataFrame,
                 order_ids: Sequence[str] | None = None) -> DataFrame:
    """Line items with their product's name; items whose product is in another tenant drop out."""
    if order_ids is not None:
        items = items.where(F.col("order_id").isin(list(order_ids)))
    names = products.select("tenant_id", "product_id", F.col("name").alias("product_name"))
    return (items.join(names, ["tenant_id", "product_id"], "inner")
                 .select("item_id", "order_id", "tenant_id", "product_name", "quantity",
                         "unit_price", "line_total"))


def login_requests(requests: DataFrame) -> DataFrame:
    """Login requests, one row per request id."""
    return (requests.where(F.col("action") == "login")
                    .select("request_id", "email").dropDuplicates(["request_id"]))


def account_eligibility(logins: DataFrame, users: DataFrame, tenants: DataFrame) -> DataFrame:
    """For each login and each account with exactly that email: the first failing test.

    unknown_email, then disabled, then tenant_inactive, else eligible. Emails
    match exactly, case and white space included; no password is checked.
    """
    accounts = users.select("email", "user_id", "tenant_id", "is_active")
    status = tenants.select("tenant_id", F.col("status").alias("tenant_status"))
    matched = (logins.join(accounts, "email", "left")
                     .join(status, "tenant_id", "left"))
    result = (F.when(F.col("user_id").isNull(), "unknown_email")
               .when(~F.coalesce(F.col("is_active"), F.lit(False)), "disabled")
               .when(~F.coalesce(F.col("tenant_status") == "active", F.lit(False)), "tenant_inactive")
               .otherwise("eligible"))
    return matched.select("request_id", "email", "user_id", "tenant_id", result.alias("result"))


def lookup_tenants(keys: DataFrame, tenants: DataFrame, by: str = "tenant_id") -> DataFrame:
    """Registry columns for each distinct key (a tenant id or a slug); unknown keys get nulls."""
    if by not in ("tenant_id", "slug"):
        raise ValueError("by must be tenant_id or slug")
    reg = tenants.select(F.col(by).alias("key"), "tenant_id", "name", "slug", "model", "tier", "status")
    if by == "slug":
        reg = reg.select("key", "tenant_id", "name", F.col("key").alias("slug"), "model", "tier", "status")
    return (keys.select("key").distinct().join(reg, "key", "left")
                .select("key", "tenant_id", "name", "slug", "model", "tier", "status"))


def authorize(requests: DataFrame, tenants: DataFrame) -> DataFrame:
    """Adds ``allowed`` and ``reason`` ('role', 'tenant', 'tenant_inactive') to each request."""
    status = tenants.select(F.col("tenant_id").alias("target_tenant_id"),
                            F.col("status").alias("_target_status"))
    r = requests.join(status, "target_tenant_id", "left")
    action, role = F.col("action"), F.col("caller_role")
    own = F.coalesce(F.col("caller_tenant_id") == F.col("target_tenant_id"), F.lit(False))
    active = F.coalesce(F.col("_target_status") == "active", F.lit(False))
    is_read = action.isin(*READ_ACTIONS)
    is_data = action.isin(*DATA_WRITE_ACTIONS)
    is_user = action.isin(*USER_WRITE_ACTIONS)
    is_platform = action.isin(*PLATFORM_ACTIONS)
    known = is_read | is_data | is_user | is_platform
    reason = (F.when(action == "login", F.lit(None))
               .when(role.isNull() | ~known, "role")
               .when(is_read & (role == "superadmin"), F.lit(None))
               .when(is_read & ~role.isin("tenant_admin", "tenant_user", "tenant_readonly"), "role")
               .when(is_read & ~own, "tenant")
               .when(is_read, F.lit(None))
               .when(is_platform, F.when(role == "superadmin", F.lit(None)).otherwise("role"))
               .when(is_data & ~role.isin(*DATA_WRITERS), "role")
               .when(is_user & ~role.isin(*USER_WRITERS), "role")
               .when(~own, "tenant")
               .when(~active, "tenant_inactive")
               .otherwise(F.lit(None))).cast("string")
    return (r.withColumn("reason", reason).drop("_target_status")
             .withColumn("allowed", F.col("reason").isNull()))


def authorize_requests(requests: DataFrame, tenants: DataFrame) -> DataFrame:
    """Allowed or denied, with a reason, for each distinct API request."""
    once = requests.dropDuplicates(["request_id"])
    return authorize(once, tenants).select("request_id", "allowed", "reason")
