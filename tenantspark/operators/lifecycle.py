"""Tenant lifecycle as batch operators: validate and provision signups, deactivate,
purge, and copy users into database-per-tenant tenants' local user tables.

Signups are assessed as if provisioned one after another in arrival order
(received_at, then request_id): a request that passes the field, slug, tier and
model checks takes its name and slug unless the registry or an earlier accepted
request holds them. Holders are found with aggregations, in rounds that only
ever reject a request behind a certain holder, so one pass over a key held by
many requests never sorts them in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenantspark.functions.common import ts_lit
from tenantspark.functions.text import db_name_for, is_valid_slug, schema_name_for
from tenantspark.operators.mutations import stable_id
from tenantspark.sources.tables import SCHEMAS

REQUIRED_FIELDS = ("name", "slug", "tier", "model", "admin_email")


def _arrival() -> Column:
    return F.struct(F.col("received_at"), F.col("request_id"))


def static_signup_reason(reqs: DataFrame, tenants: DataFrame, tiers: DataFrame) -> DataFrame:
    """Adds ``reason`` from the checks that need no other request:
    missing_field, invalid_slug, unknown_tier, model_not_allowed, and name or slug already
    in the registry."""
    allowed = tiers.select(F.col("tier"), F.col("allowed_models").alias("_allowed"), F.lit(True).alias("_tier_ok"))
    names = tenants.select(F.col("name")).distinct().withColumn("_name_taken", F.lit(True))
    slugs = tenants.select(F.col("slug")).distinct().withColumn("_slug_taken", F.lit(True))
    r = (reqs.join(allowed, "tier", "left").join(names, "name", "left").join(slugs, "slug", "left"))
    missing = F.lit(False)
    for c in REQUIRED_FIELDS:
        missing = missing | F.coalesce(F.col(c) == "", F.lit(True))
    reason = (F.when(missing, "missing_field")
               .when(~is_valid_slug("slug"), "invalid_slug")
               .when(F.col("_tier_ok").isNull(), "unknown_tier")
               .when(~F.coalesce(F.array_contains("_allowed", F.col("model")), F.lit(False)), "model_not_allowed")
               .when(F.col("_name_taken").isNotNull(), "name_taken")
               .when(F.col("_slug_taken").isNotNull(), "slug_taken"))
    return r.withColumn("reason", reason).drop("_allowed", "_tier_ok", "_name_taken", "_slug_taken")


def validate_signups(requests: DataFrame, tenants: DataFrame, tiers: DataFrame) -> DataFrame:
    """Each distinct signup request with its first failing reason (null when it would be provisioned)."""
    reqs = requests.dropDuplicates(["request_id"])
    assessed = static_signup_reason(reqs, tenants, tiers).checkpoint(eager=True)
    spark = requests.sparkSession
    lost = spark.createDataFrame([], "request_id string")
    while True:
        live = assessed.where(F.col("reason").isNull()).join(lost, "request_id", "left_anti")
        first_name = live.groupBy("name").agg(F.min(_arrival()).alias("_fn"))
        first_slug = live.groupBy("slug").agg(F.min(_arrival()).alias("_fs"))
        marked = live.join(first_name, "name").join(first_slug, "slug")
        certain = marked.where((F.col("_fn") == _arrival()) & (F.col("_fs") == _arrival()))
        cn = certain.select("name", F.col("received_at").alias("_cn_at"), F.col("request_id").alias("_cn_id"))
        cs = certain.select("slug", F.col("received_at").alias("_cs_at"), F.col("request_id").alias("_cs_id"))
        behind_name = marked.join(cn, "name").where(F.struct("_cn_at", "_cn_id") < _arrival()).select("request_id")
        behind_slug = marked.join(cs, "slug").where(F.struct("_cs_at", "_cs_id") < _arrival()).select("request_id")
        losers = behind_name.unionByName(behind_slug).distinct().checkpoint(eager=True)
        if losers.isEmpty():
            break
        lost = lost.unionByName(losers).checkpoint(eager=True)
    # Which key was taken is read off the final holders: a name can go to a request that was still open
    # when another one had already lost its slug.
    holders = (assessed.where(F.col("reason").isNull()).join(lost, "request_id", "left_anti")
                       .select("name", _arrival().alias("_holder")))
    out = assessed.join(lost.withColumn("_lost", F.lit(True)), "request_id", "left").join(holders, "name", "left")
    taken = F.when(F.col("_holder") < _arrival(), "name_taken").otherwise("slug_taken")
    return out.withColumn("reason", F.coalesce("reason", F.when(F.col("_lost"), taken))).drop("_lost", "_holder")


def provision(assessed: DataFrame, tiers: DataFrame, now: Column) -> tuple[DataFrame, DataFrame, DataFrame]:
    """From validated signups: (per-request result, new registry rows, new admin users)."""
    limits = tiers.select("tier", "max_users", "max_storage_gb")
    ok = F.col("reason").isNull()
    r = assessed.join(limits, "tier", "left")
    tid = stable_id("tenants", "request_id")
    result = r.select(
        "request_id", F.when(ok, "accepted").otherwise("rejected").alias("outcome"), "reason",
        F.when(ok, tid).alias("tenant_id"), F.when(ok, schema_name_for("slug", "model")).alias("schema_name"),
        F.when(ok, db_name_for("slug", "model")).alias("db_name"),
        F.when(ok, F.col("max_users")).alias("max_users"), F.when(ok, F.col("max_storage_gb")).alias("max_storage_gb"))
    acc = r.where(ok)
    new_tenants = acc.select(
        tid.alias("tenant_id"), "name", "slug", "tier", "model", F.lit("active").alias("status"),
        schema_name_for("slug", "model").alias("schema_name"), db_name_for("slug", "model").alias("db_name"),
        "max_users", "max_storage_gb", now.alias("created_at"), now.alias("updated_at"),
        F.lit(None).cast("timestamp").alias("deactivated_at"),
        F.coalesce(F.col("metadata"), F.lit("{}")).alias("metadata"))
    admins = acc.select(
        stable_id("users", F.concat(F.lit("admin:"), F.col("request_id"))).alias("user_id"), tid.alias("tenant_id"),
        F.col("admin_email").alias("email"), F.col("admin_password_hash").alias("password_hash"),
        F.lit("tenant_admin").alias("role"), F.lit(True).alias("is_active"),
        F.lit(None).cast("timestamp").alias("last_login_at"), now.alias("created_at"), now.alias("updated_at"),
        F.lit("{}").alias("metadata"))
    return result, new_tenants, admins


def deactivate_tenants(requests: DataFrame, tenants: DataFrame, now: Column) -> tuple[DataFrame, DataFrame]:
    """Deactivation of the tenants named by superadmin requests: (per-tenant result, new registry).

    Unknown or already deactivated tenants are rejected; active and suspended ones
    are deactivated. Business rows are untouched.
    """
    targets = (requests.where((F.col("action") == "deactivate_tenant") & (F.col("caller_role") == "superadmin")
                              & F.col("target_tenant_id").isNotNull())
                       .select(F.col("target_tenant_id").alias("tenant_id")).distinct())
    reg = tenants.select("tenant_id", "status", "deactivated_at", F.lit(True).alias("_known"))
    r = targets.join(reg, "tenant_id", "left")
    ok = F.col("_known").isNotNull() & (F.col("status") != "deactivated")
    result = r.select("tenant_id", F.when(ok, "deactivated").otherwise("rejected").alias("outcome"),
                      F.when(ok, F.lit("deactivated")).otherwise(F.col("status")).alias("status"),
                      F.when(ok, now).otherwise(F.col("deactivated_at")).alias("deactivated_at"))
    done = result.where(F.col("outcome") == "deactivated").select("tenant_id", F.lit(True).alias("_done"))
    new = tenants.join(done, "tenant_id", "left")
    cols = []
    for f in SCHEMAS["tenants"].fields:
        if f.name == "status":
            cols.append(F.when(F.col("_done"), F.lit("deactivated")).otherwise(F.col("status")).alias("status"))
        elif f.name in ("deactivated_at", "updated_at"):
            cols.append(F.when(F.col("_done"), now).otherwise(F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return result, new.select(*cols)


def split_by_tenants(table: DataFrame, ids: DataFrame) -> DataFrame:
    """Adds ``_purged``: whether the row's tenant is in ``ids`` (one column ``tenant_id``)."""
    return table.join(ids.distinct().withColumn("_purged", F.lit(True)), "tenant_id", "left").withColumn(
        "_purged", F.coalesce(F.col("_purged"), F.lit(False)))


def local_users_to_add(users: DataFrame, tenants: DataFrame, local_users: DataFrame) -> DataFrame:
    """Users of database-per-tenant tenants not yet in their local user table (by user id)."""
    dbs = tenants.where(F.col("model") == "db_per_tenant").select("tenant_id", "db_name")
    missing = users.join(dbs, "tenant_id").join(local_users.select("user_id"), "user_id", "left_anti")
    return missing.select("user_id", "db_name", "email", "role", "is_active", "created_at")
