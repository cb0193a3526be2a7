"""Tenant lifecycle jobs: signups, deactivation, purge and local user sync.

Jobs that change the registry or user tables write new versions under a fresh
folder (``out``) and return their per-request or per-table results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantspark.functions.common import ts_lit
from tenantspark.operators import impact
from tenantspark.operators import lifecycle as ops
from tenantspark.session import fresh_dir, prepare
from tenantspark.sources.tables import BUSINESS_TABLES, read_table

PURGE_TABLES = ("tenants", "tenant_users", "products", "shop_orders", "order_items", "invoices", "audit_log")


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(prepare(spark), root, name)


def validate_signups(spark: SparkSession, root: str) -> DataFrame:
    """Check signup requests and give each its first failing reason, creating nothing."""
    assessed = ops.validate_signups(_t(spark, root, "signup_requests"), _t(spark, root, "tenants"),
                                  _t(spark, root, "tier_config"))
    return assessed.select("request_id", F.col("reason").isNull().alias("valid"), "reason")


def provision_signups(spark: SparkSession, root: str, out: str | None = None, now=None) -> DataFrame:
    """Validate signups and create the accepted tenants with limits, storage names and one admin."""
    out = out or fresh_dir(spark, "provision")
    tenants, tiers = _t(spark, root, "tenants"), _t(spark, root, "tier_config")
    assessed = ops.validate_signups(_t(spark, root, "signup_requests"), tenants, tiers)
    assessed.write.mode("errorifexists").parquet(f"{out}/assessments")
    assessed = spark.read.parquet(f"{out}/assessments")
    result, new_tenants, admins = ops.provision(assessed, tiers, ts_lit(now))
    tenants.unionByName(new_tenants).write.mode("errorifexists").parquet(f"{out}/tenants")
    _t(spark, root, "tenant_users").unionByName(admins).write.mode("errorifexists").parquet(f"{out}/tenant_users")
    assessed.where(F.col("reason").isNotNull()).write.mode("errorifexists").parquet(f"{out}/rejected_signups")
    return result


def deactivate_tenants(spark: SparkSession, root: str, out: str | None = None, now=None) -> DataFrame:
    """Deactivate the tenants named in deactivation requests; their data stays."""
    out = out or fresh_dir(spark, "deactivate")
    result, registry = ops.deactivate_tenants(_t(spark, root, "api_requests"), _t(spark, root, "tenants"), ts_lit(now))
    registry.write.mode("errorifexists").parquet(f"{out}/tenants")
    return result


DEACTIVATE_TENANTS_SQL = """
WITH t AS (SELECT DISTINCT target_tenant_id AS tenant_id FROM api_requests
           WHERE action = 'deactivate_tenant' AND caller_role = 'superadmin' AND target_tenant_id IS NOT NULL)
SELECT t.tenant_id,
       CASE WHEN r.tenant_id IS NULL OR r.status = 'deactivated' THEN 'rejected' ELSE 'deactivated' END AS outcome,
       CASE WHEN r.tenant_id IS NULL OR r.status = 'deactivated' THEN r.status ELSE 'deactivated' END AS status,
       CASE WHEN r.tenant_id IS NULL OR r.status = 'deactivated' THEN r.deactivated_at
            ELSE TIMESTAMPTZ '2027-01-01 00:00:00+00' END AS deactivated_at
FROM t LEFT JOIN tenants r USING (tenant_id)
"""


def purge_tenants(spark: SparkSession, root: str, tenant_ids: list[str] | None = None,
                  out: str | None = None) -> DataFrame:
    """Remove tenants with their users and business rows; audit rows stay.

    Without ``tenant_ids`` every deactivated tenant is purged. Ids missing from
    the registry remove nothing.
    """
    out = out or fresh_dir(spark, "purge")
    tenants = _t(spark, root, "tenants")
    if tenant_ids is None:
        ids = tenants.where(F.col("status") == "deactivated").select("tenant_id")
    else:
        ids = spark.createDataFrame([(i,) for i in tenant_ids], "tenant_id string").join(
            tenants.select("tenant_id"), "tenant_id", "left_semi")
    ids = ids.distinct().checkpoint(eager=True)
    results = []
    for name in PURGE_TABLES:
        table = _t(spark, root, name)
        if name == "audit_log":
            table.write.mode("errorifexists").parquet(f"{out}/{name}")
            results.append(table.agg(F.lit(name).alias("table_name"), F.lit(0).cast("bigint").alias("rows_removed"),
                                     F.count(F.lit(1)).alias("rows_kept")))
            continue
        flagged = ops.split_by_tenants(table, ids)
        flagged.where(~F.col("_purged")).drop("_purged").write.mode("errorifexists").parquet(f"{out}/{name}")
        results.append(flagged.agg(F.lit(name).alias("table_name"),
                                   F.count_if(F.col("_purged")).alias("rows_removed"),
                                   F.count_if(~F.col("_purged")).alias("rows_kept")))
    res = results[0]
    for r in results[1:]:
        res = res.unionByName(r)
    return res


PURGE_TENANTS_SQL = """
WITH ids AS (SELECT tenant_id FROM tenants WHERE status = 'deactivated')
SELECT 'tenants' AS table_name, count(*) FILTER (WHERE tenant_id IN (SELECT * FROM ids)) AS rows_removed,
       count(*) FILTER (WHERE tenant_id NOT IN (SELECT * FROM ids) OR tenant_id IS NULL) AS rows_kept FROM tenants
UNION ALL SELECT 'tenant_users', count(*) FILTER (WHERE tenant_id IN (SELECT * FROM ids)),
       count(*) FILTER (WHERE tenant_id NOT IN (SELECT * FROM ids) OR tenant_id IS NULL) FROM tenant_users
UNION ALL SELECT 'products', count(*) FILTER (WHERE tenant_id IN (SELECT * FROM ids)),
       count(*) FILTER (WHERE tenant_id NOT IN (SELECT * FROM ids) OR tenant_id IS NULL) FROM products
UNION ALL SELECT 'shop_orders', count(*) FILTER (WHERE tenant_id IN (SELECT * FROM ids)),
       count(*) FILTER (WHERE tenant_id NOT IN (SELECT * FROM ids) OR tenant_id IS NULL) FROM shop_orders
UNION ALL SELECT 'order_items', count(*) FILTER (WHERE tenant_id IN (SELECT * FROM ids)),
       count(*) FILTER (WHERE tenant_id NOT IN (SELECT * FROM ids) OR tenant_id IS NULL) FROM order_items
UNION ALL SELECT 'invoices', count(*) FILTER (WHERE tenant_id IN (SELECT * FROM ids)),
       count(*) FILTER (WHERE tenant_id NOT IN (SELECT * FROM ids) OR tenant_id IS NULL) FROM invoices
UNION ALL SELECT 'audit_log', 0, count(*) FROM audit_log
"""


def sync_local_users(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Copy users of database-per-tenant tenants into their local user tables; idempotent."""
    out = out or fresh_dir(spark, "local-users")
    local = _t(spark, root, "local_users")
    add = ops.local_users_to_add(_t(spark, root, "tenant_users"), _t(spark, root, "tenants"), local)
    add.write.mode("errorifexists").parquet(f"{out}/added")
    added = spark.read.parquet(f"{out}/added")
    (local.unionByName(added).hint("rebalance", "db_name").write.mode("errorifexists")
          .partitionBy("db_name").parquet(f"{out}/databases/local_users"))
    return added


SYNC_LOCAL_USERS_SQL = """
SELECT u.user_id, t.db_name, u.email, u.role, u.is_active, u.created_at
FROM tenant_users u JOIN tenants t ON t.tenant_id = u.tenant_id AND t.model = 'db_per_tenant'
WHERE u.user_id NOT IN (SELECT user_id FROM local_users)
"""


def delete_impact(spark: SparkSession, root: str, targets: DataFrame | None = None) -> DataFrame:
    """Which rows would go with the ``targets`` (default: all deactivated tenants and every row that
    an API request asks to delete), and which rows block a deletion."""
    tables = {name: _t(spark, root, name) for name in ("tenants", "tenant_users", *BUSINESS_TABLES)}
    if targets is None:
        targets = impact.requested_deletes(tables["tenants"], _t(spark, root, "api_requests"))
    return impact.delete_impact(targets, tables)


DELETE_IMPACT_SQL = """
WITH t AS (
  SELECT 'tenants' AS target_table, tenant_id AS target_key FROM tenants WHERE status = 'deactivated'
  UNION SELECT table_name, row_key FROM api_requests WHERE action = 'delete_data' AND table_name IN ('products', 'orders')
  UNION SELECT 'tenant_users', row_key FROM api_requests WHERE action = 'delete_user'),
r AS (
  SELECT 'tenants' AS table_name, tenant_id AS row_key, tenant_id, NULL AS order_id FROM tenants
  UNION ALL SELECT 'tenant_users', user_id, tenant_id, NULL FROM tenant_users
  UNION ALL SELECT 'products', product_id, tenant_id, NULL FROM products
  UNION ALL SELECT 'orders', order_id, tenant_id, NULL FROM shop_orders
  UNION ALL SELECT 'order_items', item_id, tenant_id, order_id FROM order_items
  UNION ALL SELECT 'invoices', invoice_id, tenant_id, NULL FROM invoices),
first AS (
  SELECT t.*, r.table_name, r.row_key FROM t JOIN r ON r.table_name = t.target_table AND r.row_key = t.target_key
  UNION SELECT t.*, r.table_name, r.row_key FROM t JOIN r ON t.target_table = 'tenants' AND r.tenant_id = t.target_key),
removed AS (
  SELECT * FROM first
  UNION SELECT f.target_table, f.target_key, r.table_name, r.row_key
  FROM first f JOIN r ON f.table_name = 'orders' AND r.order_id = f.row_key),
refers AS (
  SELECT 'orders' AS table_name, order_id AS row_key, 'tenant_users' AS parent, user_id AS parent_key FROM shop_orders
  UNION ALL SELECT 'order_items', item_id, 'products', product_id FROM order_items
  UNION ALL SELECT 'invoices', invoice_id, 'orders', order_id FROM invoices),
held AS (
  SELECT DISTINCT g.target_table, g.target_key, f.table_name, f.row_key
  FROM removed g JOIN refers f ON f.parent = g.table_name AND f.parent_key = g.row_key)
SELECT *, 'removed' AS effect FROM removed
UNION ALL SELECT *, 'blocks' FROM (SELECT * FROM held EXCEPT SELECT * FROM removed)
"""
