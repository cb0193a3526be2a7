"""Listing, search, top-k and lookup jobs over the platform tables under ``root``.

Jobs that show one tenant take ``tenant_id``; without one they show the
smallest registered tenant id, a stable default for scheduled runs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantspark.operators import joins, listings
from tenantspark.session import prepare
from tenantspark.sources.tables import API_TABLE_NAMES, read_table

FIRST_TENANT_SQL = "(SELECT min(tenant_id) FROM tenants)"


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(prepare(spark), root, name)


def _tenant(spark: SparkSession, root: str, tenant_id: str | None) -> str | None:
    return tenant_id if tenant_id is not None else listings.first_tenant(_t(spark, root, "tenants"))


def list_tenants(spark: SparkSession, root: str, status: str | None = None,
                 model: str | None = None, tier: str | None = None) -> DataFrame:
    """Tenants filtered by status, model and tier, newest first."""
    return listings.list_tenants(_t(spark, root, "tenants"), status, model, tier)


LIST_TENANTS_SQL = """
SELECT tenant_id, name, slug, tier, model, status, created_at FROM tenants
ORDER BY created_at DESC, tenant_id
"""


def search_tenants(spark: SparkSession, root: str, q: str = "") -> DataFrame:
    """Tenants whose name (ignoring case) or slug contains ``q``."""
    return listings.search_tenants(_t(spark, root, "tenants"), q)


SEARCH_TENANTS_SQL = "SELECT tenant_id, name, slug FROM tenants"


def list_users(spark: SparkSession, root: str, tenant_id: str | None = None) -> DataFrame:
    """A tenant's users, newest first, without password hashes."""
    return listings.list_users(_t(spark, root, "tenant_users"), _tenant(spark, root, tenant_id))


LIST_USERS_SQL = f"""
SELECT user_id, email, role, is_active, last_login_at, created_at FROM tenant_users
WHERE tenant_id = {FIRST_TENANT_SQL} ORDER BY created_at DESC, user_id
"""


def search_audit(spark: SparkSession, root: str, tenant_id: str | None = None,
                 table_name: str | None = None, operation: str | None = None,
                 since=None, until=None, limit: int = 100, offset: int = 0) -> DataFrame:
    """One page of the cross-tenant audit log, newest first."""
    return listings.search_audit(_t(spark, root, "audit_log"), tenant_id, table_name, operation,
                                 since, until, limit, offset)


SEARCH_AUDIT_SQL = """
SELECT DISTINCT log_id, tenant_id, user_id, table_name, operation, row_id, old_value, new_value, created_at
FROM audit_log ORDER BY created_at DESC, log_id DESC LIMIT 100
"""


def tenant_audit(spark: SparkSession, root: str, tenant_id: str | None = None,
                 table_name: str | None = None, operation: str | None = None,
                 since=None, until=None, limit: int = 100, offset: int = 0) -> DataFrame:
    """One page of one tenant's audit log, newest first."""
    return listings.tenant_audit(_t(spark, root, "audit_log"), _tenant(spark, root, tenant_id),
                                 table_name, operation, since, until, limit, offset)


TENANT_AUDIT_SQL = f"""
SELECT DISTINCT log_id, user_id, table_name, operation, row_id, created_at
FROM audit_log WHERE tenant_id = {FIRST_TENANT_SQL}
ORDER BY created_at DESC, log_id DESC LIMIT 100
"""


def active_products(spark: SparkSession, root: str, per_tenant_limit: int | None = None) -> DataFrame:
    """Active products of each tenant with id, name, price and SKU."""
    return listings.active_products(_t(spark, root, "products"), per_tenant_limit)


ACTIVE_PRODUCTS_SQL = """
SELECT tenant_id, product_id, name, price, sku FROM products WHERE is_active
ORDER BY tenant_id, created_at DESC, product_id
"""


def orders_by_status(spark: SparkSession, root: str,
                     statuses: Sequence[str] = ("pending", "confirmed"), limit: int = 20) -> DataFrame:
    """Newest orders per tenant whose status is in a given set."""
    return listings.orders_by_status(_t(spark, root, "shop_orders"), statuses, limit)


ORDERS_BY_STATUS_SQL = """
SELECT * FROM (
  SELECT tenant_id, order_id, status, total_amount, created_at,
         CAST(row_number() OVER (PARTITION BY tenant_id ORDER BY created_at DESC, order_id) AS INTEGER) AS rank
  FROM shop_orders WHERE status IN ('pending', 'confirmed')) WHERE rank <= 20
"""


def user_open_orders(spark: SparkSession, root: str, user_id: str | None = None) -> DataFrame:
    """Each user's orders that are neither cancelled nor refunded."""
    return listings.user_open_orders(_t(spark, root, "shop_orders"), user_id)


USER_OPEN_ORDERS_SQL = """
SELECT user_id, order_id, tenant_id, status, created_at FROM shop_orders
WHERE status NOT IN ('cancelled', 'refunded')
"""


def unpaid_invoices(spark: SparkSession, root: str) -> DataFrame:
    """Invoices still owed: status issued or overdue, as stored."""
    return listings.unpaid_invoices(_t(spark, root, "invoices"))


UNPAID_INVOICES_SQL = """
SELECT invoice_id, tenant_id, order_id, status, amount_due,
       CAST(amount_due - amount_paid AS DECIMAL(13,2)) AS outstanding, due_at
FROM invoices WHERE status IN ('issued', 'overdue')
"""


def page_rows(spark: SparkSession, root: str, tenant_id: str | None = None, limit: int = 50,
              offset: int = 0) -> DataFrame:
    """One page of a tenant's orders in a stable order, with the page count."""
    return listings.page_rows(_t(spark, root, "shop_orders"), _tenant(spark, root, tenant_id),
                              limit, offset)


PAGE_ROWS_SQL = f"""
SELECT order_id, created_at,
       CAST(ceil((SELECT count(*) FROM shop_orders WHERE tenant_id = {FIRST_TENANT_SQL}) / 50.0) AS BIGINT) AS pages
FROM shop_orders WHERE tenant_id = {FIRST_TENANT_SQL}
ORDER BY created_at DESC, order_id LIMIT 50
"""


def recent_orders(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """Newest k orders per tenant."""
    return listings.recent_orders(_t(spark, root, "shop_orders"), k)


RECENT_ORDERS_SQL = """
SELECT tenant_id, order_id, rank, created_at FROM (
  SELECT tenant_id, order_id, created_at,
         CAST(row_number() OVER (PARTITION BY tenant_id ORDER BY created_at DESC, order_id) AS INTEGER) AS rank
  FROM shop_orders) WHERE rank <= 20
"""


def top_products_by_price(spark: SparkSession, root: str, k: int = 6) -> DataFrame:
    """Dearest k products per tenant, active or not."""
    return listings.top_products_by_price(_t(spark, root, "products"), k)


TOP_PRODUCTS_BY_PRICE_SQL = """
SELECT tenant_id, product_id, rank, price FROM (
  SELECT tenant_id, product_id, price,
         CAST(row_number() OVER (PARTITION BY tenant_id ORDER BY price DESC, product_id) AS INTEGER) AS rank
  FROM products) WHERE rank <= 6
"""


def recent_products(spark: SparkSession, root: str, k: int = 8) -> DataFrame:
    """Newest k products per tenant."""
    return listings.recent_products(_t(spark, root, "products"), k)


RECENT_PRODUCTS_SQL = """
SELECT tenant_id, product_id, rank, created_at FROM (
  SELECT tenant_id, product_id, created_at,
         CAST(row_number() OVER (PARTITION BY tenant_id ORDER BY created_at DESC, product_id) AS INTEGER) AS rank
  FROM products) WHERE rank <= 8
"""


def recent_tenants(spark: SparkSession, root: str, k: int = 6) -> DataFrame:
    """Newest k active tenants."""
    return listings.recent_tenants(_t(spark, root, "tenants"), k)


RECENT_TENANTS_SQL = """
SELECT tenant_id, name, CAST(row_number() OVER (ORDER BY created_at DESC, tenant_id) AS INTEGER) AS rank,
       created_at
FROM tenants WHERE status = 'active' ORDER BY created_at DESC, tenant_id LIMIT 6
"""


def order_detail(spark: SparkSession, root: str, order_ids: Sequence[str] | None = None) -> DataFrame:
    """Line items of orders with product name, quantity, unit price and line total."""
    return joins.order_detail(_t(spark, root, "order_items"), _t(spark, root, "products"), order_ids)


ORDER_DETAIL_SQL = """
SELECT i.item_id, i.order_id, i.tenant_id, p.name AS product_name, i.quantity, i.unit_price, i.line_total
FROM order_items i JOIN products p ON p.tenant_id = i.tenant_id AND p.product_id = i.product_id
"""


def account_eligibility(spark: SparkSession, root: str) -> DataFrame:
    """Whether each account matching each login email may sign in."""
    logins = joins.login_requests(_t(spark, root, "api_requests"))
    return joins.account_eligibility(logins, _t(spark, root, "tenant_users"), _t(spark, root, "tenants"))


ACCOUNT_ELIGIBILITY_SQL = """
WITH l AS (SELECT DISTINCT request_id, email FROM api_requests WHERE action = 'login')
SELECT l.request_id, l.email, u.user_id, u.tenant_id,
       CASE WHEN u.user_id IS NULL THEN 'unknown_email'
            WHEN NOT coalesce(u.is_active, false) THEN 'disabled'
            WHEN coalesce(t.status, '') <> 'active' THEN 'tenant_inactive'
            ELSE 'eligible' END AS result
FROM l LEFT JOIN tenant_users u ON u.email = l.email
LEFT JOIN tenants t ON t.tenant_id = u.tenant_id
"""


def lookup_tenants(spark: SparkSession, root: str, by: str = "tenant_id") -> DataFrame:
    """Registry columns for each tenant id seen in the audit log; unknown ids get nulls."""
    keys = _t(spark, root, "audit_log").select(F.col("tenant_id").alias("key"))
    return joins.lookup_tenants(keys, _t(spark, root, "tenants"), by)


LOOKUP_TENANTS_SQL = """
SELECT k.key, t.tenant_id, t.name, t.slug, t.model, t.tier, t.status
FROM (SELECT DISTINCT tenant_id AS key FROM audit_log) k LEFT JOIN tenants t ON t.tenant_id = k.key
"""


def authorize_requests(spark: SparkSession, root: str) -> DataFrame:
    """Each API request allowed or denied by role and tenant, with a reason."""
    return joins.authorize_requests(_t(spark, root, "api_requests"), _t(spark, root, "tenants"))


AUTHORIZE_REQUESTS_SQL = """
WITH r AS (SELECT DISTINCT * FROM api_requests),
d AS (
  SELECT r.request_id,
    r.action IN ('read_data', 'read_users', 'read_tenant_audit') AS is_read,
    r.action IN ('insert_data', 'update_data', 'delete_data') AS is_data,
    r.action IN ('create_user', 'update_user', 'delete_user') AS is_user,
    r.action IN ('provision_tenant', 'deactivate_tenant', 'list_tenants', 'platform_metrics', 'platform_audit') AS is_platform,
    r.action, r.caller_role AS role,
    coalesce(r.caller_tenant_id = r.target_tenant_id, false) AS own,
    coalesce(t.status = 'active', false) AS active
  FROM r LEFT JOIN tenants t ON t.tenant_id = r.target_tenant_id),
x AS (
  SELECT request_id, CASE
    WHEN action = 'login' THEN NULL
    WHEN role IS NULL OR NOT (is_read OR is_data OR is_user OR is_platform) THEN 'role'
    WHEN is_read AND role = 'superadmin' THEN NULL
    WHEN is_read AND role NOT IN ('tenant_admin', 'tenant_user', 'tenant_readonly') THEN 'role'
    WHEN is_read AND NOT own THEN 'tenant'
    WHEN is_read THEN NULL
    WHEN is_platform THEN CASE WHEN role = 'superadmin' THEN NULL ELSE 'role' END
    WHEN is_data AND role NOT IN ('tenant_admin', 'tenant_user') THEN 'role'
    WHEN is_user AND role <> 'tenant_admin' THEN 'role'
    WHEN NOT own THEN 'tenant'
    WHEN NOT active THEN 'tenant_inactive'
    END AS reason
  FROM d)
SELECT request_id, reason IS NULL AS allowed, reason FROM x
"""


def read_refusals(spark: SparkSession, root: str) -> DataFrame:
    """For every data read request, why its tenant read would be refused (null when served)."""
    from tenantspark.operators.tenant_reads import read_refusals as refusals
    return refusals(_t(spark, root, "api_requests"), _t(spark, root, "tenants"))


READ_REFUSALS_SQL = """
SELECT DISTINCT r.request_id, r.target_tenant_id, r.table_name,
       CASE WHEN NOT coalesce(r.table_name IN ('products', 'orders', 'order_items', 'invoices'), false) THEN 'unknown_table'
            WHEN t.tenant_id IS NULL THEN 'unknown_tenant'
            WHEN t.status <> 'active' THEN 'tenant_inactive' END AS refusal
FROM api_requests r LEFT JOIN tenants t ON t.tenant_id = r.target_tenant_id
WHERE r.action = 'read_data'
"""


def tenant_read_refusal(spark: SparkSession, root: str) -> DataFrame:
    """Why each tenant read asked for or logged is refused, or how many rows it returns."""
    from tenantspark.operators.tenant_reads import tenant_read_refusal as explain
    asked = _t(spark, root, "api_requests").where("action = 'read_data'").selectExpr(
        "target_tenant_id AS tenant_id", "coalesce(table_name, 'orders') AS table_name")
    logged = _t(spark, root, "audit_log").select("tenant_id", "table_name")
    tables = {name: _t(spark, root, stored) for name, stored in API_TABLE_NAMES.items()}
    return explain(asked.unionByName(logged), _t(spark, root, "tenants"), tables)


TENANT_READ_REFUSAL_SQL = """
WITH reads AS (
  SELECT target_tenant_id AS tenant_id, coalesce(table_name, 'orders') AS table_name
  FROM api_requests WHERE action = 'read_data'
  UNION SELECT tenant_id, table_name FROM audit_log),
n AS (
  SELECT tenant_id, 'products' AS table_name, count(*) AS n FROM products GROUP BY ALL
  UNION ALL SELECT tenant_id, 'orders', count(*) FROM shop_orders GROUP BY ALL
  UNION ALL SELECT tenant_id, 'order_items', count(*) FROM order_items GROUP BY ALL
  UNION ALL SELECT tenant_id, 'invoices', count(*) FROM invoices GROUP BY ALL),
r AS (
  SELECT reads.*, CASE
      WHEN reads.table_name NOT IN ('products', 'orders', 'order_items', 'invoices') THEN 'unknown_table'
      WHEN t.tenant_id IS NULL THEN 'unknown_tenant'
      WHEN t.status <> 'active' THEN 'tenant_inactive' END AS refusal
  FROM reads LEFT JOIN tenants t USING (tenant_id))
SELECT r.tenant_id, r.table_name, r.refusal,
       CASE WHEN r.refusal IS NULL THEN coalesce(n.n, 0) ELSE 0 END AS rows_read
FROM r LEFT JOIN n ON n.tenant_id = r.tenant_id AND n.table_name = r.table_name
"""
