"""Data-quality jobs: every constraint violation in the stored tables or a request batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tenantspark.operators import constraints as ops
from tenantspark.session import prepare
from tenantspark.sources.tables import BUSINESS_TABLES, read_table


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(prepare(spark), root, name)


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    """Every null in a required column of the four business tables."""
    return ops.check_not_null({n: _t(spark, root, n) for n in BUSINESS_TABLES})


CHECK_NOT_NULL_SQL = """
SELECT 'products' AS table_name, product_id AS row_key, tenant_id, c AS column_name, 'not_null' AS "constraint"
FROM (SELECT *, unnest([
  CASE WHEN product_id IS NULL THEN 'product_id' END, CASE WHEN tenant_id IS NULL THEN 'tenant_id' END,
  CASE WHEN name IS NULL THEN 'name' END, CASE WHEN price IS NULL THEN 'price' END,
  CASE WHEN sku IS NULL THEN 'sku' END, CASE WHEN is_active IS NULL THEN 'is_active' END,
  CASE WHEN attributes IS NULL THEN 'attributes' END, CASE WHEN created_at IS NULL THEN 'created_at' END,
  CASE WHEN updated_at IS NULL THEN 'updated_at' END]) AS c FROM products) WHERE c IS NOT NULL
UNION ALL
SELECT 'orders', order_id, tenant_id, c, 'not_null'
FROM (SELECT *, unnest([
  CASE WHEN order_id IS NULL THEN 'order_id' END, CASE WHEN tenant_id IS NULL THEN 'tenant_id' END,
  CASE WHEN user_id IS NULL THEN 'user_id' END, CASE WHEN status IS NULL THEN 'status' END,
  CASE WHEN total_amount IS NULL THEN 'total_amount' END, CASE WHEN currency IS NULL THEN 'currency' END,
  CASE WHEN shipping_addr IS NULL THEN 'shipping_addr' END, CASE WHEN created_at IS NULL THEN 'created_at' END,
  CASE WHEN updated_at IS NULL THEN 'updated_at' END]) AS c FROM shop_orders) WHERE c IS NOT NULL
UNION ALL
SELECT 'order_items', item_id, tenant_id, c, 'not_null'
FROM (SELECT *, unnest([
  CASE WHEN item_id IS NULL THEN 'item_id' END, CASE WHEN tenant_id IS NULL THEN 'tenant_id' END,
  CASE WHEN order_id IS NULL THEN 'order_id' END, CASE WHEN product_id IS NULL THEN 'product_id' END,
  CASE WHEN quantity IS NULL THEN 'quantity' END, CASE WHEN unit_price IS NULL THEN 'unit_price' END,
  CASE WHEN line_total IS NULL THEN 'line_total' END, CASE WHEN created_at IS NULL THEN 'created_at' END]) AS c
  FROM order_items) WHERE c IS NOT NULL
UNION ALL
SELECT 'invoices', invoice_id, tenant_id, c, 'not_null'
FROM (SELECT *, unnest([
  CASE WHEN invoice_id IS NULL THEN 'invoice_id' END, CASE WHEN tenant_id IS NULL THEN 'tenant_id' END,
  CASE WHEN order_id IS NULL THEN 'order_id' END, CASE WHEN invoice_number IS NULL THEN 'invoice_number' END,
  CASE WHEN issued_at IS NULL THEN 'issued_at' END, CASE WHEN amount_due IS NULL THEN 'amount_due' END,
  CASE WHEN amount_paid IS NULL THEN 'amount_paid' END, CASE WHEN status IS NULL THEN 'status' END,
  CASE WHEN line_items IS NULL THEN 'line_items' END]) AS c FROM invoices) WHERE c IS NOT NULL
"""


def check_rules(spark: SparkSession, root: str) -> DataFrame:
    """Every row that breaks a value rule of its table."""
    names = ("products", "shop_orders", "order_items", "invoices", "tenants", "tenant_users")
    return ops.check_rules({n: _t(spark, root, n) for n in names})


CHECK_RULES_SQL = """
SELECT 'products' AS table_name, product_id AS row_key, tenant_id, 'products_price_check' AS rule
  FROM products WHERE price < 0
UNION ALL SELECT 'orders', order_id, tenant_id, 'orders_total_amount_check' FROM shop_orders WHERE total_amount < 0
UNION ALL SELECT 'orders', order_id, tenant_id, 'orders_status_check' FROM shop_orders
  WHERE status NOT IN ('pending', 'confirmed', 'shipped', 'delivered', 'cancelled', 'refunded')
UNION ALL SELECT 'order_items', item_id, tenant_id, 'order_items_quantity_check' FROM order_items WHERE quantity <= 0
UNION ALL SELECT 'order_items', item_id, tenant_id, 'order_items_unit_price_check' FROM order_items WHERE unit_price < 0
UNION ALL SELECT 'invoices', invoice_id, tenant_id, 'invoices_status_check' FROM invoices
  WHERE status NOT IN ('draft', 'issued', 'paid', 'overdue', 'void')
UNION ALL SELECT 'tenants', tenant_id, tenant_id, 'tenants_tier_check' FROM tenants
  WHERE tier NOT IN ('free', 'pro', 'enterprise')
UNION ALL SELECT 'tenants', tenant_id, tenant_id, 'tenants_model_check' FROM tenants
  WHERE model NOT IN ('shared_schema', 'schema_per_tenant', 'db_per_tenant')
UNION ALL SELECT 'tenants', tenant_id, tenant_id, 'tenants_status_check' FROM tenants
  WHERE status NOT IN ('active', 'suspended', 'deactivated')
UNION ALL SELECT 'tenant_users', user_id, tenant_id, 'tenant_users_role_check' FROM tenant_users
  WHERE role NOT IN ('superadmin', 'tenant_admin', 'tenant_user', 'tenant_readonly')
"""


def check_types(spark: SparkSession, root: str) -> DataFrame:
    """Values of write request bodies that do not fit their declared types."""
    return ops.check_types(_t(spark, root, "api_requests"))


def check_unique(spark: SparkSession, root: str) -> DataFrame:
    """Product inserts whose (tenant, SKU) collides with a stored product or an earlier insert."""
    return ops.check_unique(_t(spark, root, "api_requests"), _t(spark, root, "products"))


def check_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    """Rows whose tenant, user, order or product is missing in the same tenant."""
    return ops.check_foreign_keys(*(_t(spark, root, n) for n in (
        "tenants", "tenant_users", "products", "shop_orders", "order_items", "invoices")))


CHECK_FOREIGN_KEYS_SQL = """
SELECT 'products' AS table_name, product_id AS row_key, tenant_id, 'tenant' AS parent FROM products
  WHERE tenant_id NOT IN (SELECT tenant_id FROM tenants) OR tenant_id IS NULL
UNION ALL SELECT 'orders', order_id, tenant_id, 'tenant' FROM shop_orders
  WHERE tenant_id NOT IN (SELECT tenant_id FROM tenants) OR tenant_id IS NULL
UNION ALL SELECT 'order_items', item_id, tenant_id, 'tenant' FROM order_items
  WHERE tenant_id NOT IN (SELECT tenant_id FROM tenants) OR tenant_id IS NULL
UNION ALL SELECT 'invoices', invoice_id, tenant_id, 'tenant' FROM invoices
  WHERE tenant_id NOT IN (SELECT tenant_id FROM tenants) OR tenant_id IS NULL
UNION ALL SELECT 'tenant_users', user_id, tenant_id, 'tenant' FROM tenant_users
  WHERE tenant_id NOT IN (SELECT tenant_id FROM tenants) OR tenant_id IS NULL
UNION ALL SELECT 'orders', o.order_id, o.tenant_id, 'user' FROM shop_orders o
  WHERE NOT EXISTS (SELECT 1 FROM tenant_users u WHERE u.tenant_id = o.tenant_id AND u.user_id = o.user_id)
UNION ALL SELECT 'order_items', i.item_id, i.tenant_id, 'order' FROM order_items i
  WHERE NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.tenant_id = i.tenant_id AND o.order_id = i.order_id)
UNION ALL SELECT 'order_items', i.item_id, i.tenant_id, 'product' FROM order_items i
  WHERE NOT EXISTS (SELECT 1 FROM products p WHERE p.tenant_id = i.tenant_id AND p.product_id = i.product_id)
UNION ALL SELECT 'invoices', v.invoice_id, v.tenant_id, 'order' FROM invoices v
  WHERE NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.tenant_id = v.tenant_id AND o.order_id = v.order_id)
"""


def check_tenant_write(spark: SparkSession, root: str) -> DataFrame:
    """Data writes that do not belong to the caller's tenant."""
    return ops.check_tenant_write(_t(spark, root, "api_requests"))


CHECK_TENANT_WRITE_SQL = """
SELECT DISTINCT request_id, NOT coalesce(target_tenant_id = caller_tenant_id, false) AS "foreign"
FROM api_requests WHERE action IN ('insert_data', 'update_data', 'delete_data')
"""

CHECK_UNIQUE_SQL = """
WITH b AS (
  SELECT DISTINCT request_id, target_tenant_id AS tenant_id, seq,
         coalesce(CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN body->>'sku' END, '') AS sku
  FROM api_requests WHERE action = 'insert_data' AND table_name = 'products'),
f AS (SELECT tenant_id, sku, min((seq, request_id)) AS first FROM b GROUP BY tenant_id, sku)
SELECT b.request_id, b.tenant_id, b.sku,
       CASE WHEN EXISTS (SELECT 1 FROM products p WHERE p.tenant_id = b.tenant_id AND p.sku = b.sku) THEN 'stored'
            WHEN (b.seq, b.request_id) > f.first THEN 'batch' END AS conflict
FROM b JOIN f ON f.tenant_id IS NOT DISTINCT FROM b.tenant_id AND f.sku = b.sku
WHERE EXISTS (SELECT 1 FROM products p WHERE p.tenant_id = b.tenant_id AND p.sku = b.sku)
   OR (b.seq, b.request_id) > f.first
"""
