"""Jobs that derive columns for whole tables: slugs, storage names, JSON, labels, totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tenantspark.operators import columns as ops
from tenantspark.session import prepare
from tenantspark.sources.tables import read_table


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(prepare(spark), root, name)


def slugify_names(spark: SparkSession, root: str) -> DataFrame:
    """Derive a URL slug from each tenant name."""
    return ops.slugify_names(_t(spark, root, "tenants"))


SLUGIFY_NAMES_SQL = """
SELECT tenant_id, name,
       substr(regexp_replace(regexp_replace(lower(name), '[^a-z0-9]+', '-', 'g'), '^-+|-+$', '', 'g'), 1, 48) AS suggested
FROM tenants
"""


def validate_slugs(spark: SparkSession, root: str) -> DataFrame:
    """Flag whether each requested slug is valid."""
    return ops.validate_slugs(_t(spark, root, "signup_requests"))


VALIDATE_SLUGS_SQL = """
SELECT DISTINCT request_id, slug,
       coalesce(regexp_full_match(slug, '[a-z0-9][a-z0-9-]{1,48}[a-z0-9]'), false) AS valid
FROM signup_requests
"""


def storage_names(spark: SparkSession, root: str) -> DataFrame:
    """Derive schema and database names from slug and model, flagging collisions."""
    return ops.storage_names(_t(spark, root, "tenants"))


STORAGE_NAMES_SQL = """
WITH n AS (
  SELECT tenant_id,
         CASE WHEN model = 'schema_per_tenant' THEN 'tenant_' || replace(slug, '-', '_') END AS schema_name,
         CASE WHEN model = 'db_per_tenant' THEN 'tenant_db_' || replace(slug, '-', '_') END AS db_name
  FROM tenants)
SELECT a.tenant_id, a.schema_name, a.db_name,
       EXISTS (SELECT 1 FROM n b WHERE b.tenant_id <> a.tenant_id
               AND coalesce(b.schema_name, b.db_name) = coalesce(a.schema_name, a.db_name)) AS collides
FROM n a
"""


def line_totals(spark: SparkSession, root: str) -> DataFrame:
    """Recompute each item's line total and flag stored values that differ or overflow."""
    return ops.line_totals(_t(spark, root, "order_items"))


LINE_TOTALS_SQL = """
SELECT item_id, TRY_CAST(quantity * unit_price AS DECIMAL(12,2)) AS computed,
       TRY_CAST(quantity * unit_price AS DECIMAL(12,2)) IS NULL
       OR TRY_CAST(quantity * unit_price AS DECIMAL(12,2)) IS DISTINCT FROM line_total AS mismatch
FROM order_items
"""


def row_images(spark: SparkSession, root: str) -> DataFrame:
    """Render each order row as a JSON object with nulls kept and JSON nested."""
    return ops.row_images(_t(spark, root, "shop_orders"))


def json_field(spark: SparkSession, root: str, key: str = "status") -> DataFrame:
    """Extract a top-level field of each audit row's new image as text."""
    return ops.json_field(_t(spark, root, "audit_log"), key)


JSON_FIELD_SQL = """
SELECT DISTINCT log_id, json_extract_string(new_value, '$.status') AS value FROM audit_log
"""


def invoice_lines(spark: SparkSession, root: str) -> DataFrame:
    """One row per line entry stored in each invoice's line items."""
    return ops.invoice_lines(_t(spark, root, "invoices"))


INVOICE_LINES_SQL = """
WITH a AS (
  SELECT invoice_id,
         from_json(line_items, '[{"sku": "VARCHAR", "qty": "INTEGER", "price": "DECIMAL(12,2)"}]') AS arr
  FROM invoices WHERE json_valid(line_items) AND json_type(line_items) = 'ARRAY')
SELECT invoice_id, CAST(p AS INTEGER) AS position, arr[p + 1].sku AS sku, arr[p + 1].qty AS qty,
       arr[p + 1].price AS price
FROM a, range(len(arr)) r(p)
"""


def report_labels(spark: SparkSession, root: str) -> DataFrame:
    """Display labels for audit rows."""
    return ops.report_labels(_t(spark, root, "audit_log"))


REPORT_LABELS_SQL = """
SELECT DISTINCT log_id, strftime(created_at AT TIME ZONE 'UTC', '%b %-d, %Y') AS day,
       substr(tenant_id, 1, 8) AS tenant_short, coalesce(substr(user_id, 1, 8), 'system') AS user_label,
       upper(substr(operation, 1, 1)) || lower(substr(operation, 2)) AS op_label
FROM audit_log
"""


def json_contains(spark: SparkSession, root: str, pattern: str = '{"dpi": 1600}') -> DataFrame:
    """Products whose attributes contain a JSON pattern (typed, nested, array subsets)."""
    return ops.json_contains(_t(spark, root, "products"), pattern)
