"""Report jobs: read the platform tables under ``root`` and return one report each.

Each job reads only the tables it needs with their declared schemas, so Spark
prunes columns at the Parquet scan and pushes filters into it. The SQL constants
state the same results in plain SQL over tables of the same names; the tests run
them on DuckDB as an independent check.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tenantspark.operators import reports as ops
from tenantspark.session import prepare
from tenantspark.sources.tables import read_table

NOW_SQL = "TIMESTAMPTZ '2027-01-01 00:00:00+00'"
DISTINCT_AUDIT_SQL = "(SELECT DISTINCT * FROM audit_log)"


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(prepare(spark), root, name)


def top_tenants_by_revenue(spark: SparkSession, root: str, n: int = 20,
                           models: Sequence[str] | None = ("shared_schema",)) -> DataFrame:
    """Top tenants by order revenue with order counts; tenants without orders show zero."""
    return ops.top_tenants_by_revenue(_t(spark, root, "tenants"), _t(spark, root, "shop_orders"),
                                      n, models)


TOP_TENANTS_BY_REVENUE_SQL = """
WITH per AS (
  SELECT tenant_id, count(*) AS order_count, sum(total_amount) AS revenue
  FROM shop_orders GROUP BY tenant_id),
j AS (
  SELECT t.tenant_id, t.name, t.slug, coalesce(p.order_count, 0) AS order_count,
         CAST(coalesce(p.revenue, 0) AS DECIMAL(22,2)) AS revenue
  FROM tenants t LEFT JOIN per p USING (tenant_id)
  WHERE t.model = 'shared_schema')
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, tenant_id) AS INTEGER) AS position,
       tenant_id, name, slug, CAST(order_count AS BIGINT) AS order_count, revenue
FROM j ORDER BY revenue DESC, tenant_id LIMIT 20
"""


def tenant_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Tenant counts by model, tier and status."""
    return ops.tenant_breakdown(_t(spark, root, "tenants"))


TENANT_BREAKDOWN_SQL = """
SELECT model, tier, status, count(*) AS n FROM tenants GROUP BY model, tier, status
"""


def audit_ops_recent(spark: SparkSession, root: str, now=None, hours: int = 24,
                     n: int = 50) -> DataFrame:
    """Audit events per tenant and operation in the last 24 hours, largest first."""
    return ops.audit_ops_recent(_t(spark, root, "audit_log"), now, hours, n)


AUDIT_OPS_RECENT_SQL = f"""
SELECT tenant_id, operation, count(*) AS n
FROM {DISTINCT_AUDIT_SQL} a
WHERE created_at >= {NOW_SQL} - INTERVAL 24 HOUR
GROUP BY tenant_id, operation
ORDER BY n DESC, tenant_id, operation LIMIT 50
"""


def platform_kpis(spark: SparkSession, root: str, now=None) -> DataFrame:
    """One row of platform totals."""
    return ops.platform_kpis(_t(spark, root, "tenants"), _t(spark, root, "shop_orders"),
                             _t(spark, root, "audit_log"), now)


PLATFORM_KPIS_SQL = f"""
SELECT (SELECT count(*) FROM tenants) AS total_tenants,
       (SELECT count(*) FROM tenants WHERE status = 'active') AS active_tenants,
       (SELECT count(*) FROM shop_orders o
          WHERE o.tenant_id IN (SELECT tenant_id FROM tenants WHERE model = 'shared_schema')) AS orders,
       (SELECT CAST(coalesce(sum(total_amount), 0) AS DECIMAL(22,2)) FROM shop_orders o
          WHERE o.tenant_id IN (SELECT tenant_id FROM tenants WHERE model = 'shared_schema')) AS revenue,
       (SELECT count(DISTINCT log_id) FROM audit_log
          WHERE created_at >= {NOW_SQL} - INTERVAL 24 HOUR) AS audit_24h
"""


def tenant_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Tenant counts by model, by tier and overall, for each status."""
    return ops.tenant_distribution(_t(spark, root, "tenants"))


TENANT_DISTRIBUTION_SQL = """
SELECT status, 'model' AS dimension, model AS value, count(*) AS n FROM tenants GROUP BY status, model
UNION ALL
SELECT status, 'tier', tier, count(*) FROM tenants GROUP BY status, tier
UNION ALL
SELECT status, 'all', NULL, count(*) FROM tenants GROUP BY status
"""


def tenant_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Per tenant: product, order, invoice and audit counts and order revenue."""
    return ops.tenant_kpis(*(_t(spark, root, n) for n in
                             ("tenants", "products", "shop_orders", "invoices", "audit_log")))


TENANT_KPIS_SQL = """
SELECT t.tenant_id,
  coalesce((SELECT count(*) FROM products p WHERE p.tenant_id = t.tenant_id), 0) AS products,
  coalesce((SELECT count(*) FROM shop_orders o WHERE o.tenant_id = t.tenant_id), 0) AS orders,
  coalesce((SELECT count(*) FROM invoices i WHERE i.tenant_id = t.tenant_id), 0) AS invoices,
  coalesce((SELECT count(DISTINCT log_id) FROM audit_log a WHERE a.tenant_id = t.tenant_id), 0) AS audit_events,
  CAST(coalesce((SELECT sum(total_amount) FROM shop_orders o WHERE o.tenant_id = t.tenant_id), 0)
       AS DECIMAL(22,2)) AS revenue
FROM tenants t
"""


def order_status_counts(spark: SparkSession, root: str) -> DataFrame:
    """Orders per tenant and status."""
    return ops.order_status_counts(_t(spark, root, "shop_orders"))


ORDER_STATUS_COUNTS_SQL = """
SELECT tenant_id, status, count(*) AS n FROM shop_orders GROUP BY tenant_id, status
"""


def invoice_status_counts(spark: SparkSession, root: str) -> DataFrame:
    """Invoices per tenant and status."""
    return ops.invoice_status_counts(_t(spark, root, "invoices"))


INVOICE_STATUS_COUNTS_SQL = """
SELECT tenant_id, status, count(*) AS n FROM invoices GROUP BY tenant_id, status
"""


def audit_op_totals(spark: SparkSession, root: str, since=None) -> DataFrame:
    """Counts of INSERT, UPDATE and DELETE events and their total."""
    return ops.audit_op_totals(_t(spark, root, "audit_log"), since)


AUDIT_OP_TOTALS_SQL = f"""
SELECT count(*) FILTER (WHERE operation = 'INSERT') AS inserts,
       count(*) FILTER (WHERE operation = 'UPDATE') AS updates,
       count(*) FILTER (WHERE operation = 'DELETE') AS deletes,
       count(*) FILTER (WHERE operation IN ('INSERT', 'UPDATE', 'DELETE')) AS total
FROM {DISTINCT_AUDIT_SQL} a
"""


def audit_table_pivot(spark: SparkSession, root: str) -> DataFrame:
    """Audit events per table with one count column per operation."""
    return ops.audit_table_pivot(_t(spark, root, "audit_log"))


AUDIT_TABLE_PIVOT_SQL = f"""
SELECT coalesce(table_name, 'unknown') AS table_name,
       count(*) FILTER (WHERE operation = 'INSERT') AS "INSERT",
       count(*) FILTER (WHERE operation = 'UPDATE') AS "UPDATE",
       count(*) FILTER (WHERE operation = 'DELETE') AS "DELETE"
FROM {DISTINCT_AUDIT_SQL} a GROUP BY 1
"""


def audit_hourly_activity(spark: SparkSession, root: str, now=None) -> DataFrame:
    """Audit events in 24 hourly buckets ending at now, by operation, zero-filled."""
    return ops.audit_hourly_activity(_t(spark, root, "audit_log"), now)


AUDIT_HOURLY_ACTIVITY_SQL = f"""
WITH ev AS (
  SELECT CAST(23 - floor((epoch_us({NOW_SQL}) - epoch_us(created_at)) / 3600000000.0) AS INTEGER) AS bucket,
         operation
  FROM {DISTINCT_AUDIT_SQL} a),
grid AS (
  SELECT CAST(b AS INTEGER) AS bucket, op AS operation
  FROM range(24) r(b), (VALUES ('INSERT'), ('UPDATE'), ('DELETE')) o(op))
SELECT g.bucket, g.operation, count(ev.bucket) AS n
FROM grid g LEFT JOIN ev ON ev.bucket = g.bucket AND ev.operation = g.operation
GROUP BY g.bucket, g.operation
"""


def tenant_age_by_model(spark: SparkSession, root: str, now=None) -> DataFrame:
    """Count and mean age in seconds of active tenants per model."""
    return ops.tenant_age_by_model(_t(spark, root, "tenants"), now)


TENANT_AGE_BY_MODEL_SQL = f"""
SELECT model, count(*) AS n,
       avg((epoch_us({NOW_SQL}) - epoch_us(created_at)) / 1000000.0) AS avg_age_s
FROM tenants WHERE status = 'active' GROUP BY model
"""


def product_sales(spark: SparkSession, root: str) -> DataFrame:
    """Times sold, units and revenue per tenant and product."""
    return ops.product_sales(_t(spark, root, "order_items"))


PRODUCT_SALES_SQL = """
SELECT tenant_id, product_id, count(*) AS times_sold, CAST(sum(quantity) AS BIGINT) AS units,
       CAST(sum(line_total) AS DECIMAL(22,2)) AS revenue
FROM order_items GROUP BY tenant_id, product_id
"""


def products_bought_together(spark: SparkSession, root: str) -> DataFrame:
    """Which products each tenant's orders hold together, and how much more often than by chance."""
    return ops.bought_together(_t(spark, root, "order_items"))


PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH h AS (SELECT DISTINCT tenant_id, order_id, product_id FROM order_items),
s AS (SELECT tenant_id, product_id, count(*) AS n FROM h GROUP BY ALL),
o AS (SELECT tenant_id, count(DISTINCT order_id) AS n FROM order_items GROUP BY ALL),
p AS (SELECT a.tenant_id, a.product_id AS product_a, b.product_id AS product_b, count(*) AS n
      FROM h a JOIN h b ON a.tenant_id = b.tenant_id AND a.order_id = b.order_id AND a.product_id < b.product_id GROUP BY ALL)
SELECT p.tenant_id, product_a, product_b, p.n AS orders_together, a.n AS orders_a, b.n AS orders_b,
       p.n::DOUBLE * o.n / (a.n * b.n) AS lift
FROM p JOIN o USING (tenant_id) JOIN s a ON a.tenant_id = p.tenant_id AND a.product_id = product_a
JOIN s b ON b.tenant_id = p.tenant_id AND b.product_id = product_b
"""


def tenant_leaderboard(spark: SparkSession, root: str, by: str = "revenue") -> DataFrame:
    """Top revenue tenants ranked, with revenue as a percent of the largest."""
    tenants = _t(spark, root, "tenants")
    top = ops.top_tenants_by_revenue(tenants, _t(spark, root, "shop_orders"))
    return ops.tenant_leaderboard(top, tenants, by)


TENANT_LEADERBOARD_SQL = f"""
WITH top AS ({TOP_TENANTS_BY_REVENUE_SQL})
SELECT CAST(row_number() OVER (ORDER BY top.revenue DESC, top.tenant_id) AS INTEGER) AS position,
       top.tenant_id, top.name, t.model, t.tier, top.order_count, top.revenue,
       CAST(round(top.revenue * 100 / greatest(max(top.revenue) OVER (), 1), 1) AS DOUBLE) AS pct
FROM top JOIN tenants t USING (tenant_id)
"""


def share_of_total(spark: SparkSession, root: str) -> DataFrame:
    """Each order-status count as a whole percent of its tenant's orders."""
    counts = ops.order_status_counts(_t(spark, root, "shop_orders"))
    return ops.share_of_total(counts, ("tenant_id",))


SHARE_OF_TOTAL_SQL = """
WITH c AS (SELECT tenant_id, status, count(*) AS n FROM shop_orders GROUP BY tenant_id, status)
SELECT tenant_id, status, n,
       CAST(round(CAST(n AS DECIMAL(38,6)) * 100 / sum(n) OVER (PARTITION BY tenant_id), 0) AS INTEGER) AS pct
FROM c
"""


def recent_order_leaderboard(spark: SparkSession, root: str, k: int = 12) -> DataFrame:
    """Each tenant's newest orders ranked again by amount, with percent of the largest."""
    return ops.recent_order_leaderboard(_t(spark, root, "shop_orders"), k)


RECENT_ORDER_LEADERBOARD_SQL = """
WITH r AS (
  SELECT tenant_id, order_id, total_amount,
         row_number() OVER (PARTITION BY tenant_id ORDER BY created_at DESC, order_id) AS recency_rank
  FROM shop_orders),
k AS (SELECT * FROM r WHERE recency_rank <= 12)
SELECT tenant_id, order_id, CAST(recency_rank AS INTEGER) AS recency_rank,
       CAST(row_number() OVER (PARTITION BY tenant_id ORDER BY total_amount DESC, order_id) AS INTEGER) AS amount_rank,
       total_amount,
       CASE WHEN max(total_amount) OVER (PARTITION BY tenant_id) = 0 THEN 0.0
            ELSE CAST(round(total_amount * 100 / max(total_amount) OVER (PARTITION BY tenant_id), 1) AS DOUBLE) END AS pct
FROM k
"""


def order_totals_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Orders whose stored total differs from the sum of their items' line totals."""
    return ops.order_totals_mismatch(_t(spark, root, "shop_orders"), _t(spark, root, "order_items"))


ORDER_TOTALS_MISMATCH_SQL = """
WITH s AS (SELECT tenant_id, order_id, sum(line_total) AS items_total, count(*) AS item_count
           FROM order_items GROUP BY tenant_id, order_id)
SELECT o.order_id, o.tenant_id, o.total_amount, CAST(coalesce(s.items_total, 0) AS DECIMAL(22,2)) AS items_total,
       coalesce(s.item_count, 0) AS item_count,
       CAST(o.total_amount - coalesce(s.items_total, 0) AS DECIMAL(23,2)) AS difference
FROM shop_orders o LEFT JOIN s ON s.tenant_id = o.tenant_id AND s.order_id = o.order_id
WHERE o.total_amount - coalesce(s.items_total, 0) <> 0
"""


def tenant_user_limits(spark: SparkSession, root: str) -> DataFrame:
    """Users per tenant against its user limit, flagging tenants over the limit."""
    return ops.tenant_user_limits(_t(spark, root, "tenants"), _t(spark, root, "tenant_users"))


TENANT_USER_LIMITS_SQL = """
SELECT t.tenant_id, t.tier, t.max_users, coalesce(u.users, 0) AS users, coalesce(u.active_users, 0) AS active_users,
       coalesce(u.users, 0) > t.max_users AS over_limit
FROM tenants t LEFT JOIN (SELECT tenant_id, count(*) AS users, count(*) FILTER (WHERE is_active) AS active_users
                          FROM tenant_users GROUP BY tenant_id) u USING (tenant_id)
"""


def customer_retention(spark: SparkSession, root: str) -> DataFrame:
    """How many customers of each first-order month order again in later months, per tenant."""
    return ops.customer_retention(_t(spark, root, "shop_orders"))


CUSTOMER_RETENTION_SQL = """
WITH months AS (
  SELECT DISTINCT tenant_id, user_id, CAST(date_trunc('month', created_at) AS DATE) AS month
  FROM shop_orders WHERE created_at IS NOT NULL),
firsts AS (SELECT tenant_id, user_id, min(month) AS cohort FROM months GROUP BY ALL),
sizes AS (SELECT tenant_id, cohort, count(*) AS cohort_size FROM firsts GROUP BY ALL)
SELECT m.tenant_id, f.cohort, CAST(date_diff('month', f.cohort, m.month) AS INTEGER) AS months_later,
       count(*) AS customers, any_value(s.cohort_size) AS cohort_size,
       count(*) / CAST(any_value(s.cohort_size) AS DOUBLE) AS share
FROM months m
JOIN firsts f ON f.tenant_id = m.tenant_id AND f.user_id IS NOT DISTINCT FROM m.user_id
JOIN sizes s ON s.tenant_id = m.tenant_id AND s.cohort = f.cohort
GROUP BY m.tenant_id, f.cohort, months_later
"""
