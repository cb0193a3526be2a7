"""Filtered lists, searches, pages and per-tenant top-k lists.

Filters are plain column predicates so that Catalyst pushes them into the
Parquet scan. Per-tenant top-k lists use ``row_number() <= k``, which Spark
plans with a group limit on each task before the shuffle: a tenant holding a
third of all rows still ships only k rows per task.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenantspark.functions.common import top_k_per, ts_lit
from tenantspark.operators.reports import distinct_log
from tenantspark.sources.tables import OPERATIONS

SEARCH_LIMIT_CAP = 1000
TENANT_SEARCH_LIMIT_CAP = 500
PAGE_LIMIT_CAP = 500


def list_tenants(tenants: DataFrame, status: str | None = None, model: str | None = None,
                 tier: str | None = None) -> DataFrame:
    """Tenants filtered by exact status, model and tier (empty means no filter), newest first."""
    for name, value in (("status", status), ("model", model), ("tier", tier)):
        if value:
            tenants = tenants.where(F.col(name) == value)
    return (tenants.select("tenant_id", "name", "slug", "tier", "model", "status", "created_at")
                   .orderBy(F.desc("created_at"), F.asc("tenant_id")))


def search_tenants(tenants: DataFrame, q: str = "") -> DataFrame:
    """Tenants whose lower-cased name or slug contains ``q`` (lower-cased) literally."""
    needle = (q or "").lower()
    out = tenants.select("tenant_id", "name", "slug")
    if needle:
        out = out.where(F.lower("name").contains(F.lit(needle)) | F.col("slug").contains(F.lit(needle)))
    return out


def list_users(users: DataFrame, tenant_id: str) -> DataFrame:
    """A tenant's users, newest first; the password hash is never selected."""
    return (users.where(F.col("tenant_id") == F.lit(tenant_id))
                 .select("user_id", "email", "role", "is_active", "last_login_at", "created_at")
                 .orderBy(F.desc("created_at"), F.asc("user_id")))


def filter_audit(audit: DataFrame, tenant_id, table_name, operation, since, until) -> DataFrame | None:
    """Audit rows matching the given filters (each optional; times inclusive); None when
    ``operation`` is not INSERT, UPDATE or DELETE, which refuses the search."""
    if tenant_id is not None:
        audit = audit.where(F.col("tenant_id") == F.lit(tenant_id))
    if table_name:
        audit = audit.where(F.col("table_name") == F.lit(table_name))
    if operation:
        op = operation.upper()
        if op not in OPERATIONS:
            return None
        audit = audit.where(F.col("operation") == F.lit(op))
    if since is not None:
        audit = audit.where(F.col("created_at") >= ts_lit(since))
    if until is not None:
        audit = audit.where(F.col("created_at") <= ts_lit(until))
    return audit


def _audit_page(audit: DataFrame | None, cols: list[str], limit: int, offset: int, cap: int,
                template: DataFrame) -> DataFrame:
    """Rows offset+1..offset+limit of the distinct log entries, newest first.

    The page's keys are found on the two narrow ordering columns first (distinct,
    then a take-ordered), and only those at most ``cap`` entries are fetched
    whole with a semi-join, so the row images are never shuffled for a page.
    """
    if audit is None:
        return template.select(*cols).limit(0)
    limit = max(0, min(int(limit), cap))
    order = [F.desc("created_at"), F.desc("log_id")]
    keys = (audit.select("created_at", "log_id").distinct().orderBy(*order)
                 .offset(max(0, int(offset))).limit(limit))
    page = audit.join(keys, ["log_id", "created_at"], "left_semi")
    return distinct_log(page, *cols).orderBy(*order).select(*cols)


SEARCH_AUDIT_COLUMNS = ["log_id", "tenant_id", "user_id", "table_name", "operation", "row_id",
                        "old_value", "new_value", "created_at"]
TENANT_AUDIT_COLUMNS = ["log_id", "user_id", "table_name", "operation", "row_id", "created_at"]


def search_audit(audit: DataFrame, tenant_id: str | None = None, table_name: str | None = None,
                 operation: str | None = None, since=None, until=None, limit: int = 100,
                 offset: int = 0) -> DataFrame:
    """One page of the cross-tenant audit log, newest first; bad operations give no rows."""
    kept = filter_audit(audit, tenant_id, table_name, operation, since, until)
    return _audit_page(kept, SEARCH_AUDIT_COLUMNS, limit, offset, SEARCH_LIMIT_CAP, audit)


def tenant_audit(audit: DataFrame, tenant_id: str, table_name: str | None = None,
                 operation: str | None = None, since=None, until=None, limit: int = 100,
                 offset: int = 0) -> DataFrame:
    """One page of one tenant's audit log; other tenants' rows never appear."""
    if tenant_id is None:
        return audit.select(*TENANT_AUDIT_COLUMNS).limit(0)
    kept = filter_audit(audit, tenant_id, table_name, operation, since, until)
    return _audit_page(kept, TENANT_AUDIT_COLUMNS, limit, offset, TENANT_SEARCH_LIMIT_CAP, audit)


def active_products(products: DataFrame, per_tenant_limit: int | None = None) -> DataFrame:
    """Active products of every tenant, by tenant, newest first.

    With ``per_tenant_limit`` only the first rows of each tenant are kept, as one
    screen page per tenant.
    """
    out = products.where(F.col("is_active")).select(
        "tenant_id", "product_id", "name", "price", "sku", "created_at")
    order = [F.desc("created_at"), F.asc("product_id")]
    if per_tenant_limit is not None:
        out = top_k_per(out, "tenant_id", per_tenant_limit, order, "_rank").drop("_rank")
    return (out.orderBy(F.asc("tenant_id"), *order)
               .select("tenant_id", "product_id", "name", "price", "sku"))


def orders_by_status(orders: DataFrame, statuses: Sequence[str] = ("pending", "confirmed"),
                     limit: int = 20) -> DataFrame:
    """Per tenant, the ``limit`` newest orders whose status is in ``statuses``."""
    kept = orders.where(F.col("status").isin(list(statuses))).select(
        "tenant_id", "order_id", "status", "total_amount", "created_at")
    return top_k_per(kept, "tenant_id", limit, [F.desc("created_at"), F.asc("order_id")])


def user_open_orders(orders: DataFrame, user_id: str | None = None) -> DataFrame:
    """Orders that are neither cancelled nor refunded, for one user or all."""
    if user_id is not None:
        orders = orders.where(F.col("user_id") == F.lit(user_id))
    return (orders.where(~F.col("status").isin("cancelled", "refunded"))
                  .select("user_id", "order_id", "tenant_id", "status", "created_at"))


def unpaid_invoices(invoices: DataFrame) -> DataFrame:
    """Invoices whose stored status is issued or overdue, with the amount outstanding."""
    return (invoices.where(F.col("status").isin("issued", "overdue"))
                    .select("invoice_id", "tenant_id", "order_id", "status", "amount_due",
                            (F.col("amount_due") - F.col("amount_paid")).cast("decimal(13,2)")
                            .alias("outstanding"), "due_at"))


def page_rows(orders: DataFrame, tenant_id: str, limit: int = 50, offset: int = 0) -> DataFrame:
    """Rows offset+1..offset+limit of a tenant's orders, newest first, with the page count.

    The total behind the page count is a scalar subquery, computed once.
    """
    limit = max(1, min(int(limit), PAGE_LIMIT_CAP))
    mine = orders.where(F.col("tenant_id") == F.lit(tenant_id)).select("order_id", "created_at")
    total = mine.agg(F.count(F.lit(1))).scalar()
    page = (mine.orderBy(F.desc("created_at"), F.asc("order_id"))
                .offset(max(0, int(offset))).limit(limit))
    return page.select("order_id", "created_at",
                       F.ceil(total / F.lit(limit)).cast("bigint").alias("pages"))


def recent_orders(orders: DataFrame, k: int = 20) -> DataFrame:
    """Newest k orders per tenant, ties by order id."""
    out = top_k_per(orders.select("tenant_id", "order_id", "created_at"), "tenant_id", k,
                    [F.desc("created_at"), F.asc("order_id")])
    return out.select("tenant_id", "order_id", "rank", "created_at")


def top_products_by_price(products: DataFrame, k: int = 6) -> DataFrame:
    """Dearest k products per tenant, active or not, ties by product id."""
    out = top_k_per(products.select("tenant_id", "product_id", "price"), "tenant_id", k,
                    [F.desc("price"), F.asc("product_id")])
    return out.select("tenant_id", "product_id", "rank", "price")


def recent_products(products: DataFrame, k: int = 8) -> DataFrame:
    """Newest k products per tenant, ties by product id."""
    out = top_k_per(products.select("tenant_id", "product_id", "created_at"), "tenant_id", k,
                    [F.desc("created_at"), F.asc("product_id")])
    return out.select("tenant_id", "product_id", "rank", "created_at")


def recent_tenants(tenants: DataFrame, k: int = 6) -> DataFrame:
    """Newest k active tenants, ties by tenant id."""
    from tenantspark.functions.common import top_n
    active = tenants.where(F.col("status") == "active").select("tenant_id", "name", "created_at")
    out = top_n(active, k, [F.desc("created_at"), F.asc("tenant_id")], "rank")
    return out.select("tenant_id", "name", "rank", "created_at")


def first_tenant(tenants: DataFrame) -> str | None:
    """The smallest registered tenant id: a default subject for single-tenant listings."""
    return tenants.agg(F.min("tenant_id")).first()[0]


