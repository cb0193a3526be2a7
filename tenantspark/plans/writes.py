"""Write jobs: apply batches of API write requests to new versions of the tables.

Every job assesses its requests in one distributed pass, stages the outcomes as a
written table (so the assessments are computed once and survive lost executors),
writes rejected requests with their reasons to a quarantine table, and writes
new versions of the affected tables plus the audit entries of every changed
business row. Nothing is written over the input; each run gets a new folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantspark.functions.common import ts_lit
from tenantspark.operators import mutations as mu
from tenantspark.operators import requests as rq
from tenantspark.operators.audit import AUDIT_COLUMNS, append_audit
from tenantspark.session import fresh_dir, prepare, run_all
from tenantspark.sources.tables import read_table


def stored_tables(spark: SparkSession, root: str) -> mu.Stored:
    prepare(spark)
    t = lambda n: read_table(spark, root, n)
    return mu.Stored(t("tenants"), t("tenant_users"), t("products"), t("shop_orders"), t("order_items"),
                     t("invoices"))


LOCAL_AUDIT_COLUMNS = [c for c in AUDIT_COLUMNS if c not in ("tenant_id", "schema_name", "ip_address")]


def write_audit(spark: SparkSession, existing: DataFrame, entries: DataFrame, tenants: DataFrame,
                out: str, existing_local: DataFrame | None = None) -> None:
    """Append audit entries with rising log ids: shared and schema-per-tenant tenants to the
    central log (after the largest id of ``existing``), database-per-tenant tenants to their
    own database's log (after the largest id per ``db_name`` in ``existing_local``, or from 1)."""
    # A tenant without a database name has no log of its own, so its entries stay in the central one.
    local = tenants.where("model = 'db_per_tenant' AND db_name IS NOT NULL").select("tenant_id", "db_name")
    order = ["created_at", "table_name", "operation", "row_id"]
    entries = entries.checkpoint(eager=True)
    central = entries.join(local, "tenant_id", "left_anti")
    routed = entries.join(local, "tenant_id", "inner")
    local_ids = (existing_local.select("db_name", "log_id") if existing_local is not None
                 else spark.createDataFrame([], "db_name string, log_id long"))
    run_all(
        lambda: append_audit(existing, central, order).select(*AUDIT_COLUMNS).write.mode("append").parquet(
            f"{out}/audit_log"),
        lambda: (append_audit(local_ids, routed, order, ["db_name"]).select(*LOCAL_AUDIT_COLUMNS, "db_name")
                 .write.mode("append").partitionBy("db_name").parquet(f"{out}/databases/audit_log")))


def _stage(spark: SparkSession, assessed: DataFrame, out: str) -> DataFrame:
    """Write the assessments once and read them back (with parsed bodies)."""
    rq.strip_fields(assessed).write.mode("errorifexists").parquet(f"{out}/assessments")
    return rq.with_body(spark.read.parquet(f"{out}/assessments"))


def _quarantine(staged: DataFrame, out: str):
    """A writer of the rejected requests with their reasons, to run beside the table writes."""
    rejected = rq.strip_fields(staged.where(F.col("reason").isNotNull()))
    return lambda: rejected.write.mode("errorifexists").parquet(f"{out}/rejected_requests")


def run_kind(spark: SparkSession, root: str, kind: str, tables: tuple[str, ...], out: str | None = None,
             now=None) -> DataFrame:
    """Assess and apply the requests of one kind, each standing alone."""
    out = out or fresh_dir(spark, kind)
    stored = stored_tables(spark, root)
    staged = _stage(spark, mu.assess(read_table(spark, root, "api_requests"), stored, (kind,)), out)
    applied = mu.apply(staged.where(F.col("reason").isNull()), stored, now)
    frames = {"products": applied.products, "shop_orders": applied.orders,
              "order_items": applied.items, "tenant_users": applied.users}
    audit = read_table(spark, root, "audit_log").select("log_id")
    run_all(*[(lambda t=t: frames[t].write.mode("errorifexists").parquet(f"{out}/{t}")) for t in tables],
            lambda: write_audit(spark, audit, applied.audit, stored.tenants, out), _quarantine(staged, out))
    return mu.outcomes(staged)


def insert_products(spark: SparkSession, root: str, out: str | None = None, now=None) -> DataFrame:
    """Insert new products from API requests with defaults and all checks."""
    return run_kind(spark, root, "insert_product", ("products",), out, now)


def insert_orders(spark: SparkSession, root: str, out: str | None = None, now=None) -> DataFrame:
    """Insert new orders; user defaults to the caller, total 0, currency USD, status pending."""
    return run_kind(spark, root, "insert_order", ("shop_orders",), out, now)


def update_products(spark: SparkSession, root: str, out: str | None = None, now=None) -> DataFrame:
    """Patch products' name, SKU, price and active flag; set updated_at."""
    return run_kind(spark, root, "update_product", ("products",), out, now)


def update_orders(spark: SparkSession, root: str, out: str | None = None, now=None) -> DataFrame:
    """Patch orders' status, total, currency and notes."""
    return run_kind(spark, root, "update_order", ("shop_orders",), out, now)


def delete_products(spark: SparkSession, root: str, out: str | None = None, now=None) -> DataFrame:
    """Delete products unless an order item refers to them."""
    return run_kind(spark, root, "delete_product", ("products",), out, now)


def delete_orders(spark: SparkSession, root: str, out: str | None = None, now=None) -> DataFrame:
    """Delete orders with their items unless an invoice refers to them; items are audited too."""
    return run_kind(spark, root, "delete_order", ("shop_orders", "order_items"), out, now)


def create_users(spark: SparkSession, root: str, out: str | None = None, now=None) -> DataFrame:
    """Create users; role defaults to tenant_user, never superadmin; email unique per tenant."""
    return run_kind(spark, root, "create_user", ("tenant_users",), out, now)


def update_users(spark: SparkSession, root: str, out: str | None = None, now=None) -> DataFrame:
    """Patch users' role, active flag and hash; a null leaves the column as is."""
    return run_kind(spark, root, "update_user", ("tenant_users",), out, now)


def delete_users(spark: SparkSession, root: str, out: str | None = None, now=None) -> DataFrame:
    """Delete users unless it is the caller or the user has orders."""
    return run_kind(spark, root, "delete_user", ("tenant_users",), out, now)


def apply_write_requests(spark: SparkSession, root: str, out: str | None = None, now=None) -> DataFrame:
    """Apply all write requests as all-or-nothing transactions and report each request's outcome."""
    out = out or fresh_dir(spark, "apply-writes")
    stored = stored_tables(spark, root)
    assessed = mu.assess_transactions(read_table(spark, root, "api_requests"), stored)
    staged = _stage(spark, assessed, out)
    applied = mu.apply(mu.in_transaction_order(staged.where(F.col("reason").isNull())), stored, now)
    audit = read_table(spark, root, "audit_log").select("log_id")
    run_all(*[(lambda n=n, f=f: f.write.mode("errorifexists").parquet(f"{out}/{n}"))
              for n, f in (("products", applied.products), ("shop_orders", applied.orders),
                           ("order_items", applied.items), ("tenant_users", applied.users))],
            lambda: write_audit(spark, audit, applied.audit, stored.tenants, out), _quarantine(staged, out))
    return staged.select("request_id", "txn_id",
                         F.when(F.col("reason").isNull(), "applied").otherwise("rejected").alias("outcome"),
                         "reason")


def write_request_reasons(spark: SparkSession, root: str) -> DataFrame:
    """Why each write request fails when all run one by one, or null where it applies."""
    assessed = mu.assess_in_order(read_table(spark, root, "api_requests"), stored_tables(spark, root))
    return assessed.select("request_id", "reason")


def apply_defaults(spark: SparkSession, root: str, now=None) -> DataFrame:
    """Fill omitted columns of product inserts with their defaults; explicit nulls stay null."""
    prepare(spark)
    reqs = rq.writes(read_table(spark, root, "api_requests").where(F.col("table_name") == "products"),
                     ("insert_data",)).where(F.col("_obj"))
    at = ts_lit(now)
    return reqs.select(
        "request_id", mu.stable_id("products", "request_id").alias("product_id"),
        F.when(rq.present("price"), rq.money("price")).otherwise(F.lit(0).cast("decimal(12,2)")).alias("price"),
        F.when(rq.present("sku"), rq.text("sku")).otherwise(F.lit("")).alias("sku"),
        F.when(rq.present("is_active"), rq.boolean("is_active")).otherwise(F.lit(True)).alias("is_active"),
        at.alias("created_at"))


def insert_ignore(spark: SparkSession, root: str) -> DataFrame:
    """Load product inserts keeping stored rows on (tenant, SKU) conflicts and the first
    request by seq otherwise; loading the same batch again changes nothing."""
    from tenantspark.operators.loads import insert_ignore as load
    prepare(spark)
    reqs = rq.writes(read_table(spark, root, "api_requests").where(F.col("table_name") == "products"),
                     ("insert_data",)).where(F.col("_obj") & F.expr(mu.product_checks(True)).isNull())
    rows = reqs.select(F.col("target_tenant_id").alias("tenant_id"),
                       F.coalesce(rq.text("sku"), F.lit("")).alias("sku"),
                       mu.stable_id("products", "request_id").alias("product_id"), "seq", "request_id")
    stored = read_table(spark, root, "products").select("tenant_id", "sku", "product_id")
    return load(stored, rows, ["tenant_id", "sku"], ["seq", "request_id"]).select("tenant_id", "sku", "product_id")


def capture_changes(spark: SparkSession, root: str, now=None) -> DataFrame:
    """Audit entries, with before and after images, of the product and order requests that apply."""
    stored = stored_tables(spark, root)
    kinds = ("insert_product", "update_product", "delete_product", "insert_order", "update_order",
             "delete_order")
    assessed = mu.assess(read_table(spark, root, "api_requests"), stored, kinds)
    return mu.apply(assessed.where(F.col("reason").isNull()), stored, now).audit
