"""Invoicing job: drafts the missing invoices and writes them beside the stored ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantspark.functions.common import ts_lit
from tenantspark.operators.audit import capture_changes
from tenantspark.operators.invoicing import missing_invoices
from tenantspark.plans.writes import stored_tables, write_audit
from tenantspark.session import fresh_dir, run_all
from tenantspark.sources.tables import SCHEMAS, read_table


def generate_invoices(spark: SparkSession, root: str, out: str | None = None, now=None) -> DataFrame:
    """Create one draft invoice for each order not yet invoiced.

    Writes the new version of ``invoices`` and one audit entry per new invoice
    under ``out``; returns the new invoices.
    """
    out = out or fresh_dir(spark, "invoicing")
    stored = stored_tables(spark, root)
    at = ts_lit(now)
    missing_invoices(stored.tenants, stored.orders, stored.items, stored.products, stored.invoices, at).write.mode(
        "errorifexists").parquet(f"{out}/new_invoices")
    new = spark.read.schema(SCHEMAS["invoices"]).parquet(f"{out}/new_invoices")
    fields = SCHEMAS["invoices"].fields
    changes = new.select(
        F.lit("INSERT").alias("operation"), F.lit(None).cast("string").alias("user_id"),
        *[F.col(f.name).alias(f"new_{f.name}") for f in fields],
        *[F.lit(None).cast(f.dataType).alias(f"old_{f.name}") for f in fields])
    schemas = stored.tenants.select(F.col("tenant_id").alias("new_tenant_id"), "schema_name")
    entries = capture_changes(changes.join(schemas, "new_tenant_id", "left"), "invoices", at)
    run_all(lambda: stored.invoices.unionByName(new).write.mode("errorifexists").parquet(f"{out}/invoices"),
            lambda: write_audit(spark, read_table(spark, root, "audit_log").select("log_id"), entries, stored.tenants, out))
    return new.select("tenant_id", "order_id", "invoice_number", "issued_at", "amount_due", "amount_paid", "status",
                      "line_items")
