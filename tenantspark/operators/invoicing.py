"""Draft invoices for orders that have none."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenantspark.operators.mutations import stable_id
from tenantspark.sources.tables import SCHEMAS


def missing_invoices(tenants: DataFrame, orders: DataFrame, items: DataFrame, products: DataFrame,
                     invoices: DataFrame, now: Column) -> DataFrame:
    """New invoice rows for active tenants' orders that are neither cancelled nor refunded nor invoiced.

    The amount due is the order's stored total. Invoice numbers carry the order's
    id, which keeps them apart within a tenant and equal on every run. An item
    whose product is not the tenant's has a null SKU.
    """
    due = (orders.where("status NOT IN ('cancelled', 'refunded')").select("tenant_id", "order_id", "total_amount")
                 .join(tenants.where("status = 'active'").select("tenant_id"), "tenant_id", "left_semi")
                 .join(invoices.select("tenant_id", "order_id"), ["tenant_id", "order_id"], "left_anti"))
    line = F.struct("sku", F.col("quantity").alias("qty"), F.col("unit_price").alias("price"))
    lines = (items.select("tenant_id", "order_id", "product_id", "quantity", "unit_price")
                  .join(due.select("tenant_id", "order_id"), ["tenant_id", "order_id"], "left_semi")
                  .join(products.select("tenant_id", "product_id", "sku"), ["tenant_id", "product_id"], "left")
                  .groupBy("tenant_id", "order_id").agg(F.collect_list(line).alias("lines")))
    values = {
        "invoice_id": stable_id("invoices", "order_id"), "invoice_number": F.concat(F.lit("DRAFT-"), "order_id"),
        "issued_at": now, "amount_due": F.col("total_amount"), "amount_paid": F.lit(0), "status": F.lit("draft"),
        "line_items": F.coalesce(F.to_json("lines", {"ignoreNullFields": "false"}), F.lit("[]")),
        "tenant_id": F.col("tenant_id"), "order_id": F.col("order_id")}
    return due.join(lines, ["tenant_id", "order_id"], "left").select(
        *[values.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in SCHEMAS["invoices"].fields])
