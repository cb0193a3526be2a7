"""Whole-table applications of the scalar functions: slugs, storage names, JSON and labels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenantspark.functions import json as js
from tenantspark.functions import text
from tenantspark.functions.money import line_total
from tenantspark.operators.reports import distinct_log


def slugify_names(tenants: DataFrame) -> DataFrame:
    """A suggested URL slug for each tenant name."""
    return tenants.select("tenant_id", "name", text.slugify("name").alias("suggested"))


def validate_slugs(requests: DataFrame) -> DataFrame:
    """Whether each requested slug is valid (one row per request id)."""
    once = requests.select("request_id", "slug").dropDuplicates(["request_id"])
    return once.select("request_id", "slug", text.is_valid_slug("slug").alias("valid"))


def storage_names(tenants: DataFrame) -> DataFrame:
    """Derived schema and database names, and whether another tenant derives the same name.

    Names are counted per name with one aggregation and joined back, so no
    tenant is compared with every other tenant.
    """
    named = tenants.select("tenant_id",
                           text.schema_name_for("slug", "model").alias("schema_name"),
                           text.db_name_for("slug", "model").alias("db_name"))
    named = named.withColumn("_name", F.coalesce("schema_name", "db_name"))
    holders = (named.where(F.col("_name").isNotNull()).groupBy("_name")
                    .agg(F.count_distinct("tenant_id").alias("_holders")))
    out = named.join(holders, "_name", "left")
    return out.select("tenant_id", "schema_name", "db_name",
                      F.coalesce(F.col("_holders") > 1, F.lit(False)).alias("collides"))


def line_totals(items: DataFrame) -> DataFrame:
    """Recomputed line totals, flagging stored values that differ or overflow."""
    computed = line_total("quantity", "unit_price")
    return items.select("item_id", computed.alias("computed"),
                        (computed.isNull() | ~computed.eqNullSafe(F.col("line_total"))).alias("mismatch"))


def row_images(orders: DataFrame) -> DataFrame:
    """Each order as a JSON object: nulls kept, money as numbers, timestamps as ISO text
    with microseconds, and the shipping address nested as an object."""
    return orders.select("order_id", js.row_image(orders, ("shipping_addr",)).alias("image"))


def json_field(audit: DataFrame, key: str = "status") -> DataFrame:
    """A top-level field of each audit row's new image, as text."""
    return distinct_log(audit.select("log_id", js.json_field("new_value", key).alias("value")), "value")


def invoice_lines(invoices: DataFrame) -> DataFrame:
    """One row per entry of each invoice's line items; malformed or empty arrays give none."""
    entries = invoices.select("invoice_id", F.posexplode(js.line_item_array("line_items")).alias("position", "e"))
    return entries.select("invoice_id", F.col("position").cast("int").alias("position"),
                          F.col("e.sku").alias("sku"), F.col("e.qty").alias("qty"),
                          F.col("e.price").alias("price"))


def report_labels(audit: DataFrame) -> DataFrame:
    """Display labels of audit rows: short UTC date, 8-character ids, 'system' for no user."""
    ev = distinct_log(audit, "created_at", "tenant_id", "user_id", "operation")
    return ev.select("log_id", text.short_date("created_at").alias("day"),
                     text.short_id("tenant_id").alias("tenant_short"),
                     F.coalesce(text.short_id("user_id"), F.lit("system")).alias("user_label"),
                     text.capitalised("operation").alias("op_label"))


def json_contains(products: DataFrame, pattern: str = '{"dpi": 1600}') -> DataFrame:
    """Products whose attributes contain the JSON pattern, typed and from the root."""
    return (products.where(js.json_contains("attributes", pattern))
                    .select("product_id", "tenant_id", "attributes"))
