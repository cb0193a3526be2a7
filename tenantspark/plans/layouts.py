"""Loading the business tables into the tenant layouts, with validation and quarantine.

Each table is validated in one pass (declared schema, required columns, value
rules, declared lengths, recomputed line totals, tenant and parent existence),
staged once with its list of violations, and then fanned out: rejected rows to
a quarantine table, accepted rows to the layout their tenant's model names. The
per-tenant counts are taken by reading the written layouts back, which both
checks the write and avoids validating twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantspark.functions.money import line_total
from tenantspark.session import fresh_dir, prepare, run_all
from tenantspark.sources import layouts
from tenantspark.sources.tables import (
    BUSINESS_TABLES, INVOICE_STATUSES, MAX_LENGTHS, ORDER_STATUSES, PRIMARY_KEYS, REQUIRED,
    STORED_TO_API, read_table)

PARENTS = {
    "order_items": [("order", "shop_orders", "order_id"), ("product", "products", "product_id")],
    "invoices": [("order", "shop_orders", "order_id")],
}


def _rule_breaks(table: str) -> dict[str, Column]:
    def ge0(c: str) -> Column:
        return ~F.coalesce(F.col(c) >= 0, F.lit(True))

    def in_set(c: str, allowed) -> Column:
        return ~F.coalesce(F.col(c).isin(list(allowed)), F.lit(True))

    if table == "products":
        return {"rule:price": ge0("price")}
    if table == "shop_orders":
        return {"rule:total_amount": ge0("total_amount"), "rule:status": in_set("status", ORDER_STATUSES)}
    if table == "order_items":
        return {"rule:unit_price": ge0("unit_price"),
                "rule:quantity": ~F.coalesce(F.col("quantity") > 0, F.lit(True))}
    if table == "invoices":
        return {"rule:status": in_set("status", INVOICE_STATUSES)}
    return {}


def validate_rows(rows: DataFrame, table: str, tenants: DataFrame,
                  parents: dict[str, DataFrame]) -> DataFrame:
    """Rows with their tenant's ``model``, storage names and ``_violations`` (every broken rule)."""
    reg = tenants.select("tenant_id", "model", "schema_name", "db_name",
                         F.lit(True).alias("_known"))
    v = rows.join(reg, "tenant_id", "left")
    checks: dict[str, Column] = {f"not_null:{c}": F.col(c).isNull() for c in REQUIRED[table]}
    checks.update(_rule_breaks(table))
    for c, n in MAX_LENGTHS.get(table, {}).items():
        checks[f"too_long:{c}"] = F.coalesce(F.length(c) > n, F.lit(False))
    if table == "order_items":
        computed = line_total("quantity", "unit_price")
        checks["line_total"] = computed.isNull() | ~computed.eqNullSafe(F.col("line_total"))
    checks["tenant"] = F.col("_known").isNull()
    for name, parent_table, key in PARENTS.get(table, []):
        flag = f"_has_{name}"
        keys = parents[parent_table].select("tenant_id", key).distinct().withColumn(flag, F.lit(True))
        v = v.join(keys, ["tenant_id", key], "left")
        checks[f"parent:{name}"] = F.col(flag).isNull()
    viol = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks.items()]))
    return v.withColumn("_violations", viol)


def lay_out_table(spark: SparkSession, rows: DataFrame, table: str, tenants: DataFrame,
                  parents: dict[str, DataFrame], out: str) -> None:
    """Validate one table and write accepted rows to the layouts and rejected rows to quarantine."""
    staged_path = f"{out}/staging/{table}"
    validate_rows(rows, table, tenants, parents).write.mode("errorifexists").parquet(staged_path)
    staged = spark.read.parquet(staged_path)
    bad = staged.where(F.size("_violations") > 0).select(
        F.lit(STORED_TO_API.get(table, table)).alias("table_name"), F.col(PRIMARY_KEYS[table]).alias("row_key"),
        "tenant_id", "_violations", F.to_json(F.struct(*[c for c in rows.columns])).alias("row"))
    good = staged.where(F.size("_violations") == 0)
    # Quarantine and layouts both read the staged table, so they are written side by side.
    run_all(lambda: bad.write.mode("errorifexists").parquet(f"{out}/quarantine/{table}"),
            lambda: layouts.write_layouts(good, table, out))


def load_layouts(spark: SparkSession, tables: dict[str, DataFrame], tenants: DataFrame,
                 out: str) -> DataFrame:
    """Lay out the given business tables under ``out`` and report per tenant and table
    how many input rows were written and how many rejected."""
    run_all(*[(lambda t=t, df=df: lay_out_table(spark, df, t, tenants, tables, out))
              for t, df in tables.items()])
    reports = []
    reg = tenants.select("tenant_id", F.col("model").alias("layout"))
    for table in tables:
        written = (layouts.scan_all(spark, out, table, tenants).groupBy("tenant_id")
                          .agg(F.count(F.lit(1)).alias("rows_written")))
        rejected = (spark.read.parquet(f"{out}/quarantine/{table}").groupBy("tenant_id")
                         .agg(F.count(F.lit(1)).alias("rows_rejected")))
        both = written.join(rejected, "tenant_id", "full_outer").join(reg, "tenant_id", "left")
        reports.append(both.select("tenant_id", F.lit(STORED_TO_API.get(table, table)).alias("table_name"),
                                   "layout",
                                   F.coalesce("rows_written", F.lit(0).cast("bigint")).alias("rows_written"),
                                   F.coalesce("rows_rejected", F.lit(0).cast("bigint")).alias("rows_rejected")))
    out_df = reports[0]
    for r in reports[1:]:
        out_df = out_df.unionByName(r)
    return out_df


def load_tenant_layouts(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Read the four business tables and the registry under ``root`` with declared schemas,
    validate them and write every tenant's rows into its layout under ``out``."""
    prepare(spark)
    out = out or fresh_dir(spark, "layouts")
    tenants = read_table(spark, root, "tenants")
    tables = {t: read_table(spark, root, t) for t in BUSINESS_TABLES}
    return load_layouts(spark, tables, tenants, out)


LOAD_TENANT_LAYOUTS_SQL = """
WITH reg AS (SELECT tenant_id, model FROM tenants),
p AS (
  SELECT tenant_id, 'products' AS table_name,
    (product_id IS NULL OR tenant_id IS NULL OR name IS NULL OR price IS NULL OR sku IS NULL OR is_active IS NULL
     OR attributes IS NULL OR created_at IS NULL OR updated_at IS NULL OR price < 0 OR length(name) > 255
     OR length(sku) > 100 OR tenant_id NOT IN (SELECT tenant_id FROM reg)) AS bad
  FROM products),
o AS (
  SELECT tenant_id, 'orders' AS table_name,
    (order_id IS NULL OR tenant_id IS NULL OR user_id IS NULL OR status IS NULL OR total_amount IS NULL
     OR currency IS NULL OR shipping_addr IS NULL OR created_at IS NULL OR updated_at IS NULL
     OR status NOT IN ('pending', 'confirmed', 'shipped', 'delivered', 'cancelled', 'refunded') OR total_amount < 0
     OR length(currency) > 3 OR tenant_id NOT IN (SELECT tenant_id FROM reg)) AS bad
  FROM shop_orders),
i AS (
  SELECT tenant_id, 'order_items' AS table_name,
    (item_id IS NULL OR tenant_id IS NULL OR order_id IS NULL OR product_id IS NULL OR quantity IS NULL
     OR unit_price IS NULL OR line_total IS NULL OR created_at IS NULL OR unit_price < 0 OR quantity <= 0
     OR TRY_CAST(quantity * unit_price AS DECIMAL(12,2)) IS DISTINCT FROM line_total
     OR tenant_id NOT IN (SELECT tenant_id FROM reg)
     OR NOT EXISTS (SELECT 1 FROM shop_orders x WHERE x.tenant_id = i.tenant_id AND x.order_id = i.order_id)
     OR NOT EXISTS (SELECT 1 FROM products x WHERE x.tenant_id = i.tenant_id AND x.product_id = i.product_id)) AS bad
  FROM order_items i),
v AS (
  SELECT tenant_id, 'invoices' AS table_name,
    (invoice_id IS NULL OR tenant_id IS NULL OR order_id IS NULL OR invoice_number IS NULL OR issued_at IS NULL
     OR amount_due IS NULL OR amount_paid IS NULL OR status IS NULL OR line_items IS NULL
     OR status NOT IN ('draft', 'issued', 'paid', 'overdue', 'void') OR length(invoice_number) > 50
     OR tenant_id NOT IN (SELECT tenant_id FROM reg)
     OR NOT EXISTS (SELECT 1 FROM shop_orders x WHERE x.tenant_id = v.tenant_id AND x.order_id = v.order_id)) AS bad
  FROM invoices v),
a AS (SELECT * FROM p UNION ALL SELECT * FROM o UNION ALL SELECT * FROM i UNION ALL SELECT * FROM v)
SELECT a.tenant_id, a.table_name, reg.model AS layout,
       count(*) FILTER (WHERE NOT coalesce(bad, true)) AS rows_written,
       count(*) FILTER (WHERE coalesce(bad, true)) AS rows_rejected
FROM a LEFT JOIN reg USING (tenant_id)
GROUP BY a.tenant_id, a.table_name, reg.model
"""
