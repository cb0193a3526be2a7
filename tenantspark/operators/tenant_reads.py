"""Tenant-scoped reads through the registry.

A read names a tenant and one of the four business tables. Unknown tenants,
tenants that are not active and any other table are refused: the result is
empty and the refusal reason is reported beside it.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantspark.sources import layouts
from tenantspark.sources.tables import API_TABLE_NAMES, SCHEMAS


class TenantRead(NamedTuple):
    rows: DataFrame
    refusal: str | None


def read_tenant_table(spark: SparkSession, root: str, tenants: DataFrame, tenant_id: str | None,
                      table: str = "orders") -> TenantRead:
    """Rows of ``table`` (an API name) for one tenant from whichever layout its model names."""
    stored = API_TABLE_NAMES.get(table)
    template = spark.createDataFrame([], SCHEMAS[stored or "shop_orders"])
    if stored is None:
        return TenantRead(template, "unknown_table")
    info = layouts.tenant_storage(tenants, tenant_id)
    if info is None:
        return TenantRead(template, "unknown_tenant")
    if info["status"] != "active":
        return TenantRead(template, "tenant_inactive")
    model = info["model"]
    if model == "shared_schema":
        rows = layouts.scan_shared(spark, root, stored, tenant_id)
    elif model in layouts.NAME_COLUMN:
        name = info[layouts.NAME_COLUMN[model]]
        rows = layouts.scan_named(spark, root, stored, model, name, tenant_id)
    else:
        return TenantRead(template, "unknown_layout")
    return TenantRead(rows, None)


def read_refusals(requests: DataFrame, tenants: DataFrame) -> DataFrame:
    """For every ``read_data`` request, the refusal reason of its tenant read (null when served)."""
    reads = requests.where(F.col("action") == "read_data").dropDuplicates(["request_id"])
    reg = tenants.select(F.col("tenant_id").alias("target_tenant_id"), F.col("status").alias("_st"))
    r = reads.join(reg, "target_tenant_id", "left")
    return r.select("request_id", "target_tenant_id", "table_name", _refusal().alias("refusal"))


def _refusal() -> Column:
    """Why a read of ``table_name`` is refused, given the tenant's status ``_st`` (null when unknown)."""
    return (F.when(~F.coalesce(F.col("table_name").isin(*API_TABLE_NAMES), F.lit(False)), "unknown_table")
             .when(F.col("_st").isNull(), "unknown_tenant")
             .when(F.col("_st") != "active", "tenant_inactive"))


def tenant_read_refusal(reads: DataFrame, tenants: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Each distinct pair of tenant_id and table_name in ``reads`` with its refusal and the rows it returns.

    ``tables`` holds the business tables by their API names. Rows are counted per
    tenant inside each table's scan, so only counts are joined.
    """
    counts = reduce(DataFrame.unionByName, [
        rows.groupBy("tenant_id").agg(F.count(F.lit(1)).alias("_rows")).withColumn("table_name", F.lit(name))
        for name, rows in tables.items()])
    judged = (reads.select("tenant_id", "table_name").distinct()
                   .join(tenants.select("tenant_id", F.col("status").alias("_st")), "tenant_id", "left")
                   .join(counts, ["tenant_id", "table_name"], "left").withColumn("refusal", _refusal()))
    served = F.when(F.col("refusal").isNull(), F.col("_rows"))
    return judged.select("tenant_id", "table_name", "refusal", F.coalesce(served, F.lit(0)).cast("long").alias("rows_read"))
