"""Constraints as data-quality operators: every violation as a row, never a failed job.

A database stops at the first bad row; these operators list every violation
in one pass per table, so a whole batch can be assessed and quarantined at once.
Table names are the platform's own (``orders`` for the shop orders table).
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenantspark.operators import requests as rq
from tenantspark.sources.tables import (
    API_TABLE_NAMES, INVOICE_STATUSES, MODELS, ORDER_STATUSES, PRIMARY_KEYS, REQUIRED, ROLES, STORED_TO_API,
    TENANT_STATUSES, TIERS)



def _explode_hits(df: DataFrame, table: str, key: str, hits: Mapping[str, Column],
                  label: str) -> DataFrame:
    """One row per row and true condition in ``hits`` (name -> condition)."""
    arr = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in hits.items()]))
    return (df.select(F.lit(table).alias("table_name"), F.col(key).cast("string").alias("row_key"),
                      F.col("tenant_id"), F.explode(arr).alias(label)))


def not_null_violations(df: DataFrame, stored_name: str) -> DataFrame:
    """Nulls in the required columns of one business table."""
    table = STORED_TO_API.get(stored_name, stored_name)
    hits = {c: F.col(c).isNull() for c in REQUIRED[stored_name]}
    out = _explode_hits(df, table, PRIMARY_KEYS[stored_name], hits, "column_name")
    return out.withColumn("constraint", F.lit("not_null"))


def check_not_null(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Every null in a required column of the given business tables (stored name -> frame)."""
    parts = [not_null_violations(df, name) for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _in(c: str, allowed) -> Column:
    return F.coalesce(F.col(c).isin(list(allowed)), F.lit(True))


def _rule(table: str, column: str) -> str:
    return f"{table}_{column}_check"




def rules_for(stored_name: str) -> dict[str, Column]:
    """Named rule conditions (true = broken) of a table; a null value passes."""
    table = STORED_TO_API.get(stored_name, stored_name)
    ge0 = lambda c: ~F.coalesce(F.col(c) >= 0, F.lit(True))
    if stored_name == "products":
        return {_rule(table, "price"): ge0("price")}
    if stored_name == "shop_orders":
        return {_rule(table, "total_amount"): ge0("total_amount"),
                _rule(table, "status"): ~_in("status", ORDER_STATUSES)}
    if stored_name == "order_items":
        return {_rule(table, "quantity"): ~F.coalesce(F.col("quantity") > 0, F.lit(True)),
                _rule(table, "unit_price"): ge0("unit_price")}
    if stored_name == "invoices":
        return {_rule(table, "status"): ~_in("status", INVOICE_STATUSES)}
    if stored_name == "tenants":
        return {_rule(table, "tier"): ~_in("tier", TIERS), _rule(table, "model"): ~_in("model", MODELS),
                _rule(table, "status"): ~_in("status", TENANT_STATUSES)}
    if stored_name == "tenant_users":
        return {_rule(table, "role"): ~_in("role", ROLES)}
    return {}


def check_rules(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Every row that breaks a value rule, one row per broken rule."""
    parts = [_explode_hits(df, STORED_TO_API.get(n, n), PRIMARY_KEYS[n], rules_for(n), "rule")
             for n, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def type_problems(requests: DataFrame) -> DataFrame:
    """Values of write bodies that do not fit their declared types.

    ``requests`` are parsed write requests (see :func:`requests.writes`).
    Problems: not_object (body or JSON field), too_long, not_number, overflow.
    """
    obj = F.col("_obj")

    def too_long(key: str, limit: int) -> Column:
        return obj & F.coalesce(F.length(rq.text(key)) > limit, F.lit(False))

    def number_problem(key: str) -> Column:
        usable = obj & rq.present(key) & ~rq.is_json_null(key)
        return (F.when(usable & ~rq.is_number(key), F.lit("not_number"))
                 .when(usable & rq.money(key).isNull(), F.lit("overflow")))

    def object_problem(key: str) -> Column:
        usable = obj & rq.present(key) & ~rq.is_json_null(key)
        return F.when(usable & ~rq.is_object_field(key), F.lit("not_object"))

    checks = [
        ("_body", F.when(~obj, F.lit("not_object"))),
        ("name", F.when(too_long("name", 255), F.lit("too_long"))),
        ("sku", F.when(too_long("sku", 100), F.lit("too_long"))),
        ("currency", F.when(too_long("currency", 3), F.lit("too_long"))),
        ("price", number_problem("price")),
        ("total_amount", number_problem("total_amount")),
        ("attributes", object_problem("attributes")),
        ("shipping_addr", object_problem("shipping_addr")),
    ]
    arr = F.array_compact(F.array(*[F.when(p.isNotNull(), F.struct(F.lit(f).alias("field"), p.alias("problem")))
                                    for f, p in checks]))
    return requests.select("request_id", F.explode(arr).alias("_p")).select(
        "request_id", "_p.field", "_p.problem")


def check_types(api_requests: DataFrame) -> DataFrame:
    """Type problems of insert and update bodies, one row per request and field."""
    return type_problems(rq.writes(api_requests, ("insert_data", "update_data")))


def product_inserts(api_requests: DataFrame) -> DataFrame:
    """Product insert requests with their tenant and SKU (a missing SKU is '')."""
    ins = rq.writes(api_requests.where(F.col("table_name") == "products"), ("insert_data",))
    return ins.withColumn("tenant_id", F.col("target_tenant_id")).withColumn(
        "sku", F.coalesce(F.when(F.col("_obj"), rq.text("sku")), F.lit("")))


def unique_conflicts(batch: DataFrame, stored: DataFrame, keys: list[str],
                     order: str = "seq") -> DataFrame:
    """Rows of ``batch`` whose key repeats a stored row ('stored') or an earlier batch row ('batch').

    The first batch row per key is found with an aggregation (partial on every
    task) and joined back, so a key repeated by a third of the batch is never
    sorted inside one task.
    """
    first = batch.groupBy(*keys).agg(F.min(F.struct(F.col(order), F.col("request_id"))).alias("_first"))
    # Only stored keys the batch claims matter: the batch's distinct keys filter the
    # stored table where it is read, so the stored table is never shuffled whole.
    claimed = batch.select(*keys).distinct()
    taken = stored.select(*keys).join(claimed, keys, "left_semi").distinct().withColumn("_stored", F.lit(True))
    out = batch.join(first, keys, "left").join(taken, keys, "left")
    later = F.struct(F.col(order), F.col("request_id")) > F.col("_first")
    conflict = (F.when(F.coalesce(F.col("_stored"), F.lit(False)), F.lit("stored"))
                 .when(later, F.lit("batch")))
    return out.withColumn("conflict", conflict).where(F.col("conflict").isNotNull())


def check_unique(api_requests: DataFrame, products: DataFrame) -> DataFrame:
    """Product inserts whose (tenant, SKU) is already stored or taken by an earlier insert."""
    batch = product_inserts(api_requests)
    out = unique_conflicts(batch, products, ["tenant_id", "sku"])
    return out.select("request_id", "tenant_id", "sku", "conflict")


# The rows that business rows refer to in their own tenant: (name of the parent, column that holds its key).
PARENTS = {
    "products": [],
    "orders": [("user", "user_id")],
    "order_items": [("order", "order_id"), ("product", "product_id")],
    "invoices": [("order", "order_id")],
    "tenant_users": [],
}


def check_foreign_keys(tenants: DataFrame, users: DataFrame, products: DataFrame,
                       orders: DataFrame, items: DataFrame, invoices: DataFrame) -> DataFrame:
    """Every row whose tenant, user, order or product is missing in the same tenant.

    Each referring table is read once, into one row per reference, and one join looks all of
    them up. A row without its tenant gets a reference that nothing can match.
    """
    known = tenants.select("tenant_id", F.lit(True).alias("known")).distinct()
    children = {"products": products, "orders": orders, "order_items": items, "invoices": invoices, "tenant_users": users}
    reference = lambda parent, key: F.struct(F.lit(parent).alias("parent"), key.cast("string").alias("parent_key"))
    references = []
    for table, child in children.items():
        columns = [column for _, column in PARENTS[table]]
        rows = child.select("tenant_id", F.col(PRIMARY_KEYS[API_TABLE_NAMES.get(table, table)]).alias("row_key"), *columns)
        lost = F.when(F.col("known").isNull(), F.array(reference("tenant", F.lit(None)))).otherwise(F.array())
        held = [reference(parent, F.col(column)) for parent, column in PARENTS[table]]
        references.append(rows.join(known, "tenant_id", "left").select(
            F.lit(table).alias("table_name"), "row_key", "tenant_id", F.inline(F.concat(F.array(*held), lost) if held else lost)))
    stored = [df.select("tenant_id", F.lit(parent).alias("parent"), F.col(f"{parent}_id").alias("parent_key"))
              for parent, df in (("user", users), ("order", orders), ("product", products))]
    return reduce(DataFrame.unionByName, references).join(
        reduce(DataFrame.unionByName, stored), ["tenant_id", "parent", "parent_key"], "left_anti").select(
        "table_name", "row_key", "tenant_id", "parent")


def check_tenant_write(api_requests: DataFrame) -> DataFrame:
    """Data writes whose target tenant is not the caller's own (or either is unknown)."""
    w = rq.once(api_requests.where(F.col("action").isin(*rq.DATA_WRITES)))
    foreign = ~F.coalesce(F.col("target_tenant_id") == F.col("caller_tenant_id"), F.lit(False))
    return w.select("request_id", foreign.alias("foreign"))
