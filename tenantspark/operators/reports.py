"""Platform and tenant reports: counts, revenue, audit activity and rankings.

Every report aggregates all rows of all tenants in one job (partial aggregation
before each shuffle) and joins only aggregated, per-tenant results, so that
fact tables never multiply each other and the join inputs stay per-tenant small.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from tenantspark.functions.common import (
    money_sum, round_half_up, top_k_per, top_n, ts_lit, zero_money)
from tenantspark.sources.tables import OPERATIONS


def distinct_log(audit: DataFrame, *cols: str) -> DataFrame:
    """One row per log_id; redelivered audit rows are identical copies."""
    keep = list(dict.fromkeys(["log_id", *cols]))
    return audit.select(*keep).dropDuplicates(["log_id"])


def _since(now: dt.datetime | str | None, hours: int) -> Column:
    return ts_lit(now) - F.make_dt_interval(hours=F.lit(hours))


def tenant_breakdown(tenants: DataFrame) -> DataFrame:
    """Tenant count by model, tier and status."""
    return tenants.groupBy("model", "tier", "status").agg(F.count(F.lit(1)).alias("n"))


def orders_per_tenant(orders: DataFrame) -> DataFrame:
    """Order count and revenue (all statuses and currencies) per tenant."""
    return orders.groupBy("tenant_id").agg(
        F.count(F.lit(1)).alias("order_count"), money_sum("total_amount").alias("revenue"))


def top_tenants_by_revenue(tenants: DataFrame, orders: DataFrame, n: int = 20,
                           models: Sequence[str] | None = ("shared_schema",)) -> DataFrame:
    """Top ``n`` tenants of the given models by order revenue, with order counts.

    Orders are aggregated per tenant before the join, so the join sees one row
    per tenant; tenants without orders stay with 0 and 0.00, orders of tenants
    missing from the registry drop out.
    """
    reg = tenants.select("tenant_id", "name", "slug", "model")
    if models:
        reg = reg.where(F.col("model").isin(list(models)))
    per = orders_per_tenant(orders)
    joined = (reg.join(per, "tenant_id", "left")
                 .select("tenant_id", "name", "slug",
                         F.coalesce("order_count", F.lit(0).cast("bigint")).alias("order_count"),
                         F.coalesce("revenue", zero_money()).alias("revenue")))
    ranked = top_n(joined, n, [F.desc("revenue"), F.asc("tenant_id")])
    return ranked.select("position", "tenant_id", "name", "slug", "order_count", "revenue")


def audit_ops_recent(audit: DataFrame, now: dt.datetime | str | None = None,
                     hours: int = 24, n: int = 50) -> DataFrame:
    """Audit events per tenant and operation since ``now - hours`` (no upper bound), top ``n``."""
    recent = distinct_log(audit.where(F.col("created_at") >= _since(now, hours)),
                          "tenant_id", "operation")
    counts = recent.groupBy("tenant_id", "operation").agg(F.count(F.lit(1)).alias("n"))
    return (counts.orderBy(F.desc("n"), "tenant_id", "operation").limit(n)
                  .select("tenant_id", "operation", "n"))


def platform_kpis(tenants: DataFrame, orders: DataFrame, audit: DataFrame,
                  now: dt.datetime | str | None = None, hours: int = 24) -> DataFrame:
    """One row of platform totals.

    Each figure is its own one-row aggregate; they are stacked and folded with
    ``max`` rather than joined, so no cartesian product appears in the plan.
    """
    reg = tenants.agg(F.count(F.lit(1)).alias("total_tenants"),
                      F.count_if(F.col("status") == "active").alias("active_tenants"))
    shared = tenants.where(F.col("model") == "shared_schema").select("tenant_id")
    per = orders_per_tenant(orders).join(shared, "tenant_id", "left_semi")
    sales = per.agg(F.sum("order_count").cast("bigint").alias("orders"),
                    F.coalesce(F.sum("revenue"), zero_money()).cast("decimal(22,2)").alias("revenue"))
    events = distinct_log(audit.where(F.col("created_at") >= _since(now, hours))).agg(
        F.count(F.lit(1)).alias("audit_24h"))
    cols = ["total_tenants", "active_tenants", "orders", "revenue", "audit_24h"]
    stacked = (reg.unionByName(sales, allowMissingColumns=True)
                  .unionByName(events, allowMissingColumns=True))
    out = stacked.agg(*[F.max(c).alias(c) for c in cols])
    return out.select(F.coalesce("total_tenants", F.lit(0).cast("bigint")).alias("total_tenants"),
                      F.coalesce("active_tenants", F.lit(0).cast("bigint")).alias("active_tenants"),
                      F.coalesce("orders", F.lit(0).cast("bigint")).alias("orders"),
                      F.coalesce("revenue", zero_money()).alias("revenue"),
                      F.coalesce("audit_24h", F.lit(0).cast("bigint")).alias("audit_24h"))


def tenant_distribution(tenants: DataFrame) -> DataFrame:
    """Tenant counts per status by model, by tier and overall, in one grouping-sets pass."""
    g = tenants.groupingSets([["status", "model"], ["status", "tier"], ["status"]],
                             "status", "model", "tier").agg(
        F.count(F.lit(1)).alias("n"), F.grouping_id().alias("gid"))
    # grouping_id bits are (status, model, tier): 1 = tier rolled up, 2 = model rolled up.
    dimension = (F.when(F.col("gid") == 1, "model").when(F.col("gid") == 2, "tier")
                  .otherwise("all"))
    value = F.when(F.col("gid") == 1, F.col("model")).when(F.col("gid") == 2, F.col("tier"))
    return g.select("status", dimension.alias("dimension"), value.alias("value"), "n")


def tenant_kpis(tenants: DataFrame, products: DataFrame, orders: DataFrame,
                invoices: DataFrame, audit: DataFrame) -> DataFrame:
    """Per registered tenant: product, order, invoice and audit counts and revenue.

    Each fact table is reduced to one row per tenant first; the joins then
    combine tenant-sized results only.
    """
    def count_of(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy("tenant_id").agg(F.count(F.lit(1)).alias(name))

    out = tenants.select("tenant_id")
    out = out.join(count_of(products, "products"), "tenant_id", "left")
    out = out.join(orders_per_tenant(orders), "tenant_id", "left")
    out = out.join(count_of(invoices, "invoices"), "tenant_id", "left")
    out = out.join(count_of(distinct_log(audit, "tenant_id"), "audit_events"), "tenant_id", "left")
    zero = F.lit(0).cast("bigint")
    return out.select("tenant_id",
                      F.coalesce("products", zero).alias("products"),
                      F.coalesce("order_count", zero).alias("orders"),
                      F.coalesce("invoices", zero).alias("invoices"),
                      F.coalesce("audit_events", zero).alias("audit_events"),
                      F.coalesce("revenue", zero_money()).alias("revenue"))


def status_counts(df: DataFrame) -> DataFrame:
    """Rows per tenant and status; absent statuses have no row."""
    return df.groupBy("tenant_id", "status").agg(F.count(F.lit(1)).alias("n"))


def order_status_counts(orders: DataFrame) -> DataFrame:
    return status_counts(orders)


def invoice_status_counts(invoices: DataFrame) -> DataFrame:
    return status_counts(invoices)


def audit_op_totals(audit: DataFrame, since: dt.datetime | str | None = None) -> DataFrame:
    """INSERT, UPDATE, DELETE and total event counts, optionally since a time (inclusive)."""
    if since is not None:
        audit = audit.where(F.col("created_at") >= ts_lit(since))
    ev = distinct_log(audit, "operation")
    out = ev.agg(F.count_if(F.col("operation") == "INSERT").alias("inserts"),
                 F.count_if(F.col("operation") == "UPDATE").alias("updates"),
                 F.count_if(F.col("operation") == "DELETE").alias("deletes"))
    return out.withColumn("total", F.col("inserts") + F.col("updates") + F.col("deletes"))


def audit_table_pivot(audit: DataFrame) -> DataFrame:
    """One row per audited table with a count column per operation (0 when absent)."""
    ev = distinct_log(audit, "table_name", "operation").withColumn(
        "table_name", F.coalesce("table_name", F.lit("unknown")))
    out = ev.groupBy("table_name").pivot("operation", list(OPERATIONS)).agg(F.count(F.lit(1)))
    return out.select("table_name", *[F.coalesce(F.col(op), F.lit(0).cast("bigint")).alias(op)
                                      for op in OPERATIONS])


def audit_hourly_activity(audit: DataFrame, now: dt.datetime | str | None = None) -> DataFrame:
    """24 hourly buckets ending at ``now`` per operation, zero-filled (72 rows).

    Bucket 23 is the hour just before ``now``; buckets hang from ``now``, not from
    clock hours. The zero grid is built from ``range`` and joined to the counts.
    """
    age_hours = F.floor((F.unix_micros(ts_lit(now)) - F.unix_micros("created_at")) / F.lit(3_600_000_000))
    last_day = audit.where((F.col("created_at") > _since(now, 24)) & (F.col("created_at") <= ts_lit(now)))
    ev = (distinct_log(last_day, "operation", "created_at")
          .withColumn("bucket", (F.lit(23) - age_hours).cast("int"))
          .where(F.col("bucket").between(0, 23)))
    counts = ev.groupBy("bucket", "operation").agg(F.count(F.lit(1)).alias("n"))
    spark = audit.sparkSession
    grid = (spark.range(24).select(F.col("id").cast("int").alias("bucket"))
                 .withColumn("operation", F.explode(F.array(*[F.lit(o) for o in OPERATIONS]))))
    return (grid.join(counts, ["bucket", "operation"], "left")
                .select("bucket", "operation", F.coalesce("n", F.lit(0).cast("bigint")).alias("n")))


def tenant_age_by_model(tenants: DataFrame, now: dt.datetime | str | None = None) -> DataFrame:
    """Count and mean age in seconds of active tenants per model."""
    age = (F.unix_micros(ts_lit(now)) - F.unix_micros("created_at")) / F.lit(1_000_000.0)
    return (tenants.where(F.col("status") == "active").groupBy("model")
                   .agg(F.count(F.lit(1)).alias("n"), F.avg(age).alias("avg_age_s")))


def product_sales(items: DataFrame) -> DataFrame:
    """Times sold, units and revenue per tenant and product."""
    return items.groupBy("tenant_id", "product_id").agg(
        F.count(F.lit(1)).alias("times_sold"),
        F.sum("quantity").cast("bigint").alias("units"),
        money_sum("line_total").alias("revenue"))


def bought_together(items: DataFrame) -> DataFrame:
    """Pairs of products that orders of a tenant hold together, and how much more often than by chance.

    An order holds a product once, however many items name it. Pairs are counted where they
    are formed, before anything is shuffled by pair.
    """
    held = items.select("tenant_id", "order_id", "product_id").where("product_id IS NOT NULL").distinct()
    orders = items.groupBy("tenant_id").agg(F.count_distinct("order_id").alias("all_orders"))
    sold = held.groupBy("tenant_id", "product_id").agg(F.count(F.lit(1)).alias("n"))
    product = lambda df, side, *more: df.select("tenant_id", F.col("product_id").alias(f"product_{side}"), *more)
    pairs = product(held, "a", "order_id").join(product(held, "b", "order_id"), ["tenant_id", "order_id"]).where("product_a < product_b")
    counted = pairs.groupBy("tenant_id", "product_a", "product_b").agg(F.count(F.lit(1)).alias("orders_together"))
    for side in "ab":
        counted = counted.join(product(sold, side, F.col("n").alias(f"orders_{side}")), ["tenant_id", f"product_{side}"])
    return counted.join(orders, "tenant_id").select(
        "tenant_id", "product_a", "product_b", "orders_together", "orders_a", "orders_b",
        (F.col("orders_together").cast("double") * F.col("all_orders") / (F.col("orders_a").cast("double") * F.col("orders_b"))).alias("lift"))


def tenant_leaderboard(top: DataFrame, tenants: DataFrame, by: str = "revenue") -> DataFrame:
    """Rank an already limited revenue result and show revenue as percent of the largest.

    ``top`` is the output of :func:`top_tenants_by_revenue`; it holds at most n
    rows, so the un-partitioned windows below run on n rows only.
    """
    measure = {"revenue": "revenue", "orders": "order_count"}[by]
    reg = tenants.select("tenant_id", "model", "tier")
    base = top.drop("position").join(reg, "tenant_id", "left")
    whole = Window.partitionBy()
    largest = F.greatest(F.max("revenue").over(whole), F.lit(1).cast("decimal(22,2)"))
    pct = F.round(F.col("revenue") * 100 / largest, 1).cast(T.DoubleType())
    pos = F.row_number().over(Window.orderBy(F.desc(measure), F.asc("tenant_id"))).cast("int")
    return base.select(pos.alias("position"), "tenant_id", "name", "model", "tier",
                       "order_count", "revenue", pct.alias("pct"))


def share_of_total(counts: DataFrame, within: Sequence[str] = ("tenant_id",),
                   value: str = "n") -> DataFrame:
    """Each count as a whole percent (half up) of its group's total; a zero total counts as 1.

    The window is over per-group counts, which hold a handful of rows per group.
    """
    w = Window.partitionBy(*within) if within else Window.partitionBy()
    total = F.sum(value).over(w)
    total = F.when(total == 0, F.lit(1)).otherwise(total)
    pct = F.round(F.col(value).cast("decimal(38,6)") * 100 / total, 0).cast("int")
    return counts.withColumn("pct", pct)


def recent_order_leaderboard(orders: DataFrame, k: int = 12) -> DataFrame:
    """Each tenant's k newest orders, ranked again by amount, with percent of the largest."""
    newest = top_k_per(orders.select("tenant_id", "order_id", "total_amount", "created_at"),
                       "tenant_id", k, [F.desc("created_at"), F.asc("order_id")], "recency_rank")
    by_amount = Window.partitionBy("tenant_id").orderBy(F.desc("total_amount"), F.asc("order_id"))
    biggest = F.max("total_amount").over(Window.partitionBy("tenant_id"))
    pct = (F.when(biggest == 0, F.lit(0.0))
            .otherwise(F.round(F.col("total_amount") * 100 / biggest, 1).cast(T.DoubleType())))
    return newest.select("tenant_id", "order_id", "recency_rank",
                         F.row_number().over(by_amount).cast("int").alias("amount_rank"),
                         "total_amount", pct.alias("pct"))


def order_totals_mismatch(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Orders whose stored total differs from the sum of their items' line totals.

    Totals are never recomputed on write, so they drift; items are summed per
    (tenant, order) first, then joined to the orders. Orders without items count
    an items total of 0.00.
    """
    sums = items.groupBy("tenant_id", "order_id").agg(
        money_sum("line_total").alias("items_total"), F.count(F.lit(1)).alias("item_count"))
    out = orders.select("tenant_id", "order_id", "total_amount").join(sums, ["tenant_id", "order_id"], "left")
    out = out.select("order_id", "tenant_id", "total_amount",
                     F.coalesce("items_total", zero_money()).alias("items_total"),
                     F.coalesce("item_count", F.lit(0).cast("bigint")).alias("item_count"))
    diff = (F.col("total_amount") - F.col("items_total")).cast("decimal(23,2)")
    return out.withColumn("difference", diff).where(F.col("difference") != 0)


def tenant_user_limits(tenants: DataFrame, users: DataFrame) -> DataFrame:
    """Users and active users per tenant against the tenant's stored user limit.

    Limits are stored on the tenant but not enforced when users are created, so
    this report finds tenants over their limit.
    """
    counts = users.groupBy("tenant_id").agg(F.count(F.lit(1)).alias("users"),
                                            F.count_if(F.col("is_active")).alias("active_users"))
    out = tenants.select("tenant_id", "tier", "max_users").join(counts, "tenant_id", "left")
    zero = F.lit(0).cast("bigint")
    return out.select("tenant_id", "tier", "max_users", F.coalesce("users", zero).alias("users"),
                      F.coalesce("active_users", zero).alias("active_users"),
                      (F.coalesce("users", zero) > F.col("max_users")).alias("over_limit"))


def customer_retention(orders: DataFrame) -> DataFrame:
    """Per tenant and month of first order, how many customers order again how many months later.

    A customer is a user of one tenant; months are calendar months of the session's
    time zone. Each customer's months are gathered as a small set, so orders are
    shuffled once. Everyone in a cohort ordered in its first month, which makes the
    cohort's size its largest count.
    """
    customers = orders.groupBy("tenant_id", "user_id").agg(F.collect_set(F.trunc("created_at", "month")).alias("months"))
    active = customers.select("tenant_id", F.array_min("months").alias("cohort"), F.explode("months").alias("month"))
    later = (F.year("month") - F.year("cohort")) * 12 + F.month("month") - F.month("cohort")
    counts = active.groupBy("tenant_id", "cohort", later.alias("months_later")).agg(F.count(F.lit(1)).alias("customers"))
    size = F.max("customers").over(Window.partitionBy("tenant_id", "cohort"))
    return counts.withColumn("cohort_size", size).withColumn("share", F.col("customers") / F.col("cohort_size"))
