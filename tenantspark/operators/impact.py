"""What deleting rows would take along, and what stands in its way.

Tables come after those they refer to, so one pass in that order follows every
chain of references to its end. References count across tenants.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenantspark.session import checkpoint_root
from tenantspark.sources.tables import API_TABLE_NAMES, PRIMARY_KEYS

# Referring table: (column, table it refers to), where deleting the parent deletes the row too.
TAKEN_ALONG = {
    "tenant_users": [("tenant_id", "tenants")],
    "products": [("tenant_id", "tenants")],
    "orders": [("tenant_id", "tenants")],
    "order_items": [("tenant_id", "tenants"), ("order_id", "orders")],
    "invoices": [("tenant_id", "tenants")],
}
# The same, where a row that stays keeps its parent from being deleted.
IN_THE_WAY = {"orders": [("user_id", "tenant_users")], "order_items": [("product_id", "products")], "invoices": [("order_id", "orders")]}
PAIR = ["target_table", "target_key"]


def delete_impact(targets: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Every row that each deletion removes or that blocks it.

    ``targets`` holds pairs of ``target_table`` and ``target_key``; each is judged once and by
    itself, and those that aren't stored give nothing. ``tables`` has the registry, the users and
    the business tables by stored name. A blocked deletion still lists what it would remove.
    """
    checkpoint_root(targets.sparkSession)
    targets = targets.select(*PAIR).distinct()
    removed: dict[str, DataFrame] = {}
    blocking = []
    for table in ("tenants", *TAKEN_ALONG):
        stored = API_TABLE_NAMES.get(table, table)
        links = [*TAKEN_ALONG.get(table, ()), *IN_THE_WAY.get(table, ())]
        rows = tables[stored].select(F.col(PRIMARY_KEYS[stored]).alias("row_key"), *dict.fromkeys(c for c, _ in links))
        def referring(links):
            return [removed[parent].withColumnRenamed("row_key", column).join(rows, column).select(*PAIR, "row_key") for column, parent in links]
        itself = targets.where(F.col("target_table") == table).withColumn("row_key", F.col("target_key")).join(
            rows.select("row_key"), "row_key", "left_semi").select(*PAIR, "row_key")
        gone = reduce(DataFrame.unionByName, [itself, *referring(TAKEN_ALONG.get(table, ()))]).distinct()
        removed[table] = gone.checkpoint(eager=True)
        for held in referring(IN_THE_WAY.get(table, ())):
            blocking.append(held.distinct().join(removed[table], [*PAIR, "row_key"], "left_anti").select(
                *PAIR, F.lit(table).alias("table_name"), "row_key", F.lit("blocks").alias("effect")))
    taken = [rows.select(*PAIR, F.lit(table).alias("table_name"), "row_key", F.lit("removed").alias("effect")) for table, rows in removed.items()]
    return reduce(DataFrame.unionByName, taken + blocking)


def requested_deletes(tenants: DataFrame, requests: DataFrame) -> DataFrame:
    """The deletions that wait: deactivated tenants, and the rows that requests ask to delete."""
    table = F.when(F.col("action") == "delete_user", "tenant_users").when(
        (F.col("action") == "delete_data") & F.col("table_name").isin("products", "orders"), F.col("table_name"))
    asked = requests.select(table.alias("target_table"), F.col("row_key").alias("target_key")).dropna()
    return asked.unionByName(tenants.where("status = 'deactivated'").select(
        F.lit("tenants").alias("target_table"), F.col("tenant_id").alias("target_key")))
