"""Change capture: audit rows with before and after images, attribution, rising log ids
and per-field differences.

Only the four business tables are audited. INSERT rows carry only the new
image, DELETE rows only the old one, UPDATE rows both (even when nothing
differs). Images are JSON objects of the whole row with nulls kept, ISO
timestamps with microseconds and JSON columns nested as values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from tenantspark.functions.json import iso_text
from tenantspark.functions.sequence import number_rows
from tenantspark.operators.reports import distinct_log
from tenantspark.sources.tables import PRIMARY_KEYS, SCHEMAS

AUDITED = {"products": "products", "shop_orders": "orders", "order_items": "order_items",
           "invoices": "invoices"}
JSON_COLUMNS = {"attributes", "shipping_addr", "line_items", "metadata"}
DB_USER = "app_api"
AUDIT_COLUMNS = [f.name for f in SCHEMAS["audit_log"].fields]


ISO_SQL = '"yyyy-MM-dd\'T\'HH:mm:ss.SSSSSSxxx"'


def image_sql(table: str, prefix: str = "") -> str:
    """SQL for the JSON image of a row of ``table`` whose columns carry ``prefix``;
    null when the row's key is null."""
    fields = []
    for f in SCHEMAS[table].fields:
        c = f"`{prefix}{f.name}`"
        if f.name in JSON_COLUMNS:
            c = f"try_parse_json({c})"
        elif isinstance(f.dataType, T.TimestampType):
            c = f"date_format({c}, {ISO_SQL})"
        fields.append(f"'{f.name}', {c}")
    key = f"`{prefix}{SCHEMAS[table].fields[0].name}`"
    return (f"CASE WHEN {key} IS NOT NULL THEN to_json(named_struct({', '.join(fields)}), "
            f"map('ignoreNullFields', 'false')) END")


def image(table: str, prefix: str = "") -> Column:
    """JSON image of a row of ``table`` whose columns carry ``prefix``; null when the key is null."""
    return F.expr(image_sql(table, prefix))


def legacy_row_id_sql(table: str) -> str:
    """The row id an older trigger recorded: the order id for items, invoices and orders,
    the product id for products except on UPDATE, where it was null."""
    if table in ("order_items", "invoices", "shop_orders"):
        return "coalesce(new_order_id, old_order_id)"
    return "CASE WHEN operation = 'UPDATE' THEN CAST(NULL AS STRING) ELSE coalesce(new_product_id, old_product_id) END"


def capture_changes(changes: DataFrame, table: str, now: Column, legacy_row_id: bool = False) -> DataFrame:
    """Audit entries (without log ids) for applied changes of one table.

    ``changes`` has ``operation``, the acting ``user_id``, the tenant's
    ``schema_name`` for the log (``public`` for the shared layout), the change
    time ``_at`` and the old and new rows as columns prefixed ``old_`` and ``new_``.
    ``row_id`` is the row's primary key; ``legacy_row_id`` records instead what an
    older trigger recorded, for comparison with logs written by it.
    """
    if table not in AUDITED:
        raise ValueError(f"{table} is not audited")
    pk = SCHEMAS[table].fields[0].name
    return changes.withColumn("_at", now).selectExpr(
        "CAST(NULL AS BIGINT) AS log_id", "coalesce(new_tenant_id, old_tenant_id) AS tenant_id", "user_id",
        f"'{AUDITED[table]}' AS table_name", "coalesce(schema_name, 'public') AS schema_name", "operation",
        (legacy_row_id_sql(table) if legacy_row_id else f"coalesce(new_{pk}, old_{pk})") + " AS row_id",
        f"CASE WHEN operation <> 'INSERT' THEN {image_sql(table, 'old_')} END AS old_value",
        f"CASE WHEN operation <> 'DELETE' THEN {image_sql(table, 'new_')} END AS new_value",
        f"'{DB_USER}' AS db_user", "CAST(NULL AS STRING) AS ip_address", "_at AS created_at")


def attribute_changes(audit: DataFrame) -> DataFrame:
    """Tenant and user of each audit row: the tenant from the new image, else the old image,
    else the row's tenant; rows with no tenant source at all are not attributed."""
    tenant = F.coalesce(F.get_json_object("new_value", "$.tenant_id"),
                        F.get_json_object("old_value", "$.tenant_id"), F.col("tenant_id"))
    # The images are read before copies are dropped, so that only short values are shuffled.
    ev = distinct_log(audit.select("log_id", tenant.alias("tenant"), F.col("user_id").alias("user")), "tenant", "user")
    return ev.withColumn("attributed", F.col("tenant").isNotNull())


def append_audit(existing: DataFrame, entries: DataFrame, order: Sequence[str],
                 keys: Sequence[str] = ()) -> DataFrame:
    """Give ``entries`` rising log ids after the largest id already in ``existing``
    (per group of ``keys``, such as a tenant's own database), in ``order``."""
    keys = list(keys)
    numbered = number_rows(entries.drop("log_id"), list(order), keys, "_n")
    if keys:
        top = existing.groupBy(*keys).agg(F.max("log_id").alias("_top"))
        numbered = numbered.join(top, keys, "left")
    else:
        numbered = numbered.withColumn("_top", existing.agg(F.max("log_id")).scalar())
    return numbered.withColumn("log_id", F.coalesce(F.col("_top"), F.lit(0)) + F.col("_n")).drop("_n", "_top")


def row_key() -> Column:
    """The id of the row that an audit entry's images describe, null if it can't be read. The
    entry's own row_id may be null or name a parent row."""
    image = F.coalesce("new_value", "old_value")
    ids = [F.when(F.col("table_name") == name, F.get_json_object(image, f"$.{PRIMARY_KEYS[table]}")) for table, name in AUDITED.items()]
    return F.coalesce(*ids)


def rows_at(audit: DataFrame, at: Column) -> DataFrame:
    """The last image of every row that existed at the time ``at``: tenant_id, table_name, row_key,
    log_id, changed_at and image. Of changes at the same time, that with the higher log id decides."""
    changes = audit.where(F.col("created_at") <= at).withColumn("row_key", row_key()).where("row_key IS NOT NULL")
    last = changes.groupBy("tenant_id", "table_name", "row_key").agg(F.max_by(
        F.struct("log_id", "created_at", "operation", "new_value"), F.struct("created_at", "log_id")).alias("c"))
    return last.where("c.operation <> 'DELETE' AND c.new_value IS NOT NULL").select(
        "tenant_id", "table_name", "row_key", "c.log_id", F.col("c.created_at").alias("changed_at"), F.col("c.new_value").alias("image"))


def _fields(image: str) -> Column:
    """An image's top-level fields, none if it is null or no object."""
    return F.coalesce(F.from_json(F.coalesce(F.col(image), F.lit("{}")), "map<string,variant>"),
                      F.create_map().cast("map<string,variant>"))


def chain_gaps(audit: DataFrame) -> DataFrame:
    """Changes whose old image isn't the state that the change before them left the row in.

    A row's changes follow one another by created_at, then log_id; its first one is
    never a gap. Images compare by value, null equals null only. ``fields_changed``
    counts the top-level fields that differ. Only digests of the images are
    sorted; the images themselves are read again for the gaps alone.
    """
    digest = lambda image: F.xxhash64(F.coalesce(F.to_json(F.try_parse_json(image)), F.col(image), F.lit("")), F.col(image).isNull())
    changes = audit.select("log_id", "tenant_id", "table_name", row_key().alias("row_key"), "created_at",
                           digest("old_value").alias("before"), digest("new_value").alias("after")).where("row_key IS NOT NULL")
    order = Window.partitionBy("tenant_id", "table_name", "row_key").orderBy("created_at", "log_id")
    gaps = (changes.distinct().withColumns({"left": F.lag("after").over(order), "previous_log_id": F.lag("log_id").over(order)})
            .where("left <> before").select("log_id", "previous_log_id", "tenant_id", "table_name", "row_key").checkpoint(eager=True))
    old = distinct_log(audit.join(gaps.select("log_id"), "log_id", "left_semi"), "old_value")
    new = distinct_log(audit.join(gaps.select(F.col("previous_log_id").alias("log_id")), "log_id", "left_semi"), "new_value")
    both = gaps.join(old, "log_id").join(new.withColumnRenamed("log_id", "previous_log_id"), "previous_log_id")
    differs = F.map_zip_with(_fields("old_value"), _fields("new_value"), lambda k, a, b: ~F.to_json(a).eqNullSafe(F.to_json(b)))
    return both.select("log_id", "previous_log_id", "tenant_id", "table_name", "row_key",
                       F.size(F.filter(F.map_values(differs), lambda d: d)).alias("fields_changed"))


def audit_field_diff(audit: DataFrame) -> DataFrame:
    """One row per top-level key whose value differs between the old and new image of an UPDATE.

    Values compare as typed JSON (7 differs from "7", objects compare whole);
    a null image counts as {}. ``old``/``new`` are JSON text, null when absent.
    """
    ev = distinct_log(audit.where(F.col("operation") == "UPDATE"), "old_value", "new_value")
    as_map = lambda c: F.coalesce(F.from_json(F.coalesce(F.col(c), F.lit("{}")), "map<string,variant>"),
                                  F.create_map().cast("map<string,variant>"))
    pairs = F.map_zip_with(as_map("old_value"), as_map("new_value"),
                           lambda k, a, b: F.struct(F.to_json(a).alias("old"), F.to_json(b).alias("new")))
    fields = ev.select("log_id", F.explode(pairs).alias("field", "v"))
    return (fields.where(~F.col("v.old").eqNullSafe(F.col("v.new")))
                  .select("log_id", "field", F.col("v.old").alias("old"), F.col("v.new").alias("new")))
