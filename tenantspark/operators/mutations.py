"""Writes from API requests as batch operators: checks, defaults, new table versions, audit.

A batch of requests is assessed in one pass: authorization, body shape, value
checks, row existence, foreign keys, unique keys and delete blockers all become
columns of the request frame, and the first failing check is the request's
``reason``. Tables are then rebuilt from the accepted requests with joins and
aggregations (Parquet has no UPDATE), and every changed business row yields one
audit entry.

Reasons: ``role``, ``tenant``, ``tenant_inactive`` (not allowed), ``table``
(not products or orders), ``body`` (not a JSON object), ``empty_patch``,
``not_null``, ``too_long``, ``type`` (not a number, not a boolean, not an
object, too large), ``rule`` (negative money, unknown status or role),
``self``, ``not_found``, ``fk`` (order for a user outside the tenant),
``unique``, ``referenced`` (delete blocked by child rows) and ``transaction``
(another request of the same transaction failed).
"""

from __future__ import annotations

import datetime as dt
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenantspark.functions.common import ts_lit
from tenantspark.operators import requests as rq
from tenantspark.operators.joins import authorize
from tenantspark.operators.ordered import LAST, settle
from tenantspark.sources.tables import ORDER_STATUSES, SCHEMAS

PRODUCT_PATCH = ("name", "sku", "price", "is_active")
ORDER_PATCH = ("status", "total_amount", "currency", "notes")
USER_PATCH = ("role", "is_active", "password_hash")
USER_ROLES = ("tenant_admin", "tenant_user", "tenant_readonly")
KIND_ENTITY = {"update_product": "products", "delete_product": "products",
               "update_order": "orders", "delete_order": "orders",
               "update_user": "users", "delete_user": "users"}


class Stored(NamedTuple):
    """The stored tables a batch is assessed against and applied to."""
    tenants: DataFrame
    users: DataFrame
    products: DataFrame
    orders: DataFrame
    items: DataFrame
    invoices: DataFrame


class Applied(NamedTuple):
    """New table versions and the audit entries of the changed rows."""
    products: DataFrame
    orders: DataFrame
    items: DataFrame
    users: DataFrame
    audit: DataFrame


def stable_id_sql(namespace: str, key_sql: str) -> str:
    """SQL for a UUID-shaped id derived from a namespace and a key: the same on every run."""
    h = f"md5(concat('{namespace}:', {key_sql}))"
    return (f"concat_ws('-', substring({h}, 1, 8), substring({h}, 9, 4), substring({h}, 13, 4), "
            f"substring({h}, 17, 4), substring({h}, 21, 12))")


def stable_id(namespace: str, key: Column | str) -> Column:
    """A UUID-shaped id derived from a namespace and a key: the same on every run."""
    if isinstance(key, str):
        return F.expr(stable_id_sql(namespace, f"`{key}`"))
    h = F.md5(F.concat(F.lit(namespace + ":"), F.col(key) if isinstance(key, str) else key))
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
                       F.substring(h, 17, 4), F.substring(h, 21, 12))


def classify(writes: DataFrame) -> DataFrame:
    """Adds ``kind`` (such as insert_product, delete_user or bad_table) and ``_txn``."""
    a, t = F.col("action"), F.col("table_name")
    verb = F.regexp_extract(a, r"^(insert|update|delete)_data$", 1)
    entity = F.when(t == "products", "product").when(t == "orders", "order")
    kind = (F.when(a.isin(*rq.USER_WRITES), a)
             .when(verb != "", F.when(entity.isNotNull(), F.concat(verb, F.lit("_"), entity))
                                .otherwise(F.lit("bad_table"))))
    txn = F.coalesce(F.col("txn_id").cast("string"), F.concat(F.lit("r:"), F.col("request_id")))
    return writes.withColumn("kind", kind).withColumn("_txn", txn)


# ---------------------------------------------------------------- static checks
# Checks are SQL text over the extracted body fields (see requests.py), composed
# into one CASE expression per rule set.

def _given(k: str) -> str:
    return rq.sql_given(k)


def _set_null(k: str) -> str:
    return f"({rq.sql_present(k)} AND {rq.sql_null(k)})"


def _too_long(k: str, n: int) -> str:
    return f"({_given(k)} AND coalesce(length({rq.sql_text(k)}) > {n}, false))"


def _bad_money(k: str) -> str:
    return f"({_given(k)} AND (NOT {rq.sql_is_number(k)} OR ({rq.sql_money(k)}) IS NULL))"


def _negative(k: str) -> str:
    return f"({_given(k)} AND coalesce(({rq.sql_money(k)}) < 0, false))"


def _not_bool(k: str) -> str:
    return f"({_given(k)} AND coalesce(_k_{k} <> 'BOOLEAN', true))"


def _not_object(k: str) -> str:
    return f"({_given(k)} AND NOT {rq.sql_is_object(k)})"


def _any(*conds: str) -> str:
    return "(" + " OR ".join(conds) + ")"


def _first(*pairs: tuple[str, str]) -> str:
    return "CASE " + " ".join(f"WHEN {cond} THEN '{reason}'" for cond, reason in pairs) + " END"


def _in(expr: str, allowed) -> str:
    return f"coalesce({expr} IN ({', '.join(repr(a) for a in allowed)}), false)"


def product_checks(insert: bool) -> str:
    name_missing = f"(NOT {rq.sql_present('name')} OR {rq.sql_null('name')})" if insert else _set_null("name")
    pairs = [] if insert else [(f"NOT {_any(*[rq.sql_present(k) for k in PRODUCT_PATCH])}", "empty_patch")]
    nulls = [name_missing, _set_null("sku"), _set_null("price"), _set_null("is_active")]
    types = [_bad_money("price"), _not_bool("is_active")]
    if insert:
        nulls.append(_set_null("attributes"))
        types.append(_not_object("attributes"))
    pairs += [(_any(*nulls), "not_null"), (_any(_too_long("name", 255), _too_long("sku", 100)), "too_long"),
              (_any(*types), "type"), (_negative("price"), "rule")]
    return _first(*pairs)


def order_checks(insert: bool) -> str:
    bad_status = f"({_given('status')} AND NOT {_in(rq.sql_text('status'), ORDER_STATUSES)})"
    pairs = [] if insert else [(f"NOT {_any(*[rq.sql_present(k) for k in ORDER_PATCH])}", "empty_patch")]
    nulls = [_set_null("status"), _set_null("total_amount"), _set_null("currency")]
    types = [_bad_money("total_amount")]
    if insert:
        nulls += [_set_null("shipping_addr"), _set_null("user_id")]
        types.append(_not_object("shipping_addr"))
    pairs += [(_any(*nulls), "not_null"), (_too_long("currency", 3), "too_long"),
              (_any(*types), "type"), (_any(_negative("total_amount"), bad_status), "rule")]
    return _first(*pairs)


def user_checks(kind: str) -> str:
    bad_role = f"({_given('role')} AND NOT {_in(rq.sql_text('role'), USER_ROLES)})"
    if kind == "create_user":
        no_email = f"(NOT {_given('email')} OR coalesce({rq.sql_text('email')} = '', true))"
        return _first((no_email, "not_null"), (_too_long("email", 320), "too_long"),
                      (_any(bad_role, _set_null("role")), "rule"))
    return _first((_not_bool("is_active"), "type"), (bad_role, "rule"))


def value_reason() -> Column:
    """The first failing value check of the request's body, by kind."""
    return F.expr(
        "CASE kind "
        f"WHEN 'insert_product' THEN {product_checks(True)} "
        f"WHEN 'update_product' THEN {product_checks(False)} "
        f"WHEN 'insert_order' THEN {order_checks(True)} "
        f"WHEN 'update_order' THEN {order_checks(False)} "
        f"WHEN 'create_user' THEN {user_checks('create_user')} "
        f"WHEN 'update_user' THEN {user_checks('update_user')} END")


def static_reason() -> Column:
    """The first failing check that needs nothing but the request itself (``_values`` holds
    the value checks)."""
    body_kinds = "('insert_product', 'update_product', 'insert_order', 'update_order', 'create_user', 'update_user')"
    return F.expr(
        "CASE WHEN reason IS NOT NULL THEN reason "
        "WHEN kind = 'bad_table' THEN 'table' "
        f"WHEN kind IN {body_kinds} AND NOT _obj THEN 'body' "
        "WHEN _values IS NOT NULL THEN _values "
        "WHEN kind = 'delete_user' AND coalesce(row_key = caller_user_id, false) THEN 'self' END")


# ---------------------------------------------------------------- checks against stored rows

def _only(stored: DataFrame, wanted: DataFrame, on: list[str]) -> DataFrame:
    """Rows of a stored table whose key occurs in the batch.

    The batch's distinct keys are the small side of a semi-join, so the stored
    table is filtered where it is read instead of being shuffled whole.
    """
    return stored.join(wanted, on, "left_semi")


def _entity_keys(stored: Stored, assessed: DataFrame) -> DataFrame:
    """(entity, tenant, key) of stored rows that update and delete requests name."""
    asked = assessed.where(F.col("_entity").isNotNull() & F.col("row_key").isNotNull())
    def keys_of(table: DataFrame, entity: str, key: str) -> DataFrame:
        wanted = (asked.where(F.col("_entity") == entity)
                       .select(F.col("target_tenant_id").alias("tenant_id"), F.col("row_key").alias(key)).distinct())
        return _only(table.select("tenant_id", key), wanted, ["tenant_id", key]).select(
            F.lit(entity).alias("_entity"), "tenant_id", F.col(key).alias("_key"))
    return (keys_of(stored.products, "products", "product_id")
            .unionByName(keys_of(stored.orders, "orders", "order_id"))
            .unionByName(keys_of(stored.users, "users", "user_id")))


def _referenced_keys(stored: Stored, assessed: DataFrame) -> DataFrame:
    """Keys named by delete requests that child rows refer to (matched on the key alone, as
    the foreign keys are)."""
    asked = assessed.where(F.col("kind").startswith("delete_") & F.col("row_key").isNotNull())
    def refs(children: DataFrame, col: str, entity: str) -> DataFrame:
        wanted = asked.where(F.col("_entity") == entity).select(F.col("row_key").alias(col)).distinct()
        return _only(children.select(col), wanted, [col]).select(F.lit(entity).alias("_entity"),
                                                                  F.col(col).alias("_key"))
    return (refs(stored.items, "product_id", "products")
            .unionByName(refs(stored.invoices, "order_id", "orders"))
            .unionByName(refs(stored.orders, "user_id", "users"))
            .distinct().withColumn("_referenced", F.lit(True)))


def _unique_key() -> Column:
    k = F.col("kind")
    return F.expr(
        f"CASE WHEN kind = 'insert_product' THEN named_struct('u', 'sku', 'v', coalesce({rq.sql_text('sku')}, '')) "
        f"WHEN kind = 'update_product' AND {_given('sku')} THEN named_struct('u', 'sku', 'v', {rq.sql_text('sku')}) "
        f"WHEN kind = 'create_user' THEN named_struct('u', 'email', 'v', {rq.sql_text('email')}) END")


def request_checks(reqs: DataFrame, tenants: DataFrame) -> DataFrame:
    """Adds ``reason`` from every check that needs only the request and its tenant, the row and
    user it names, and the unique key (``_uk``, ``_uv``) it would take; computed once and checkpointed."""
    assessed = authorize(reqs.drop("reason", "allowed"), tenants)
    assessed = assessed.withColumn("_values", value_reason()).withColumn("reason", static_reason()).drop("_values")
    order_user = F.when(F.col("kind") == "insert_order",
                        F.coalesce(rq.text("user_id"), F.col("caller_user_id")))
    assessed = (assessed.withColumn("_entity", F.create_map(*[x for kv in KIND_ENTITY.items() for x in map(F.lit, kv)])[F.col("kind")])
                    .withColumn("_order_user", order_user)
                    .withColumn("_u", _unique_key()))
    return (assessed.withColumn("_uk", F.col("_u.u")).withColumn("_uv", F.col("_u.v")).drop("_u")
                    .checkpoint(eager=True))


def intrinsic(reqs: DataFrame, stored: Stored) -> DataFrame:
    """Adds ``reason`` from every check that needs only the request and the stored rows,
    and the unique key (``_uk``, ``_uv``) the request would take.

    The keys the batch names filter each stored table before the lookups join back.
    """
    assessed = request_checks(reqs, stored.tenants)

    keys = _entity_keys(stored, assessed).distinct().withColumn("_exists", F.lit(True))
    refs = _referenced_keys(stored, assessed).withColumnRenamed("_key", "row_key")
    wanted_users = assessed.where(F.col("_order_user").isNotNull()).select(
        F.col("target_tenant_id").alias("tenant_id"), F.col("_order_user").alias("user_id")).distinct()
    users = (_only(stored.users.select("tenant_id", "user_id"), wanted_users, ["tenant_id", "user_id"])
             .select(F.col("tenant_id").alias("target_tenant_id"), F.col("user_id").alias("_order_user"))
             .distinct().withColumn("_user_ok", F.lit(True)))
    claimed = assessed.where(F.col("_uk").isNotNull())

    def holders(table: DataFrame, kind: str, col: str, owner: str) -> DataFrame:
        wanted = (claimed.where(F.col("_uk") == kind)
                         .select(F.col("target_tenant_id").alias("tenant_id"), F.col("_uv").alias(col)).distinct())
        return _only(table.select("tenant_id", col, owner), wanted, ["tenant_id", col]).select(
            F.lit(kind).alias("_uk"), "tenant_id", F.col(col).alias("_uv"), F.col(owner).alias("_owner"))
    stored_u = (holders(stored.products, "sku", "sku", "product_id")
                .unionByName(holders(stored.users, "email", "email", "user_id"))
                .groupBy("_uk", "tenant_id", "_uv").agg(F.count(F.lit(1)).alias("_holders"),
                                                          F.min("_owner").alias("_owner")))

    assessed = (assessed.join(keys.select(F.col("_entity"), F.col("tenant_id").alias("target_tenant_id"),
                                      F.col("_key").alias("row_key"), "_exists"),
                          ["_entity", "target_tenant_id", "row_key"], "left")
                    .join(refs, ["_entity", "row_key"], "left")
                    .join(users, ["target_tenant_id", "_order_user"], "left")
                    .join(stored_u.withColumnRenamed("tenant_id", "target_tenant_id"),
                          ["_uk", "target_tenant_id", "_uv"], "left"))
    k = F.col("kind")
    # Unique keys: a stored row with the key other than the row itself fails the request
    # here; an earlier passing request of the batch with the key is handled afterwards.
    taken = F.col("_holders").isNotNull() & ((F.col("_holders") > 1) | ~F.col("_owner").eqNullSafe(F.col("row_key")))
    reason = (F.when(F.col("reason").isNotNull(), F.col("reason"))
               .when(F.col("_entity").isNotNull() & F.col("_exists").isNull(), F.lit("not_found"))
               .when((k == "insert_order") & F.col("_user_ok").isNull(), F.lit("fk"))
               .when(taken, F.lit("unique"))
               .when(k.startswith("delete_") & F.coalesce(F.col("_referenced"), F.lit(False)), F.lit("referenced")))
    return assessed.withColumn("reason", reason).drop("_exists", "_referenced", "_user_ok", "_holders", "_owner",
                                                    "_order_user")


UNIQUE_KEY = ["_uk", "target_tenant_id", "_uv"]


def _order() -> Column:
    return F.struct(F.col("seq"), F.col("request_id"))


def batch_unique(assessed: DataFrame) -> DataFrame:
    """A passing request whose unique key an earlier passing request already takes fails 'unique'.

    The first holder comes from an aggregation, so a key claimed by many requests is
    combined on every task before the shuffle.
    """
    cands = assessed.where(F.col("reason").isNull() & F.col("_uk").isNotNull())
    out = assessed.join(cands.groupBy(*UNIQUE_KEY).agg(F.min(_order()).alias("_firstreq")), UNIQUE_KEY, "left")
    later = F.col("_firstreq").isNotNull() & (_order() > F.col("_firstreq"))
    return (out.withColumn("reason", F.when(F.col("reason").isNull() & later, F.lit("unique"))
                           .otherwise(F.col("reason"))).drop("_firstreq", "_uk", "_uv"))


def evaluate(reqs: DataFrame, stored: Stored) -> DataFrame:
    """Adds ``reason`` (null when the request passes every check) to classified write requests."""
    return batch_unique(intrinsic(reqs, stored))


def assess(api_requests: DataFrame, stored: Stored, kinds: tuple[str, ...] | None = None) -> DataFrame:
    """Each request assessed on its own: request_id, kind, reason and the parsed body."""
    reqs = classify(rq.writes(api_requests))
    if kinds is not None:
        reqs = reqs.where(F.col("kind").isin(*kinds))
    return evaluate(reqs, stored)


def outcomes(assessed: DataFrame) -> DataFrame:
    return assessed.select("request_id", F.when(F.col("reason").isNull(), "applied").otherwise("rejected")
                         .alias("outcome"), "reason")


def assess_transactions(api_requests: DataFrame, stored: Stored) -> DataFrame:
    """All-or-nothing transactions, one after another: a failed request rejects its whole
    transaction, and each request meets what the accepted ones before it left."""
    assessed = request_checks(classify(rq.writes(api_requests)), stored.tenants)
    return settle(assessed, stored).drop("_uk", "_uv", "_order_user")


def assess_in_order(api_requests: DataFrame, stored: Stored) -> DataFrame:
    """Every request as a transaction of its own, in order. A user patch without any value is empty."""
    reqs = classify(rq.writes(api_requests)).withColumn("_txn", F.col("request_id"))
    nothing = " AND ".join(f"NOT {_given(k)}" for k in USER_PATCH)
    assessed = request_checks(reqs, stored.tenants).withColumn("reason", F.expr(
        "CASE WHEN kind = 'update_user' AND coalesce(reason NOT IN ('role', 'tenant', 'tenant_inactive', 'body'), true) "
        f"AND {nothing} THEN 'empty_patch' ELSE reason END"))
    return settle(assessed, stored)


# ---------------------------------------------------------------- applying accepted requests

TEXT_FIELDS = ("name", "description", "sku", "status", "currency", "notes", "user_id", "email", "role",
               "password_hash")
MONEY_FIELDS = ("price", "total_amount")
BOOL_FIELDS = ("is_active",)
JSON_FIELDS = ("attributes", "shipping_addr")


def flatten(accepted: DataFrame) -> DataFrame:
    """Accepted requests as plain typed columns: ``v_<field>`` (value), ``has_<field>`` (key
    present) and ``set_<field>`` (present and not null), checkpointed so that the table
    rebuilds start from a flat, already computed table."""
    exprs = ["request_id", "kind", "seq", "target_tenant_id", "caller_user_id", "row_key"]
    for k in rq.FIELDS:
        if k in MONEY_FIELDS:
            v = rq.sql_money(k)
        elif k in BOOL_FIELDS:
            v = rq.sql_boolean(k)
        elif k in JSON_FIELDS:
            v = f"to_json(_f_{k})"
        else:
            v = rq.sql_text(k)
        exprs += [f"{v} AS v_{k}", f"{rq.sql_present(k)} AS has_{k}", f"{rq.sql_given(k)} AS set_{k}"]
    return accepted.selectExpr(*exprs).checkpoint(eager=True)


def in_transaction_order(accepted: DataFrame) -> DataFrame:
    """``accepted`` with ``seq`` as the place in which ``settle`` ran each write: whole transactions, by their first."""
    starts = accepted.groupBy("_txn").agg(F.min("seq").alias("_start"))
    last = F.lit(LAST)
    return accepted.join(starts, "_txn").withColumn("seq", F.struct(
        F.coalesce("_start", last).alias("start"), "_txn", F.coalesce("seq", last).alias("seq"), "request_id")).drop("_start")


def _patched(stored: DataFrame, patches: DataFrame, key: str, cols: tuple[str, ...],
             now: Column, null_keeps: bool) -> tuple[DataFrame, DataFrame]:
    """Apply patches (latest by seq wins per column) to ``stored``; returns (new table, changes).

    Patches are folded per row with an aggregation, so a row patched by many
    requests is combined on every task before the shuffle. With ``null_keeps`` a
    null in a patch leaves the column as it is; otherwise it sets null.
    """
    aggs = []
    for c in cols:
        sets = F.col(f"set_{c}") if null_keeps else F.col(f"has_{c}")
        aggs.append(F.max(sets.cast("int")).alias(f"_has_{c}"))
        aggs.append(F.max_by(F.col(f"v_{c}"), F.when(sets, F.col("seq"))).alias(f"_val_{c}"))
    folded = patches.groupBy(F.col("row_key").alias(key)).agg(*aggs)
    joined = stored.join(folded, key, "left")
    is_patched = F.col(f"_has_{cols[0]}").isNotNull()
    new_cols = []
    for f in stored.schema.fields:
        if f.name in cols:
            new_cols.append(F.when(F.col(f"_has_{f.name}") == 1, F.col(f"_val_{f.name}").cast(f.dataType))
                             .otherwise(F.col(f.name)).alias(f.name))
        elif f.name == "updated_at":
            new_cols.append(F.when(is_patched, now).otherwise(F.col("updated_at")).alias("updated_at"))
        else:
            new_cols.append(F.col(f.name))
    new_table = joined.select(*new_cols, is_patched.alias("_patched"))
    old = stored.join(folded.select(key), key, "left_semi")
    changes = (new_table.where("_patched")
               .selectExpr(*[f"`{c}` AS new_{c}" for c in stored.columns])
               .join(old.selectExpr(*[f"`{c}` AS old_{c}" for c in stored.columns]),
                     F.col("new_" + key) == F.col("old_" + key)))
    return new_table.drop("_patched"), changes


def _with_new_prefix(df: DataFrame) -> DataFrame:
    return df.selectExpr(*[f"`{c}` AS new_{c}" for c in df.columns],
                         *[f"CAST(NULL AS {df.schema[c].dataType.simpleString()}) AS old_{c}" for c in df.columns])


def _with_old_prefix(df: DataFrame) -> DataFrame:
    return df.selectExpr(*[f"CAST(NULL AS {df.schema[c].dataType.simpleString()}) AS new_{c}" for c in df.columns],
                         *[f"`{c}` AS old_{c}" for c in df.columns])


def _cols(table: str) -> list[str]:
    return [f.name for f in SCHEMAS[table].fields]


def apply(accepted: DataFrame, stored: Stored, now: dt.datetime | str | None = None) -> Applied:
    """Rebuild products, orders, order items and users from accepted requests, with audit entries."""
    from tenantspark.operators.audit import capture_changes

    at = ts_lit(now)
    acc = flatten(accepted if "_b" in accepted.columns else rq.with_body(accepted))
    of = lambda kind: acc.where(F.col("kind") == kind)

    # products
    ins = of("insert_product").withColumn("_at", at).selectExpr(
        f"{stable_id_sql('products', 'request_id')} AS product_id", "target_tenant_id AS tenant_id",
        "v_name AS name", "v_description AS description",
        "CASE WHEN has_price THEN v_price ELSE CAST(0 AS DECIMAL(12,2)) END AS price",
        "CASE WHEN has_sku THEN v_sku ELSE '' END AS sku",
        "CASE WHEN has_is_active THEN v_is_active ELSE true END AS is_active",
        "CASE WHEN has_attributes THEN v_attributes ELSE '{}' END AS attributes",
        "_at AS created_at", "_at AS updated_at")
    p_gone = of("delete_product").select(F.col("row_key").alias("product_id"))
    kept = stored.products.join(p_gone, "product_id", "left_anti")
    patched, p_changes = _patched(kept, of("update_product"), "product_id", PRODUCT_PATCH, at, null_keeps=False)
    products = patched.unionByName(ins)
    p_deleted = stored.products.join(p_gone, "product_id", "left_semi")

    # orders, with their items removed in cascade
    o_ins = of("insert_order").withColumn("_at", at).selectExpr(
        f"{stable_id_sql('orders', 'request_id')} AS order_id", "target_tenant_id AS tenant_id",
        "coalesce(v_user_id, caller_user_id) AS user_id", "coalesce(v_status, 'pending') AS status",
        "CASE WHEN has_total_amount THEN v_total_amount ELSE CAST(0 AS DECIMAL(12,2)) END AS total_amount",
        "coalesce(v_currency, 'USD') AS currency",
        "CASE WHEN has_shipping_addr THEN v_shipping_addr ELSE '{}' END AS shipping_addr",
        "v_notes AS notes", "_at AS created_at", "_at AS updated_at")
    gone = of("delete_order").select(F.col("row_key").alias("order_id"))
    o_kept = stored.orders.join(gone, "order_id", "left_anti")
    o_patched, o_changes = _patched(o_kept, of("update_order"), "order_id", ORDER_PATCH, at, null_keeps=False)
    orders = o_patched.unionByName(o_ins)
    o_deleted = stored.orders.join(gone, "order_id", "left_semi")
    items = stored.items.join(gone, "order_id", "left_anti")
    i_deleted = stored.items.join(gone, "order_id", "left_semi")

    # users (not audited)
    u_ins = of("create_user").withColumn("_at", at).selectExpr(
        f"{stable_id_sql('users', 'request_id')} AS user_id", "target_tenant_id AS tenant_id", "v_email AS email",
        "coalesce(v_password_hash, '') AS password_hash", "coalesce(v_role, 'tenant_user') AS role",
        "coalesce(v_is_active, true) AS is_active", "CAST(NULL AS TIMESTAMP) AS last_login_at",
        "_at AS created_at", "_at AS updated_at", "'{}' AS metadata")
    u_kept = stored.users.join(of("delete_user").select(F.col("row_key").alias("user_id")), "user_id", "left_anti")
    u_patched, _ = _patched(u_kept, of("update_user"), "user_id", USER_PATCH, at, null_keeps=True)
    users = u_patched.unionByName(u_ins.select(*_cols("tenant_users")))

    # audit entries: who acted comes from the request; the log schema from the tenant's layout
    reg = stored.tenants.select(F.col("tenant_id").alias("_tid"),
                                F.when(F.col("model") == "schema_per_tenant", F.col("schema_name"))
                                 .when(F.col("model") == "db_per_tenant", F.col("db_name"))
                                 .otherwise(F.lit("public")).alias("schema_name"))
    actors = (acc.selectExpr(
        f"CASE WHEN kind = 'insert_product' THEN {stable_id_sql('products', 'request_id')} "
        f"WHEN kind = 'insert_order' THEN {stable_id_sql('orders', 'request_id')} ELSE row_key END AS _rowkey",
        "caller_user_id AS user_id", "seq")
        .groupBy("_rowkey").agg(F.max_by("user_id", "seq").alias("user_id")))

    def entries(changes: DataFrame, table: str, op: str, key: str) -> DataFrame:
        ch = (changes.withColumns({"operation": F.lit(op), "_rowkey": F.col(key),
                                   "_tid": F.coalesce(F.col("new_tenant_id"), F.col("old_tenant_id"))})
                     .join(reg, "_tid", "left").join(actors, "_rowkey", "left"))
        return capture_changes(ch, table, at)

    audit = (entries(_with_new_prefix(ins), "products", "INSERT", "new_product_id")
             .unionByName(entries(p_changes, "products", "UPDATE", "new_product_id"))
             .unionByName(entries(_with_old_prefix(p_deleted), "products", "DELETE", "old_product_id"))
             .unionByName(entries(_with_new_prefix(o_ins), "shop_orders", "INSERT", "new_order_id"))
             .unionByName(entries(o_changes, "shop_orders", "UPDATE", "new_order_id"))
             .unionByName(entries(_with_old_prefix(o_deleted), "shop_orders", "DELETE", "old_order_id"))
             .unionByName(entries(_with_old_prefix(i_deleted), "order_items", "DELETE", "old_order_id")))
    return Applied(products.select(*_cols("products")), orders.select(*_cols("shop_orders")),
                   items.select(*_cols("order_items")), users.select(*_cols("tenant_users")), audit)
