"""Write requests: exact reasons, all-or-nothing transactions and rebuilt tables, on made-up rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tenantspark.operators import mutations as mu
from tenantspark.operators.loads import insert_ignore, upsert
from tenantspark.sources.tables import SCHEMAS

NOW = dt.datetime(2027, 1, 1, tzinfo=dt.timezone.utc)
T0 = dt.datetime(2026, 1, 1)


def frame(spark, table, rows):
    return spark.createDataFrame(rows, SCHEMAS[table])


@pytest.fixture()
def stored(spark):
    tenants = frame(spark, "tenants", [
        ("t1", "One", "one", "pro", "shared_schema", "active", None, None, 50, None, T0, T0, None, "{}"),
        ("t2", "Two", "two", "pro", "shared_schema", "active", None, None, 50, None, T0, T0, None, "{}"),
        ("t3", "Off", "off", "pro", "shared_schema", "deactivated", None, None, 50, None, T0, T0, T0, "{}")])
    users = frame(spark, "tenant_users", [
        ("u1", "t1", "a@x", "h", "tenant_admin", True, None, T0, T0, "{}"),
        ("u2", "t1", "b@x", "h", "tenant_user", True, None, T0, T0, "{}"),
        ("u3", "t1", "c@x", "h", "tenant_readonly", True, None, T0, T0, "{}"),
        ("u9", "t2", "z@x", "h", "tenant_admin", True, None, T0, T0, "{}")])
    products = frame(spark, "products", [
        ("p1", "t1", "Mouse", None, None, "SKU-1", True, "{}", T0, T0),
        ("p2", "t1", "Pad", None, None, "SKU-2", True, "{}", T0, T0)])
    products = products.withColumn("price", F.lit("10.00").cast("decimal(12,2)"))
    orders = frame(spark, "shop_orders", [
        ("o1", "t1", "u2", "pending", None, "USD", "{}", None, T0, T0),
        ("o2", "t1", "u2", "paid", None, "USD", "{}", None, T0, T0)])
    orders = orders.withColumn("total_amount", F.lit("5.00").cast("decimal(12,2)"))
    items = frame(spark, "order_items", [("i1", "t1", "o1", "p1", 1, None, None, T0)])
    invoices = frame(spark, "invoices", [("v1", "t1", "o2", "INV-1", T0, None, None, None, None, "paid", "[]")])
    return mu.Stored(tenants, users, products, orders, items, invoices)


REQ = SCHEMAS["api_requests"]


def req(rid, action, body=None, table="products", role="tenant_admin", caller="u1", tenant="t1",
        target=None, txn=None, seq=1, row_key=None):
    return (rid, None, action, caller, tenant, role, target or tenant, table, txn, seq, row_key, body, None)


def reasons(spark, stored, rows, kinds=None):
    assessed = mu.assess(spark.createDataFrame(rows, REQ), stored, kinds)
    return {r.request_id: r.reason for r in assessed.collect()}


def test_product_insert_reasons(spark, stored):
    rows = [
        req("ok", "insert_data", '{"name": "Lamp", "price": 12.5, "sku": "L-1"}', seq=1),
        req("neg", "insert_data", '{"name": "Lamp", "price": -1.00}', seq=2),
        req("nan", "insert_data", '{"name": "Lamp", "price": "abc"}', seq=3),
        req("noname", "insert_data", '{"price": 3}', seq=4),
        req("long", "insert_data", '{"name": "' + "n" * 256 + '"}', seq=5),
        req("cut", "insert_data", '{"name": "La', seq=6),  # cut-off JSON, made up for the test
        req("dupstored", "insert_data", '{"name": "X", "sku": "SKU-1"}', seq=7),
        req("dupbatch", "insert_data", '{"name": "Y", "sku": "L-1"}', seq=8),
        req("reader", "insert_data", '{"name": "Z"}', role="tenant_readonly", caller="u3", seq=9),
        req("super", "insert_data", '{"name": "Z"}', role="superadmin", seq=10),
        req("cross", "insert_data", '{"name": "Z"}', target="t2", seq=11),
        req("inactive", "insert_data", '{"name": "Z"}', tenant="t3", seq=12),
        req("badtable", "insert_data", '{"name": "Z"}', table="invoices", seq=13),
        req("nosku1", "insert_data", '{"name": "A"}', seq=14),
        req("nosku2", "insert_data", '{"name": "B"}', seq=15),
    ]
    assert reasons(spark, stored, rows) == {
        "ok": None, "neg": "rule", "nan": "type", "noname": "not_null", "long": "too_long", "cut": "body",
        "dupstored": "unique", "dupbatch": "unique", "reader": "role", "super": "role", "cross": "tenant",
        "inactive": "tenant_inactive", "badtable": "table", "nosku1": None, "nosku2": "unique"}


def test_updates_and_deletes(spark, stored):
    rows = [
        req("st", "update_data", '{"status": "flying"}', table="orders", row_key="o1", seq=1),
        req("nf", "update_data", '{"status": "shipped"}', table="orders", row_key="o9", seq=2),
        req("other", "update_data", '{"status": "shipped"}', table="orders", row_key="o1", target="t2",
            tenant="t2", caller="u9", seq=3),
        req("empty", "update_data", '{}', row_key="p1", seq=4),
        req("notes", "update_data", '{"notes": null}', table="orders", row_key="o1", seq=5),
        req("delp", "delete_data", table="products", row_key="p1", seq=6),
        req("delp2", "delete_data", table="products", row_key="p2", seq=7),
        req("delo", "delete_data", table="orders", row_key="o2", seq=8),
        req("delo1", "delete_data", table="orders", row_key="o1", seq=9),
        req("self", "delete_user", table=None, row_key="u1", seq=10),
        req("busy", "delete_user", table=None, row_key="u2", seq=11),
        req("free", "delete_user", table=None, row_key="u3", seq=12),
        req("byuser", "delete_user", table=None, row_key="u3", role="tenant_user", caller="u2", seq=13),
        req("mkuser", "create_user", '{"email": "a@x"}', table=None, seq=14),
        req("mksuper", "create_user", '{"email": "n@x", "role": "superadmin"}', table=None, seq=15),
        req("mk", "create_user", '{"email": "n@x"}', table=None, seq=16),
    ]
    assert reasons(spark, stored, rows) == {
        "st": "rule", "nf": "not_found", "other": "not_found", "empty": "empty_patch", "notes": None,
        "delp": "referenced", "delp2": None, "delo": "referenced", "delo1": None, "self": "self",
        "busy": "referenced", "free": None, "byuser": "role", "mkuser": "unique", "mksuper": "rule", "mk": None}


def test_failed_request_rejects_its_whole_transaction(spark, stored):
    rows = [
        req("good", "insert_data", '{"name": "New", "sku": "N-1"}', txn=1, seq=1),
        req("dup", "insert_data", '{"name": "Dup", "sku": "SKU-1"}', txn=1, seq=2),
        req("alone", "insert_data", '{"name": "Fine", "sku": "F-1"}', txn=2, seq=3),
        req("order", "insert_data", '{"total_amount": 3.5}', table="orders", txn=3, seq=4),
    ]
    assessed = mu.assess_transactions(spark.createDataFrame(rows, REQ), stored)
    got = {r.request_id: r.reason for r in assessed.collect()}
    assert got == {"good": "transaction", "dup": "unique", "alone": None, "order": None}


def test_rejected_transaction_frees_its_unique_key(spark, stored):
    rows = [
        req("first", "insert_data", '{"name": "A", "sku": "K"}', txn=1, seq=1),
        req("bad", "insert_data", '{"name": "B", "price": -1}', txn=1, seq=2),
        req("second", "insert_data", '{"name": "C", "sku": "K"}', txn=2, seq=3),
    ]
    got = {r.request_id: r.reason for r in mu.assess_transactions(spark.createDataFrame(rows, REQ), stored).collect()}
    assert got == {"first": "transaction", "bad": "rule", "second": None}


def test_interleaved_transactions_that_wait_for_each_other_end(spark, stored):
    def insert(rid, sku, txn, seq):
        return req(rid, "insert_data", '{"name": "X", "price": 1, "sku": "%s"}' % sku, txn=txn, seq=seq)

    rows = [insert("r1", "A", 1, 1), insert("r2", "B", 2, 2), insert("r3", "A", 2, 3), insert("r4", "B", 1, 4)]
    got = {r.request_id: r.reason for r in mu.assess_transactions(spark.createDataFrame(rows, REQ), stored).collect()}
    # The transaction that starts first runs whole before the other, so it holds both SKUs.
    assert got == {"r1": None, "r2": "unique", "r3": "unique", "r4": None}


def test_apply_rebuilds_tables_and_audits_each_changed_row(spark, stored):
    rows = [
        req("ins", "insert_data", '{"name": "Lamp", "price": 12.5}', seq=1),
        req("upd", "update_data", '{"price": 11, "name": "Mouse 2"}', row_key="p1", seq=2),
        req("upd2", "update_data", '{"price": 12}', row_key="p1", seq=3),
        req("del", "delete_data", table="orders", row_key="o1", seq=4),
        req("note", "update_data", '{"notes": null, "status": "shipped"}', table="orders", row_key="o2", seq=5),
    ]
    assessed = mu.assess(spark.createDataFrame(rows, REQ), stored)
    applied = mu.apply(assessed.where("reason IS NULL"), stored, NOW)
    prods = {r.product_id: r for r in applied.products.collect()}
    assert len(prods) == 3
    assert prods["p1"].name == "Mouse 2" and str(prods["p1"].price) == "12.00"
    assert prods["p1"].updated_at.year == 2027 and prods["p2"].updated_at.year == 2026
    new = [p for k, p in prods.items() if k not in ("p1", "p2")][0]
    assert new.sku == "" and new.is_active and new.attributes == "{}" and str(new.price) == "12.50"
    orders = {r.order_id: r for r in applied.orders.collect()}
    assert set(orders) == {"o2"} and orders["o2"].status == "shipped" and orders["o2"].notes is None
    assert applied.items.count() == 0
    audit = {(r.table_name, r.operation, r.row_id) for r in applied.audit.collect()}
    assert audit == {("products", "INSERT", new.product_id), ("products", "UPDATE", "p1"),
                     ("orders", "DELETE", "o1"), ("orders", "UPDATE", "o2"), ("order_items", "DELETE", "i1")}
    ins = applied.audit.where("operation = 'INSERT'").first()
    assert ins.old_value is None and '"attributes":{}' in ins.new_value and ins.user_id == "u1"
    dele = applied.audit.where("operation = 'DELETE' AND table_name = 'orders'").first()
    assert dele.new_value is None and '"order_id":"o1"' in dele.old_value


def test_stable_ids_repeat(spark):
    df = spark.createDataFrame([("r1",), ("r2",)], "request_id string")
    a = [r[0] for r in df.select(mu.stable_id("products", "request_id")).collect()]
    b = [r[0] for r in df.select(mu.stable_id("products", "request_id")).collect()]
    assert a == b and len(set(a)) == 2 and all(len(x) == 36 for x in a)


def test_insert_ignore_is_idempotent(spark):
    target = spark.createDataFrame([("t1", "S", "p1")], "tenant_id string, sku string, product_id string")
    rows = spark.createDataFrame([("t1", "S", "n0", 1, "a"), ("t1", "K", "n1", 3, "b"), ("t1", "K", "n2", 2, "c"),
                                  ("t2", "S", "n3", 4, "d")],
                                 "tenant_id string, sku string, product_id string, seq long, request_id string")
    once = insert_ignore(target, rows, ["tenant_id", "sku"], ["seq", "request_id"])
    got = {(r.tenant_id, r.sku): r.product_id for r in once.collect()}
    assert got == {("t1", "S"): "p1", ("t1", "K"): "n2", ("t2", "S"): "n3"}
    twice = insert_ignore(once, rows, ["tenant_id", "sku"], ["seq", "request_id"])
    assert sorted(twice.collect()) == sorted(once.collect())


def test_upsert_changes_listed_columns_and_rejects_repeats(spark):
    target = spark.createDataFrame([("free", 5, "desc")], "tier string, max_users int, description string")
    batch = spark.createDataFrame([("free", 7), ("gold", 1), ("gold", 2), ("pro", 50)], "tier string, max_users int")
    new, rejected = upsert(target, batch, ["tier"], ["max_users"])
    assert sorted(map(tuple, new.collect())) == [("free", 7, "desc"), ("pro", 50, None)]
    assert rejected.count() == 2


def test_local_audit_ids_continue_the_existing_local_log(spark, tmp_out):
    from tenantspark.plans.writes import write_audit
    tenants = frame(spark, "tenants", [
        ("tc", "C", "c", "enterprise", "db_per_tenant", "active", None, "tenant_db_c", 9, None, T0, T0, None, "{}"),
        ("ta", "A", "a", "pro", "shared_schema", "active", None, None, 50, None, T0, T0, None, "{}")])
    entry = lambda t, r: (None, t, "u", "products", "public", "INSERT", r, None, "{}", "app_api", None, T0)
    entries = spark.createDataFrame([entry("tc", "r1"), entry("tc", "r2"), entry("ta", "r3")], SCHEMAS["audit_log"])
    existing = spark.createDataFrame([(7,)], "log_id long")
    local = spark.createDataFrame([("tenant_db_c", 4)], "db_name string, log_id long")
    write_audit(spark, existing, entries, tenants, tmp_out, local)
    central = spark.read.parquet(tmp_out + "/audit_log").collect()
    routed = spark.read.parquet(tmp_out + "/databases/audit_log").collect()
    assert [(r.row_id, r.log_id) for r in central] == [("r3", 8)]
    assert sorted((r.row_id, r.log_id, r.db_name) for r in routed) == [("r1", 5, "tenant_db_c"), ("r2", 6, "tenant_db_c")]


def test_upsert_twice_gives_the_same_table(spark):
    target = spark.createDataFrame([("free", 5, "desc"), ("pro", 50, "p")], "tier string, max_users int, description string")
    batch = spark.createDataFrame([("free", 7), ("team", 20)], "tier string, max_users int")
    once, _ = upsert(target, batch, ["tier"], ["max_users"])
    twice, _ = upsert(once, batch, ["tier"], ["max_users"])
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect())) == [
        ("free", 7, "desc"), ("pro", 50, "p"), ("team", 20, None)]


def test_apply_job_writes_versions_and_quarantine(spark, sf_small, tmp_out):
    from tenantspark.plans import writes
    out = tmp_out + "/apply"
    outcomes = writes.apply_write_requests(spark, sf_small, out=out)
    rejected = outcomes.where("outcome = 'rejected'").count()
    assert spark.read.parquet(out + "/rejected_requests").count() == rejected
    for table in ("products", "shop_orders", "order_items", "tenant_users", "audit_log"):
        spark.read.parquet(f"{out}/{table}").count()
    assert outcomes.select("request_id").distinct().count() == outcomes.count()
