"""Listings, lookups and derived columns against their SQL statements on DuckDB (sf0.01)."""

import datetime as dt

import pytest

from tenantspark.operators import listings as ops
from tenantspark.plans import columns, listings
from tenantspark.sources.tables import read_table
from tests.oracle import assert_same

ORDERED = {"list_tenants", "list_users", "search_audit", "tenant_audit", "active_products",
           "page_rows", "recent_tenants"}

CASES = [(listings, n) for n in (
    "list_tenants", "search_tenants", "list_users", "search_audit", "tenant_audit", "active_products",
    "orders_by_status", "user_open_orders", "unpaid_invoices", "page_rows", "recent_orders",
    "top_products_by_price", "recent_products", "recent_tenants", "order_detail",
    "account_eligibility", "lookup_tenants", "authorize_requests", "read_refusals", "tenant_read_refusal")] + [(columns, n) for n in (
    "slugify_names", "validate_slugs", "storage_names", "line_totals", "json_field",
    "invoice_lines", "report_labels")]


@pytest.mark.parametrize("module,name", CASES, ids=[c[1] for c in CASES])
def test_matches_sql(spark, sf_mid, module, name):
    df = getattr(module, name)(spark, sf_mid)
    assert_same(df, sf_mid, getattr(module, name.upper() + "_SQL"), ordered=name in ORDERED)


def test_account_eligibility_first_failure(spark):
    from tenantspark.operators.joins import account_eligibility
    from tenantspark.sources.tables import SCHEMAS
    t0 = dt.datetime(2026, 1, 1)
    tenant = lambda tid, status: (tid, tid, tid, "pro", "shared_schema", status, None, None, 5, None, t0, t0, None, "{}")
    tenants = spark.createDataFrame([tenant("t1", "active"), tenant("t2", "suspended")], SCHEMAS["tenants"])
    user = lambda uid, tid, email, active: (uid, tid, email, "h", "tenant_user", active, None, t0, t0, "{}")
    users = spark.createDataFrame([user("u1", "t1", "a@x.io", True), user("u2", "t2", "a@x.io", True),
                                   user("u3", "t1", "off@x.io", False), user("u4", "t1", "Case@x.io", True)],
                                  SCHEMAS["tenant_users"])
    # made-up login attempts
    logins = spark.createDataFrame([("r1", "a@x.io"), ("r2", "off@x.io"), ("r3", "case@x.io"), ("r4", " a@x.io"),
                                    ("r5", None)], "request_id string, email string")
    got = {(r.request_id, r.user_id): r.result for r in account_eligibility(logins, users, tenants).collect()}
    assert got == {("r1", "u1"): "eligible", ("r1", "u2"): "tenant_inactive", ("r2", "u3"): "disabled",
                   ("r3", None): "unknown_email", ("r4", None): "unknown_email", ("r5", None): "unknown_email"}


def test_authorization_matrix(spark):
    import datetime as dt
    from tenantspark.operators.joins import authorize_requests
    from tenantspark.sources.tables import SCHEMAS
    t0 = dt.datetime(2026, 1, 1)
    tenant = lambda tid, status: (tid, tid, tid, "pro", "shared_schema", status, None, None, 5, None, t0, t0, None, "{}")
    tenants = spark.createDataFrame([tenant("t1", "active"), tenant("t2", "suspended")], SCHEMAS["tenants"])
    req = lambda rid, action, role, own, target: (rid, None, action, "u", own, role, target, None, None, None, None,
                                                  None, None)
    rows = [req("a", "read_data", "superadmin", "sys", "t2"), req("b", "read_data", "tenant_readonly", "t1", "t1"),
            req("c", "read_users", "tenant_user", "t1", "t2"), req("d", "insert_data", "tenant_user", "t1", "t1"),
            req("e", "insert_data", "tenant_readonly", "t1", "t1"), req("f", "insert_data", "superadmin", "t1", "t1"),
            req("g", "update_data", "tenant_admin", "t2", "t2"), req("h", "create_user", "tenant_user", "t1", "t1"),
            req("i", "create_user", "tenant_admin", "t1", "t1"), req("j", "list_tenants", "tenant_admin", "t1", None),
            req("k", "platform_audit", "superadmin", None, None), req("l", "login", None, None, None),
            req("m", "read_data", None, "t1", "t1"), req("n", "delete_user", "tenant_admin", "t1", "t2")]
    got = {r.request_id: (r.allowed, r.reason)
           for r in authorize_requests(spark.createDataFrame(rows, SCHEMAS["api_requests"]), tenants).collect()}
    assert got == {"a": (True, None), "b": (True, None), "c": (False, "tenant"), "d": (True, None),
                   "e": (False, "role"), "f": (False, "role"), "g": (False, "tenant_inactive"),
                   "h": (False, "role"), "i": (True, None), "j": (False, "role"), "k": (True, None),
                   "l": (True, None), "m": (False, "role"), "n": (False, "tenant")}


def test_searches_filter_and_page(spark, sf_mid):
    tenants, log, orders = (read_table(spark, sf_mid, t) for t in ("tenants", "audit_log", "shop_orders"))
    name = tenants.where("length(name) > 4").orderBy("tenant_id").first()["name"]
    needle = name[1:4].upper()
    found = {r["tenant_id"] for r in ops.search_tenants(tenants, needle).collect()}
    assert found == {r["tenant_id"] for r in tenants.collect() if needle.lower() in r["name"].lower() or needle.lower() in r["slug"]}
    assert 0 < len(found) and ops.search_tenants(tenants, "%").count() == 0

    entries = {r["log_id"]: r for r in log.select("log_id", "tenant_id", "table_name", "operation", "created_at").collect()}
    newest = sorted(entries.values(), key=lambda r: (r["created_at"], r["log_id"]), reverse=True)
    tenant, since, until = newest[0]["tenant_id"], newest[-100]["created_at"], newest[30]["created_at"]
    ids = lambda df: [r["log_id"] for r in df.collect()]
    want = [r["log_id"] for r in newest if r["table_name"] == "orders" and r["operation"] == "UPDATE" and since <= r["created_at"] <= until]
    utc = lambda at: at.astimezone(dt.timezone.utc)
    assert ids(ops.search_audit(log, None, "orders", "update", utc(since), utc(until), 7, 5)) == want[5:12]
    own = [r["log_id"] for r in newest if r["tenant_id"] == tenant and r["operation"] == "INSERT"]
    assert ids(ops.tenant_audit(log, tenant, operation="INSERT", limit=4, offset=2)) == own[2:6]
    assert ids(ops.search_audit(log, operation="TRUNCATE")) == []

    owner = orders.first()["tenant_id"]
    mine = sorted((r for r in orders.collect() if r["tenant_id"] == owner), key=lambda r: (-r["created_at"].timestamp(), r["order_id"]))
    page = ops.page_rows(orders, owner, 3, 2).collect()
    assert [r["order_id"] for r in page] == [r["order_id"] for r in mine[2:5]] and page[0]["pages"] == -(-len(mine) // 3)
