"""Tenant lifecycle jobs against DuckDB and the provisioning scenarios on made-up requests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tenantspark.operators import lifecycle as ops
from tenantspark.plans import lifecycle
from tenantspark.sources.tables import SCHEMAS, read_table
from tests.oracle import assert_same


@pytest.mark.parametrize("name", ["deactivate_tenants", "purge_tenants", "sync_local_users"])
def test_matches_sql(spark, sf_mid, name):
    assert_same(getattr(lifecycle, name)(spark, sf_mid), sf_mid, getattr(lifecycle, name.upper() + "_SQL"))


def test_sync_is_idempotent(spark, sf_mid, tmp_out):
    added = lifecycle.sync_local_users(spark, sf_mid, out=tmp_out + "/a")
    local = spark.read.parquet(tmp_out + "/a/databases/local_users")
    again = ops.local_users_to_add(read_table(spark, sf_mid, "tenant_users"), read_table(spark, sf_mid, "tenants"), local)
    assert added.count() > 0 and again.count() == 0


T0 = dt.datetime(2026, 1, 1)


def test_signup_scenarios(spark, sf_small):
    tiers = read_table(spark, sf_small, "tier_config")
    tenants = spark.createDataFrame(
        [("t1", "Taken Co", "taken", "pro", "shared_schema", "active", None, None, 50, None, T0, T0, None, "{}")],
        SCHEMAS["tenants"])
    rows = [  # made-up signup requests
        ("ok", dt.datetime(2026, 2, 1), "Fresh", "fresh-1", "free", "shared_schema", "a@x", "h", None),
        ("caps", dt.datetime(2026, 2, 2), "Caps", "Bad Slug", "free", "shared_schema", "a@x", "h", None),
        ("nl", dt.datetime(2026, 2, 2), "Newline", "slug-ok\n", "free", "shared_schema", "a@x", "h", None),
        ("edge", dt.datetime(2026, 2, 2), "Edge", "-edge", "free", "shared_schema", "a@x", "h", None),
        ("gold", dt.datetime(2026, 2, 3), "Gold", "gold-1", "gold", "shared_schema", "a@x", "h", None),
        ("Pro", dt.datetime(2026, 2, 3), "Pro", "pro-1", "Pro", "shared_schema", "a@x", "h", None),
        ("freeb", dt.datetime(2026, 2, 4), "FreeB", "free-b", "free", "schema_per_tenant", "a@x", "h", None),
        ("proc", dt.datetime(2026, 2, 4), "ProC", "pro-c", "pro", "db_per_tenant", "a@x", "h", None),
        ("name", dt.datetime(2026, 2, 5), "Taken Co", "other", "pro", "shared_schema", "a@x", "h", None),
        ("slug", dt.datetime(2026, 2, 5), "Other", "taken", "pro", "shared_schema", "a@x", "h", None),
        ("again", dt.datetime(2026, 2, 6), "Fresh 2", "fresh-1", "free", "shared_schema", "a@x", "h", None),
        ("miss", dt.datetime(2026, 2, 6), "", "miss-1", "free", "shared_schema", "a@x", "h", None),
        ("ent", dt.datetime(2026, 2, 7), "Ent", "db-x", "enterprise", "db_per_tenant", "a@x", "h", '{"k": 1}'),
        ("lose1", dt.datetime(2026, 2, 8), "Dup", "dup-a", "free", "shared_schema", "a@x", "h", None),
        ("lose2", dt.datetime(2026, 2, 9), "Dup", "dup-b", "free", "shared_schema", "a@x", "h", None),
        ("lose3", dt.datetime(2026, 2, 10), "Third", "dup-b", "free", "shared_schema", "a@x", "h", None),
    ]
    reqs = spark.createDataFrame(rows, SCHEMAS["signup_requests"])
    got = {r.request_id: r.reason for r in ops.validate_signups(reqs, tenants, tiers).collect()}
    assert got == {"ok": None, "caps": "invalid_slug", "nl": "invalid_slug", "edge": "invalid_slug",
                   "gold": "unknown_tier", "Pro": "unknown_tier", "freeb": "model_not_allowed",
                   "proc": "model_not_allowed", "name": "name_taken", "slug": "slug_taken",
                   "again": "slug_taken", "miss": "missing_field", "ent": None, "lose1": None,
                   "lose2": "name_taken", "lose3": None}
    assessed = ops.validate_signups(reqs, tenants, tiers)
    result, new_tenants, admins = ops.provision(assessed, tiers, F.current_timestamp())
    ent = result.where("request_id = 'ent'").first()
    assert ent.db_name == "tenant_db_db_x" and ent.schema_name is None and ent.max_users == 9999
    ok = result.where("request_id = 'ok'").first()
    assert ok.outcome == "accepted" and ok.max_users == 5 and ok.schema_name is None and ok.db_name is None
    assert new_tenants.count() == 4 and admins.where("role = 'tenant_admin' AND is_active").count() == 4


def test_deactivating_twice_is_rejected(spark, sf_small):
    tenants = spark.createDataFrame(
        [("t1", "A", "a", "pro", "shared_schema", "active", None, None, 50, None, T0, T0, None, "{}"),
         ("t2", "B", "b", "pro", "shared_schema", "suspended", None, None, 50, None, T0, T0, None, "{}")],
        SCHEMAS["tenants"])
    req = lambda rid, t: (rid, None, "deactivate_tenant", "s", None, "superadmin", t, None, None, None, None, None, None)
    reqs = spark.createDataFrame([req("r1", "t1"), req("r2", "t2"), req("r3", "t9")], SCHEMAS["api_requests"])
    result, registry = ops.deactivate_tenants(reqs, tenants, F.current_timestamp())
    assert {r.tenant_id: r.outcome for r in result.collect()} == {"t1": "deactivated", "t2": "deactivated",
                                                                  "t9": "rejected"}
    again, _ = ops.deactivate_tenants(reqs, registry, F.current_timestamp())
    assert {r.tenant_id: r.outcome for r in again.collect()} == {"t1": "rejected", "t2": "rejected", "t9": "rejected"}


def test_a_chained_conflict_names_the_first_failing_check(spark, sf_small):
    at = lambda day: dt.datetime(2026, 2, day)
    row = lambda rid, day, name, slug: (rid, at(day), name, slug, "free", "shared_schema", "a@x", "h", None)
    # Made-up signups: d loses its slug to a at once, and its name to c once b is out of c's way.
    rows = [row("a", 1, "n1", "slug-1"), row("b", 2, "n1", "slug-2"), row("c", 3, "n3", "slug-2"), row("d", 4, "n3", "slug-1")]
    got = ops.validate_signups(spark.createDataFrame(rows, SCHEMAS["signup_requests"]),
                               spark.createDataFrame([], SCHEMAS["tenants"]), read_table(spark, sf_small, "tier_config"))
    assert {r.request_id: r.reason for r in got.collect()} == {"a": None, "b": "name_taken", "c": None, "d": "name_taken"}
