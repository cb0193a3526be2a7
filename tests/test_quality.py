"""Constraint checks against DuckDB on the tables and exact reasons on made-up rows."""

import pytest

from tenantspark.operators import constraints
from tenantspark.plans import quality
from tests.oracle import assert_same

NAMES = ["check_not_null", "check_rules", "check_foreign_keys", "check_tenant_write", "check_unique"]


@pytest.mark.parametrize("name", NAMES)
def test_matches_sql(spark, sf_mid, name):
    assert_same(getattr(quality, name)(spark, sf_mid), sf_mid, getattr(quality, name.upper() + "_SQL"))


REQ = ("request_id string, received_at timestamp, action string, caller_user_id string, "
       "caller_tenant_id string, caller_role string, target_tenant_id string, table_name string, "
       "txn_id bigint, seq bigint, row_key string, body string, email string")


def req(rid, body, action="insert_data", table="products", seq=1, tenant="t1"):
    return (rid, None, action, "u1", tenant, "tenant_admin", tenant, table, 1, seq, None, body, None)


def test_type_problems_name_each_field(spark):
    rows = [
        req("a", '{"name": "ok", "price": 12.5}'),
        req("b", '{"name": "' + "x" * 256 + '", "price": "12"}'),
        req("c", '{"price": 123456789012.5}'),
        req("d", '{"total_amount": 1'),  # cut-off JSON, made up for the test
        req("e", '[1, 2]'),
        req("f", '{"attributes": "red", "shipping_addr": {"city": "X"}, "currency": "USDX"}', table="orders"),
        req("g", '{"price": null, "sku": "' + "s" * 101 + '"}'),
    ]
    got = {(r.request_id, r.field): r.problem
           for r in constraints.check_types(spark.createDataFrame(rows, REQ)).collect()}
    assert got == {("b", "name"): "too_long", ("b", "price"): "not_number",
                   ("c", "price"): "overflow", ("d", "_body"): "not_object", ("e", "_body"): "not_object",
                   ("f", "attributes"): "not_object", ("f", "currency"): "too_long",
                   ("g", "sku"): "too_long"}


def test_unique_conflicts_stored_and_batch(spark):
    rows = [req("a", '{"name": "n", "sku": "S1"}', seq=1),
            req("b", '{"name": "n", "sku": "S1"}', seq=2),
            req("c", '{"name": "n"}', seq=3),
            req("d", '{"name": "n"}', seq=4),
            req("e", '{"name": "n", "sku": "S9"}', seq=5),
            req("f", '{"name": "n", "sku": "S1"}', seq=6, tenant="t2")]
    stored = spark.createDataFrame([("p1", "t1", "S9")], "product_id string, tenant_id string, sku string")
    got = {r.request_id: r.conflict for r in constraints.check_unique(spark.createDataFrame(rows, REQ), stored).collect()}
    assert got == {"b": "batch", "d": "batch", "e": "stored"}
