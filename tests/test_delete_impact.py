"""Impact of deletions, against SQL and on a made-up set of rows."""

from tenantspark.operators.impact import delete_impact
from tenantspark.plans import lifecycle
from tenantspark.sources.tables import SCHEMAS
from tests.oracle import assert_same


def test_impact_matches_sql(spark, sf_mid):
    assert_same(lifecycle.delete_impact(spark, sf_mid), sf_mid, lifecycle.DELETE_IMPACT_SQL)


def test_references_are_followed_across_tenants(spark):
    rows = {
        "tenants": [{"tenant_id": "a"}, {"tenant_id": "b"}],
        "tenant_users": [{"user_id": "ua", "tenant_id": "a"}],
        "products": [{"product_id": "pa", "tenant_id": "a"}],
        "shop_orders": [{"order_id": "oa", "tenant_id": "a", "user_id": "ua"}, {"order_id": "ob", "tenant_id": "b", "user_id": "ua"}],
        "order_items": [{"item_id": "i1", "tenant_id": "b", "order_id": "oa", "product_id": "pa"},
                        {"item_id": "i2", "tenant_id": "b", "order_id": "ob", "product_id": "pa"}],
        "invoices": [{"invoice_id": "v1", "tenant_id": "b", "order_id": "oa"}, {"invoice_id": "v2", "tenant_id": "b", "order_id": None}],
    }
    tables = {t: spark.createDataFrame([tuple((dict.fromkeys(SCHEMAS[t].names) | r).values()) for r in of], SCHEMAS[t]) for t, of in rows.items()}
    targets = spark.createDataFrame([("tenants", "a"), ("tenants", "a"), ("orders", "ob"), ("products", "gone"), ("tenant_users", "ua"), (None, None)],
                                    "target_table string, target_key string")
    found = delete_impact(targets, tables).collect()
    by = lambda table, effect: sorted(r["row_key"] for r in found if (r["target_table"], r["effect"]) == (table, effect))
    assert by("tenants", "removed") == ["a", "i1", "oa", "pa", "ua"] and by("tenants", "blocks") == ["i2", "ob", "v1"]
    assert by("orders", "removed") == ["i2", "ob"] and by("orders", "blocks") == []
    assert by("tenant_users", "removed") == ["ua"] and by("tenant_users", "blocks") == ["oa", "ob"]
    assert len(found) == 13
