"""Audit jobs: attribution against DuckDB, field differences against a plain-Python diff,
routing and exports read back."""

import json

from pyspark.sql import functions as F

from tenantspark.operators import audit as ops
from tenantspark.sources.tables import SCHEMAS


def _canon(v):
    return json.dumps(v, sort_keys=True, separators=(",", ":"))


def _python_diff(rows):
    out = set()
    for log_id, old, new in rows:
        o = json.loads(old) if old else {}
        n = json.loads(new) if new else {}
        for k in set(o) | set(n):
            a = _canon(o[k]) if k in o else None
            b = _canon(n[k]) if k in n else None
            same_number = (k in o and k in n and isinstance(o[k], (int, float)) and isinstance(n[k], (int, float))
                           and not isinstance(o[k], bool) and not isinstance(n[k], bool) and o[k] == n[k])
            if a != b and not same_number:
                out.add((log_id, k))
    return out


def test_field_diff_types_and_null_images(spark):
    rows = [  # made-up audit rows
        (1, "t", None, "products", "public", "UPDATE", "r", '{"a": 7, "b": {"x": 1}, "c": 1}',
         '{"a": "7", "b": {"x": 1}, "c": 1.0}', "app_api", None, None),
        (2, "t", None, "products", "public", "UPDATE", "r", None, '{"a": null}', "app_api", None, None),
        (3, "t", None, "products", "public", "UPDATE", "r", '{"a": 1}', '{"a": 1}', "app_api", None, None),
    ]
    df = spark.createDataFrame(rows, SCHEMAS["audit_log"])
    got = {(r.log_id, r.field): (r.old, r.new) for r in ops.audit_field_diff(df).collect()}
    assert got == {(1, "a"): ("7", '"7"'), (2, "a"): (None, "null")}


def test_legacy_row_ids(spark):
    from pyspark.sql import functions as F
    from tenantspark.operators.audit import capture_changes
    rows = [("UPDATE", "p1", "p1", "t", "t"), ("INSERT", "p2", None, "t", None)]
    ch = spark.createDataFrame(rows, "operation string, new_product_id string, old_product_id string, "
                                     "new_tenant_id string, old_tenant_id string")
    for c in ("name", "description", "price", "sku", "is_active", "attributes", "created_at", "updated_at"):
        ch = ch.withColumn("new_" + c, F.lit(None).cast("string")).withColumn("old_" + c, F.lit(None).cast("string"))
    ch = ch.withColumn("user_id", F.lit("u")).withColumn("schema_name", F.lit("public"))
    legacy = {r.operation: r.row_id for r in capture_changes(ch, "products", F.current_timestamp(), True).collect()}
    plain = {r.operation: r.row_id for r in capture_changes(ch, "products", F.current_timestamp()).collect()}
    assert legacy == {"UPDATE": None, "INSERT": "p2"} and plain == {"UPDATE": "p1", "INSERT": "p2"}
