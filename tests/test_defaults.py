"""Defaults of inserted products: omitted columns get them, nulls and given values stay; the requests are made up."""

import datetime as dt
from decimal import Decimal

from tenantspark.plans.writes import apply_defaults
from tenantspark.session import fresh_dir
from tenantspark.sources.tables import SCHEMAS


def test_omitted_null_and_given_values(spark):
    root, names = fresh_dir(spark, "defaults"), SCHEMAS["api_requests"].names
    bodies = {"omitted": '{"name": "a"}', "null": '{"name": "a", "price": null, "sku": null, "is_active": null}',
              "given": '{"name": "a", "price": 2.5, "sku": "s", "is_active": false}', "cut": '{"name": '}
    rows = [tuple((dict.fromkeys(names) | {"request_id": i, "received_at": dt.datetime(2026, 1, 1), "action": "insert_data",
                                           "table_name": "products", "seq": n, "body": body}).values())
            for n, (i, body) in enumerate(bodies.items())]
    spark.createDataFrame(rows, SCHEMAS["api_requests"]).write.parquet(f"{root}/api_requests.parquet")
    got = {r["request_id"]: (r["price"], r["sku"], r["is_active"]) for r in apply_defaults(spark, root).collect()}
    assert got == {"omitted": (Decimal(0), "", True), "null": (None, None, None), "given": (Decimal("2.50"), "s", False)}
