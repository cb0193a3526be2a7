"""Column jobs without SQL statements, against plain-Python versions over the sf0.001 tables."""

import datetime as dt
import json
from decimal import Decimal

import pytest

from tenantspark.plans import columns
from tenantspark.sources.tables import read_table


def contains(doc, pat):
    """JSON containment from the root: typed scalars, recursive objects, arrays as subsets."""
    if isinstance(pat, dict):
        return isinstance(doc, dict) and all(k in doc and contains(doc[k], v) for k, v in pat.items())
    if isinstance(pat, list):
        return isinstance(doc, list) and all(any(contains(d, p) for d in doc) for p in pat)
    if pat is None:
        return doc is None
    if isinstance(pat, bool):
        return isinstance(doc, bool) and doc == pat
    if isinstance(pat, (int, float)):
        return isinstance(doc, (int, float)) and not isinstance(doc, bool) and float(doc) == float(pat)
    return isinstance(doc, str) and doc == pat


@pytest.mark.parametrize("pattern", ['{"dpi": 1600}', '{"dpi": "1600"}', '{"category": "home"}', '{}',
                                     '{"brand": "basil", "size": 13}'])
def test_json_contains_matches_python(spark, sf_small, pattern):
    got = {r.product_id for r in columns.json_contains(spark, sf_small, pattern).collect()}
    want = set()
    for r in read_table(spark, sf_small, "products").select("product_id", "attributes").collect():
        try:
            doc = json.loads(r.attributes)
        except (TypeError, ValueError):
            continue
        if contains(doc, json.loads(pattern)):
            want.add(r.product_id)
    assert got == want


def _iso(v):
    return dt.datetime.fromisoformat(v) if v is not None else None


def test_row_images_round_trip(spark, sf_small):
    images = {r.order_id: json.loads(r.image) for r in columns.row_images(spark, sf_small).collect()}
    orders = read_table(spark, sf_small, "shop_orders").collect()
    assert len(images) == len(orders)
    for o in orders:
        img = images[o.order_id]
        assert set(img) == set(o.asDict())
        assert img["notes"] == o.notes and img["status"] == o.status and img["tenant_id"] == o.tenant_id
        assert Decimal(str(img["total_amount"])) == o.total_amount
        assert img["shipping_addr"] == json.loads(o.shipping_addr)
        for c in ("created_at", "updated_at"):
            stored = o[c] if o[c].tzinfo else o[c].replace(tzinfo=dt.timezone.utc)
            assert _iso(img[c]) == stored
            assert len(img[c].split(".")[1]) >= 6


def test_invoice_lines_match_python(spark, sf_small):
    got = {(r.invoice_id, r.position): (r.sku, r.qty, r.price) for r in columns.invoice_lines(spark, sf_small).collect()}
    want = {}
    for r in read_table(spark, sf_small, "invoices").select("invoice_id", "line_items").collect():
        try:
            items = json.loads(r.line_items)
        except (TypeError, ValueError):
            continue
        if not isinstance(items, list):
            continue
        for i, e in enumerate(items):
            price = e.get("price")
            want[(r.invoice_id, i)] = (e.get("sku"), e.get("qty"),
                                       Decimal(str(price)).quantize(Decimal("0.01")) if price is not None else None)
    assert got == want


def test_storage_names_flag_cross_layout_collisions(spark):
    from tenantspark.operators.columns import storage_names
    from tenantspark.sources.tables import SCHEMAS
    t0 = dt.datetime(2026, 1, 1)
    row = lambda tid, slug, model: (tid, tid, slug, "enterprise", model, "active", None, None, 9, None, t0, t0, None, "{}")
    tenants = spark.createDataFrame([row("b", "db-x", "schema_per_tenant"), row("c", "x", "db_per_tenant"),
                                     row("a", "x-1", "shared_schema"), row("d", "y-z", "schema_per_tenant")],
                                    SCHEMAS["tenants"])
    got = {r.tenant_id: (r.schema_name, r.db_name, r.collides) for r in storage_names(tenants).collect()}
    assert got == {"b": ("tenant_db_x", None, True), "c": (None, "tenant_db_x", True),
                   "a": (None, None, False), "d": ("tenant_y_z", None, False)}


def test_slugify_non_ascii_and_cut(spark):
    from pyspark.sql import functions as F
    from tenantspark.functions.text import is_valid_slug, slugify
    names = ["Café Zürich GmbH", "  --Acme--  ", "a" * 47 + " b", "ÅÄÖ", "Smørrebrød & Co"]
    df = spark.createDataFrame([(n,) for n in names], "name string")
    got = [(r.s, r.v) for r in df.select(slugify("name").alias("s")).select("s", is_valid_slug("s").alias("v")).collect()]
    assert got == [("caf-z-rich-gmbh", True), ("acme", True), ("a" * 47 + "-", False), ("", False),
                   ("sm-rrebr-d-co", True)]
