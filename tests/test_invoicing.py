"""Draft invoices against plain Python over the stored tables."""

import json
from collections import defaultdict

from tenantspark.functions.common import ts_lit
from tenantspark.operators.invoicing import missing_invoices
from tenantspark.plans.invoicing import generate_invoices
from tenantspark.sources.tables import read_tables


def test_missing_invoices_are_drafted_once(spark, sf_small, tmp_out):
    got = {r.order_id: r for r in generate_invoices(spark, sf_small, out=tmp_out + "/i").collect()}
    tenants, orders, items, products, invoices = frames = read_tables(
        spark, sf_small, "tenants", "shop_orders", "order_items", "products", "invoices")
    active = {r.tenant_id for r in tenants.collect() if r.status == "active"}
    stored = invoices.collect()
    done = {(r.tenant_id, r.order_id) for r in stored}
    skus = {(r.tenant_id, r.product_id): r.sku for r in products.collect()}
    lines = defaultdict(list)
    for i in items.collect():
        lines[i.tenant_id, i.order_id].append((skus.get((i.tenant_id, i.product_id)), i.quantity, float(i.unit_price)))
    want = {o.order_id: o for o in orders.collect() if o.tenant_id in active
            and o.status not in ("cancelled", "refunded") and (o.tenant_id, o.order_id) not in done}
    assert want and got.keys() == want.keys()
    for order_id, o in want.items():
        r = got[order_id]
        found = [(x["sku"], x["qty"], x["price"]) for x in json.loads(r.line_items)]
        assert sorted(found, key=str) == sorted(lines[o.tenant_id, order_id], key=str)
        assert (r.amount_due, r.amount_paid, r.status) == (o.total_amount, 0, "draft") and len(r.invoice_number) <= 50
    after = spark.read.parquet(tmp_out + "/i/invoices")
    assert after.count() == len(stored) + len(want)
    assert after.select("tenant_id", "invoice_number").distinct().count() == after.count()
    assert missing_invoices(*frames[:4], after, ts_lit(None)).isEmpty()
    logged = [spark.read.parquet(tmp_out + "/i/" + log).count() for log in ("audit_log", "databases/audit_log")]
    assert sum(logged) == len(want)
