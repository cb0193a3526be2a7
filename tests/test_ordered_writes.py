"""Writes that depend on earlier ones of their batch, against a one-by-one run in plain Python."""

import json
import random

from tenantspark.operators import mutations as mu
from tests.test_writes import REQ, req, stored

PRODUCTS = {"p1": "SKU-1", "p2": "SKU-2"}


def decide(spark, stored, rows):
    return {r.request_id: r.reason for r in mu.assess_transactions(spark.createDataFrame(rows, REQ), stored).collect()}


def test_later_requests_meet_what_earlier_ones_left(spark, stored):
    rows = [
        req("held", "delete_data", row_key="p1", txn=1, seq=1),
        req("order", "delete_data", table="orders", row_key="o1", txn=2, seq=2),
        req("again", "delete_data", table="orders", row_key="o1", txn=3, seq=3),
        req("late", "update_data", '{"status": "shipped"}', table="orders", row_key="o1", txn=4, seq=4),
        req("free", "delete_data", row_key="p1", txn=5, seq=5),
        req("reuse", "insert_data", '{"name": "New", "sku": "SKU-1"}', txn=6, seq=6),
        req("rename", "update_data", '{"sku": "SKU-9"}', row_key="p2", txn=7, seq=7),
        req("taken", "insert_data", '{"name": "New", "sku": "SKU-9"}', txn=8, seq=8),
        req("old", "insert_data", '{"name": "New", "sku": "SKU-2"}', txn=9, seq=9),
        req("same", "update_data", '{"sku": "SKU-9"}', row_key="p2", txn=10, seq=10),
        req("foreign", "insert_data", '{"user_id": "u9"}', table="orders", txn=11, seq=11),
    ]
    assert decide(spark, stored, rows) == {
        "held": "referenced", "order": None, "again": "not_found", "late": "not_found", "free": None, "reuse": None,
        "rename": None, "taken": "unique", "old": None, "same": None, "foreign": "fk"}


def one_by_one(writes):
    """Accepted transactions and the SKUs afterwards: each runs on a copy of the state, which is kept if no write fails."""
    products, orders, items = dict(PRODUCTS), {"o1", "o2"}, {"p1": "o1"}
    accepted = set()
    for txn in dict.fromkeys(t for t, *_ in writes):
        p, o, ok = dict(products), set(orders), True
        for i, (_, verb, key, sku) in enumerate(w for w in writes if w[0] == txn):
            if verb == "insert":
                ok &= sku not in p.values()
                p[f"{txn}-{i}"] = sku
            elif verb == "drop_order":
                ok &= key in o and key != "o2"  # o2 has an invoice
                o.discard(key)
            elif key not in p:
                ok = False
            elif verb == "update":
                ok &= all(v != sku for k, v in p.items() if k != key)
                p[key] = sku
            else:
                ok &= items.get(key) not in o
                del p[key]
        if ok:
            products, orders = p, o
            accepted.add(txn)
    return accepted, sorted(products.values())


def test_random_batches_match_a_run_one_by_one(spark, stored):
    rng = random.Random(7)
    for _ in range(6):
        writes = []
        for i in range(24):  # transactions overlap: each write joins one of the last few
            txn = rng.randint(i // 3, i // 3 + 2)
            verb = rng.choice(["insert", "update", "update", "delete", "drop_order"])
            key = rng.choice(["o1", "o2"] if verb == "drop_order" else ["p1", "p2"])
            writes.append((txn, verb, key, rng.choice(["SKU-1", "SKU-2", "A", "B", "C"])))
        rows = []
        for i, (txn, verb, key, sku) in enumerate(writes):
            if verb == "insert":
                rows.append(req(f"r{i}", "insert_data", json.dumps({"name": "N", "sku": sku}), txn=txn, seq=i))
            elif verb == "update":
                rows.append(req(f"r{i}", "update_data", json.dumps({"sku": sku}), row_key=key, txn=txn, seq=i))
            else:
                table = "orders" if verb == "drop_order" else "products"
                rows.append(req(f"r{i}", "delete_data", table=table, row_key=key, txn=txn, seq=i))
        assessed = mu.assess_transactions(spark.createDataFrame(rows, REQ), stored).checkpoint(eager=True)
        got = {r.request_id: r.reason for r in assessed.collect()}
        applied = {w[0] for i, w in enumerate(writes) if got[f"r{i}"] is None}
        accepted, skus = one_by_one(writes)
        assert applied == accepted
        after = mu.apply(mu.in_transaction_order(assessed.where("reason IS NULL")), stored).products
        mine = after.join(stored.products.where("sku NOT IN ('SKU-1', 'SKU-2')").select("product_id"), "product_id", "left_anti")
        assert sorted(r.sku for r in mine.collect()) == skus


def test_requests_on_their_own_and_empty_user_patches(spark, stored):
    rows = [
        req("bad", "insert_data", '{"name": "N", "price": -1, "sku": "K"}', txn=1, seq=1),
        req("good", "insert_data", '{"name": "N", "sku": "K"}', txn=1, seq=2),
        req("last", "insert_data", '{"name": "N", "sku": "K"}', txn=1, seq=None),
        req("empty", "update_user", '{"role": null}', table=None, row_key="u2", seq=3),
        req("role", "update_user", '{"role": "tenant_readonly"}', table=None, row_key="u2", seq=4),
    ]
    got = {r.request_id: r.reason for r in mu.assess_in_order(spark.createDataFrame(rows, REQ), stored).collect()}
    assert got == {"bad": "rule", "good": None, "last": "unique", "empty": "empty_patch", "role": None}
