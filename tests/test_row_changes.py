"""Row changes captured from a stream of writes; rows and writes are made up for these tests."""

import json
import random
from decimal import Decimal
from types import SimpleNamespace

import pandas as pd

from tenantspark.session import fresh_dir
from tenantspark.sources.tables import SCHEMAS
from tenantspark.streaming.row_changes import WRITES, _follow, capture_row_changes, read_row_changes

AMOUNT = {"products": "price", "orders": "total_amount", "order_items": "unit_price"}
LABEL = {"products": "sku", "orders": "status", "order_items": "product_id"}
START = {"products": (Decimal(0), ""), "orders": (Decimal(0), "pending"), "order_items": (None, None)}


def stored_rows():
    """(table, tenant, key) -> (amount, label) of rows that exist before the stream."""
    return {(t, f"t{i % 2}", f"{t}{i}"): (Decimal(f"{i}.50"), f"label {i}") for t in AMOUNT for i in range(4)}


def store(spark, root):
    for table, name in (("products", "products"), ("orders", "shop_orders"), ("order_items", "order_items")):
        rows = []
        for (t, tenant, key), (amount, label) in stored_rows().items():
            if t == table:
                row = dict.fromkeys(SCHEMAS[name].names) | {"tenant_id": tenant, AMOUNT[t]: amount, LABEL[t]: label}
                rows.append(tuple((row | {SCHEMAS[name].names[0]: key}).values()))
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(f"{root}/{name}.parquet")


def made_up_writes(n, seed):
    rng = random.Random(seed)
    values = {"amount": [1, 2.345, -3, None, "4", True, 10**10], "label": ["new", "", None, 5]}
    writes = []
    for seq in range(n):
        table = rng.choice(list(AMOUNT))
        body = {}
        if rng.random() < 0.7:
            body[AMOUNT[table]] = rng.choice(values["amount"])
        if rng.random() < 0.5:
            body[LABEL[table]] = rng.choice(values["label"])
        text = rng.choice([json.dumps(body)] * 8 + ["[1]", '{"price": 1', None])
        writes.append((seq, seq, f"t{rng.randrange(2)}", table, rng.choice(["INSERT", "UPDATE", "UPDATE", "DELETE"]),
                       f"{table}{rng.randrange(6)}", text))
    return writes


def replay(writes):
    """The changes one by one, in plain Python."""
    rows, out = stored_rows(), {}
    for seq, _, tenant, table, operation, key, body in writes:
        old = rows.get((table, tenant, key))
        if (operation == "INSERT") == (old is not None):
            continue
        try:
            given = json.loads(body or "")
        except ValueError:
            given = {}
        given = given if isinstance(given, dict) else {}
        amount, label = old or START[table]
        value = given.get(AMOUNT[table], "missing")
        if value is None:
            amount = None
        elif type(value) in (int, float) and value < 10**10:
            amount = Decimal("2.35") if value == 2.345 else Decimal(value)
        value = given.get(LABEL[table], 0)
        if value is None or isinstance(value, str):
            label = value
        new = None if operation == "DELETE" else (amount, label)
        rows[table, tenant, key] = new
        out[seq] = (operation, *(old or (None, None)), *(new or (None, None)))
    return out


def test_changes_equal_a_replay_across_restarts_and_redeliveries(spark):
    work = fresh_dir(spark, "row-changes")
    store(spark, f"{work}/tables")
    writes = made_up_writes(300, 5)
    for low, high in ((0, 90), (60, 200), (200, 300)):  # the second delivery repeats 30 writes
        spark.createDataFrame(writes[low:high], WRITES).repartition(3).write.mode("append").parquet(f"{work}/feed")
        for _ in range(2):  # the second start finds nothing new
            capture_row_changes(spark, f"{work}/feed", f"{work}/tables", f"{work}/audit", f"{work}/progress", state_partitions=3)
    rows = read_row_changes(spark, f"{work}/audit").collect()
    got = {r["seq"]: (r["operation"], r["old_amount"], r["old_label"], r["new_amount"], r["new_label"]) for r in rows}
    assert len(rows) == len(got) > 100
    assert got == replay(writes)
    images = spark.read.parquet(f"{work}/audit").collect()
    assert all((r["old_value"] is None) == (r["operation"] == "INSERT") for r in images)
    assert all(set(json.loads(r["new_value"])) == set(SCHEMAS["products"].names)
               for r in images if r["table_name"] == "products" and r["new_value"])


def test_a_followed_row_costs_one_narrow_frame_at_most():
    def follow(*writes):
        kept = []
        state = SimpleNamespace(exists=False, update=kept.append)
        frame = pd.DataFrame({"write": [json.dumps(write) for write in writes]})
        return list(_follow(("t0", "products", "p"), iter([frame]), state)), kept

    absent = {"seq": 2, "operation": "DELETE"}
    assert follow(absent) == ([], [(2, None)])
    frames, kept = follow({"seq": 5, "operation": "DELETE"}, {"seq": 4, "operation": "INSERT", "body": "{}"}, absent)
    assert [frame.shape for frame in frames] == [(2, 1)] and kept == [(5, None)]
    inserted, deleted = frames[0]["change"]
    assert inserted[:6] == ["4", "t0", "products", "p", "INSERT", None] and deleted[5:] == [inserted[6], None]
