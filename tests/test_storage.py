"""Purging, moving and restoring tenants' rows; the rows are made up for these tests."""

import datetime as dt
import json
import random

import pytest

from tenantspark.operators.audit import chain_gaps, rows_at
from tenantspark.functions.common import ts_lit

REGISTRY = "tenant_id string, slug string, tier string, model string, status string, schema_name string, db_name string"


def test_restore_equals_replay(spark):
    deal, entries = random.Random(1), []
    names = {"products": "product_id", "orders": "order_id", "order_items": "item_id", "invoices": "invoice_id", "others": "id"}
    for log_id in range(300):
        table, key = deal.choice(list(names)), f"k{deal.randrange(9)}"
        image = deal.choice([json.dumps({names[table]: key, "n": log_id})] * 5 + ["{broken", "{}"])
        operation = deal.choice(["INSERT", "UPDATE", "DELETE"])
        entries.append((log_id, f"t{deal.randrange(2)}", table, operation, None if operation == "INSERT" else image,
                        None if operation == "DELETE" else image, dt.datetime(2026, 1, 1 + deal.randrange(9), tzinfo=dt.timezone.utc)))
    audit = spark.createDataFrame(entries + entries[:50], "log_id long, tenant_id string, table_name string, operation string, "
                                  "old_value string, new_value string, created_at timestamp")
    state = {}
    for log_id, tenant, table, operation, old, new, at in sorted(entries, key=lambda e: (e[6], e[0])):
        try:
            key = json.loads(new or old)[names[table]]
        except (ValueError, KeyError):
            continue
        if at <= dt.datetime(2026, 1, 6, tzinfo=dt.timezone.utc) and table != "others":
            state[tenant, table, key] = None if operation == "DELETE" else (log_id, new)
    got = {(r["tenant_id"], r["table_name"], r["row_key"]): (r["log_id"], r["image"]) for r in rows_at(audit, ts_lit("2026-01-06")).collect()}
    assert got == {k: v for k, v in state.items() if v}


def test_chain_gaps_equal_a_walk(spark):
    deal, entries, last = random.Random(2), [], {}
    for log_id in range(400):
        key = f"k{deal.randrange(12)}"
        old = last.get(key)
        if deal.random() < 0.2:  # a change is missing or altered
            old = deal.choice([None, json.dumps({"order_id": key, "n": -1}), json.dumps({"order_id": key, "n": "7", "more": {"b": 1}})])
        new = None if old and deal.random() < 0.2 else {"order_id": key, "n": deal.choice([7, 8]), "more": {"a": 1, "b": [log_id % 3]}}
        if old is None and new is None:
            continue
        entries.append((log_id, "t", "orders", old, new and json.dumps(new), dt.datetime(2026, 1, 1, log_id // 60, tzinfo=dt.timezone.utc)))
        # The same state, written with other key order and white space.
        last[key] = new and json.dumps(dict(reversed(new.items())), indent=1)
    deal.shuffle(entries)
    audit = spark.createDataFrame(entries + entries[:80], "log_id long, tenant_id string, table_name string, old_value string, "
                                  "new_value string, created_at timestamp")
    wanted, before = {}, {}
    for log_id, _, _, old, new, at in sorted(entries, key=lambda e: (e[5], e[0])):
        key = json.loads(new or old)["order_id"]
        old = old and json.loads(old)
        if key in before and before[key][1] != old:
            a, b = before[key][1] or {}, old or {}
            wanted[log_id] = (before[key][0], key, sum(a.get(f, ...) != b.get(f, ...) for f in a.keys() | b.keys()))
        before[key] = (log_id, new and json.loads(new))
    got = {r["log_id"]: (r["previous_log_id"], r["row_key"], r["fields_changed"]) for r in chain_gaps(audit).collect()}
    assert got == wanted and len(wanted) > 20
