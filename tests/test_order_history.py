"""Order history against SQL and a plain recount; log entries in the second test are made up."""

import datetime as dt
import json
import random
from collections import defaultdict
from decimal import Decimal

from tenantspark.plans import order_history
from tenantspark.session import fresh_dir
from tenantspark.sources.tables import SCHEMAS
from tests.oracle import assert_same


def test_history_matches_sql(spark, sf_mid):
    assert_same(order_history.tenant_kpi_history(spark, sf_mid), sf_mid, order_history.TENANT_KPI_HISTORY_SQL)


def test_status_durations_match_sql(spark, sf_mid):
    assert_same(order_history.order_status_durations(spark, sf_mid), sf_mid, order_history.ORDER_STATUS_DURATIONS_SQL)


def made_up_log(n, seed=4):
    rng = random.Random(seed)
    rows = []
    for log_id in range(n):
        image = {"order_id": f"o{rng.randrange(8)}", "status": rng.choice(["pending", "shipped", "Shipped", None]),
                 "total_amount": rng.choice([1, 2.5, None])}
        if rng.random() < 0.05:
            del image["order_id"]
        operation = rng.choice(["INSERT", "UPDATE", "UPDATE", "DELETE"])
        at = dt.datetime(2026, 1, 1 + rng.randrange(9), rng.randrange(3))  # many ties, in no order of arrival
        old, new = (json.dumps(image), None) if operation == "DELETE" else (None, json.dumps(image))
        rows.append((log_id, rng.choice("ab"), None, "orders", "public", operation, None, old, new, "app", None, at))
    return rows


def recount(rows):
    """Every order counted anew at the end of every day."""
    out, before = {}, defaultdict(lambda: (0, Decimal(0)))
    for day in range(1, 10):
        state = {}
        for r in sorted((r for r in rows if r[11].day <= day), key=lambda r: (r[11], r[0])):
            image = json.loads(r[8] or r[7])
            if "order_id" in image:
                state[r[1], image["order_id"]] = image if r[8] else {}
        now = defaultdict(lambda: (0, Decimal(0)))
        for (tenant, _), image in state.items():
            if image.get("status"):
                count, revenue = now[tenant, image["status"]]
                now[tenant, image["status"]] = count + 1, revenue + Decimal(image["total_amount"] or 0)
        for key in {*now, *before}:
            if now[key] != before[key]:
                out[(*key, dt.date(2026, 1, day))] = now[key]
        before = now
    return out


def test_updates_equal_a_recount_after_each_delivery(spark):
    store, rows = fresh_dir(spark, "history"), made_up_log(160)
    for low, high in ((0, 50), (40, 110), (40, 110), (110, 160)):  # overlapping and repeated deliveries
        order_history.update_kpi_history(spark, store, spark.createDataFrame(rows[low:high], SCHEMAS["audit_log"]))
        got = {tuple(r)[:3]: tuple(r)[3:] for r in order_history.read_kpi_history(spark, store).collect()}
        assert got == recount(rows[:high])


def test_job_reads_new_entries_only(spark):
    root, store, rows = fresh_dir(spark, "log"), fresh_dir(spark, "history"), made_up_log(120)
    for low, high in ((0, 70), (70, 120)):
        spark.createDataFrame(rows[low:high], SCHEMAS["audit_log"]).write.mode("append").parquet(f"{root}/audit_log.parquet")
        history = order_history.tenant_kpi_history(spark, root, store)
    assert {tuple(r)[:3]: tuple(r)[3:] for r in history.collect()} == recount(rows)
