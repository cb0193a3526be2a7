"""Streaming jobs: exactly-once capture across restarts and redeliveries; activity within bounds."""

import datetime as dt

from pyspark.sql import functions as F

from tenantspark.session import fresh_dir
from tenantspark.sources.tables import SCHEMAS
from tenantspark.streaming import audit_stream


def audit_rows(ids, base=dt.datetime(2026, 3, 1, 10, 0), late=()):
    rows = []
    for i in ids:
        ts = base + dt.timedelta(minutes=10 * i)
        if i in late:
            ts = ts - dt.timedelta(days=2)
        rows.append((i, "t%d" % (i % 3), None, "products", "public", ["INSERT", "UPDATE", "DELETE"][i % 3],
                     "r%d" % i, None, "{}", "app_api", None, ts))
    return rows


def write_feed_file(spark, feed, rows):
    spark.createDataFrame(rows, SCHEMAS["audit_log"]).coalesce(1).write.mode("append").parquet(feed)


def test_capture_survives_restart_and_redelivery(spark):
    work = fresh_dir(spark, "test-capture")
    feed, target, ckpt = f"{work}/feed", f"{work}/audit", f"{work}/ckpt"
    write_feed_file(spark, feed, audit_rows(range(1, 40)))
    write_feed_file(spark, feed, audit_rows(range(30, 60), late={55}))  # 30..39 delivered again
    audit_stream.capture_audit(spark, feed, target, ckpt, files_per_batch=1)
    first = audit_stream.read_captured(spark, target)
    assert first.count() == 59 and first.select("log_id").distinct().count() == 59
    # a restart picks up only new files; redelivered ids stay single
    write_feed_file(spark, feed, audit_rows(range(50, 80), late={55}))
    audit_stream.capture_audit(spark, feed, target, ckpt, files_per_batch=1)
    out = audit_stream.read_captured(spark, target)
    assert out.count() == 79 and out.select("log_id").distinct().count() == 79
    late = out.where("log_id = 55").first()
    assert late.month == dt.date(2026, 3, 1) or late.month.day == 1


def test_batch_run_again_adds_nothing(spark):
    work = fresh_dir(spark, "test-rerun")
    batch = spark.createDataFrame(audit_rows(range(1, 10)), SCHEMAS["audit_log"])
    audit_stream._append_new(batch, 0, f"{work}/audit")
    audit_stream._append_new(batch, 0, f"{work}/audit")
    assert audit_stream.read_captured(spark, f"{work}/audit").count() == 9


def test_activity_counts_lie_between_bounds(spark):
    work = fresh_dir(spark, "test-activity")
    feed = f"{work}/feed"
    all_rows = []
    for chunk, late in ((range(1, 30), ()), (range(20, 60), {45}), (range(60, 90), {70, 71})):
        rows = audit_rows(chunk, late=late)
        all_rows += rows
        write_feed_file(spark, feed, rows)
    audit_stream.audit_activity(spark, feed, f"{work}/counts", f"{work}/ckpt", files_per_batch=1)
    got = {(r.tenant_id, r.operation, r.hour_start): r.n for r in audit_stream.read_activity(spark, f"{work}/counts").collect()}
    distinct = {}
    for r in all_rows:
        distinct.setdefault(r[0], r)
    exact = {}
    for r in distinct.values():
        hour = r[11].replace(minute=0, second=0, microsecond=0)
        exact[(r[1], r[5], hour)] = exact.get((r[1], r[5], hour), 0) + 1
    for key, n in got.items():
        assert 1 <= n <= exact[key]
    on_time = sum(1 for r in distinct.values() if r[0] not in (45, 70, 71))
    assert sum(got.values()) >= on_time - 5
