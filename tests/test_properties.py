"""Properties over generated rows: layouts round-trip, tenants stay independent,
and loading accounts for every input row."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tenantspark.operators import reports
from tenantspark.plans.layouts import load_layouts
from tenantspark.session import fresh_dir
from tenantspark.sources.tables import SCHEMAS

T0 = dt.datetime(2026, 1, 1)
MODELS = ["shared_schema", "schema_per_tenant", "db_per_tenant"]
STATUSES = ["pending", "confirmed", "shipped", "delivered", "cancelled", "refunded", "Lost"]
SLOW = settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))


def tenant_rows(models):
    rows = []
    for i, m in enumerate(models):
        slug = f"s{i}"
        rows.append((f"t{i}", f"T{i}", slug, "enterprise", m, "active",
                     f"tenant_{slug}" if m == "schema_per_tenant" else None,
                     f"tenant_db_{slug}" if m == "db_per_tenant" else None, 10, None, T0, T0, None, "{}"))
    return rows


orders_strategy = st.lists(
    st.tuples(st.integers(0, 3), st.sampled_from(STATUSES), st.integers(0, 5000)), min_size=1, max_size=25)


def order_rows(spec):
    return [(f"o{i}", f"t{t}", f"u{t}", status, None, "USD", "{}", None, T0 + dt.timedelta(hours=i), T0)
            for i, (t, status, _) in enumerate(spec)]


def orders_frame(spark, spec):
    df = spark.createDataFrame(order_rows(spec), SCHEMAS["shop_orders"])
    amounts = spark.createDataFrame([(f"o{i}", a) for i, (_, _, a) in enumerate(spec)], "order_id string, a int")
    return df.drop("total_amount").join(amounts, "order_id").withColumn(
        "total_amount", (F.col("a") / 100).cast("decimal(12,2)")).drop("a").select(*SCHEMAS["shop_orders"].names)


@SLOW
@given(spec=orders_strategy, other=orders_strategy)
def test_changing_one_tenant_leaves_others_alone(spark, spec, other):
    base = orders_frame(spark, spec)
    changed = base.where(F.col("tenant_id") != "t0").unionByName(
        orders_frame(spark, [(0, s, a) for _, s, a in other]).withColumn("order_id", F.concat(F.lit("x"), "order_id")))
    a = reports.order_status_counts(base).where("tenant_id <> 't0'")
    b = reports.order_status_counts(changed).where("tenant_id <> 't0'")
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


@SLOW
@given(models=st.lists(st.sampled_from(MODELS), min_size=3, max_size=3), spec=orders_strategy)
def test_every_input_row_is_written_or_rejected(spark, models, spec):
    tenants = spark.createDataFrame(tenant_rows(models), SCHEMAS["tenants"])
    orders = orders_frame(spark, spec)
    report = load_layouts(spark, {"shop_orders": orders}, tenants, fresh_dir(spark, "prop-load"))
    got = {r.tenant_id: (r.rows_written, r.rows_rejected) for r in report.collect()}
    for t in {f"t{t}" for t, _, _ in spec}:
        mine = [s for tt, s, _ in spec if f"t{tt}" == t]
        bad = sum(1 for s in mine if s == "Lost") if t != "t3" else len(mine)
        assert got[t] == (len(mine) - bad, bad)
