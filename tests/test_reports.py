"""Reports against their SQL statements on DuckDB, on the sf0.01 tables."""

import pytest

from tenantspark.plans import reports
from tests.oracle import assert_same

CASES = [
    ("top_tenants_by_revenue", True),
    ("tenant_breakdown", False),
    ("audit_ops_recent", True),
    ("platform_kpis", False),
    ("tenant_distribution", False),
    ("tenant_kpis", False),
    ("order_status_counts", False),
    ("invoice_status_counts", False),
    ("audit_op_totals", False),
    ("audit_table_pivot", False),
    ("audit_hourly_activity", False),
    ("tenant_age_by_model", False),
    ("product_sales", False),
    ("tenant_leaderboard", True),
    ("share_of_total", False),
    ("recent_order_leaderboard", False),
    ("order_totals_mismatch", False),
    ("tenant_user_limits", False),
    ("customer_retention", False),
]


@pytest.mark.parametrize("name,ordered", CASES)
def test_report_matches_sql(spark, sf_mid, name, ordered):
    df = getattr(reports, name)(spark, sf_mid)
    sql = getattr(reports, name.upper() + "_SQL")
    assert_same(df, sf_mid, sql, ordered=ordered)


def test_hourly_activity_has_72_rows(spark, sf_small):
    assert reports.audit_hourly_activity(spark, sf_small).count() == 72


def test_platform_kpis_is_one_row(spark, sf_small):
    assert reports.platform_kpis(spark, sf_small).count() == 1


def test_hourly_buckets_hang_from_now(spark):
    import datetime as dt
    from tenantspark.operators import reports as ops
    from tenantspark.sources.tables import SCHEMAS
    now = dt.datetime(2027, 1, 1, 0, 30, tzinfo=dt.timezone.utc)
    ev = lambda i, ts, op="INSERT": (i, "t", None, "products", "public", op, "r", None, "{}", "app_api", None, ts)
    rows = [ev(1, now), ev(2, now - dt.timedelta(minutes=59)), ev(3, now - dt.timedelta(hours=1)),
            ev(4, now - dt.timedelta(hours=23, minutes=59)), ev(5, now - dt.timedelta(hours=24)),
            ev(6, now + dt.timedelta(minutes=1)), ev(1, now)]  # log id 1 delivered twice
    audit = spark.createDataFrame(rows, SCHEMAS["audit_log"])
    got = {(r.bucket, r.operation): r.n for r in ops.audit_hourly_activity(audit, now).collect()}
    assert len(got) == 72
    assert got[(23, "INSERT")] == 2 and got[(22, "INSERT")] == 1 and got[(0, "INSERT")] == 1
    assert sum(got.values()) == 4


def test_products_bought_together_match_sql(spark, sf_mid):
    assert_same(reports.products_bought_together(spark, sf_mid), sf_mid, reports.PRODUCTS_BOUGHT_TOGETHER_SQL)
