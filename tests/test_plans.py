"""Plan-level guarantees: jobs stay in the JVM, and every applied change is audited once."""

import pytest
from pyspark.sql import functions as F

from tenantspark.operators import mutations as mu
from tenantspark.plans import columns, latency, listings, quality, reports, writes

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")
JOBS = [(m, n) for m, names in (
    (reports, ("top_tenants_by_revenue", "platform_kpis", "tenant_kpis", "audit_hourly_activity",
               "recent_order_leaderboard", "tenant_leaderboard")),
    (listings, ("search_audit", "orders_by_status", "account_eligibility", "authorize_requests", "page_rows")),
    (columns, ("json_contains", "row_images", "invoice_lines", "storage_names")),
    (latency, ("latency_summary", "latency_rank_summary")),
    (quality, ("check_types", "check_unique", "check_foreign_keys")),
) for n in names]


@pytest.mark.parametrize("module,name", JOBS, ids=[j[1] for j in JOBS])
def test_no_python_in_plan(spark, sf_small, module, name):
    plan = getattr(module, name)(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in PYTHON_NODES)


def test_hourly_activity_reads_its_day_only(spark, sf_small):
    plan = reports.audit_hourly_activity(spark, sf_small)._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    assert "GreaterThan(created_at," in plan[plan.index("PushedFilters"):]


@pytest.mark.parametrize("job", [columns.json_field])
def test_images_stay_out_of_shuffles(spark, sf_small, job):
    plan = job(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    above_exchange = plan[:plan.index("Exchange")]
    assert "new_value" not in above_exchange and "old_value" not in above_exchange


def test_each_applied_change_has_one_audit_entry(spark, sf_mid):
    stored = writes.stored_tables(spark, sf_mid)
    kinds = ("insert_product", "update_product", "delete_product", "insert_order", "update_order", "delete_order")
    assessed = mu.assess(spark.read.parquet(f"{sf_mid}/api_requests.parquet"), stored, kinds).checkpoint()
    ok = assessed.where(F.col("reason").isNull())
    entries = mu.apply(ok, stored).audit
    by = {(r.table_name, r.operation): r["count"] for r in entries.groupBy("table_name", "operation").count().collect()}
    count = lambda kind: ok.where(F.col("kind") == kind).select("row_key", "request_id").count()
    rows = lambda kind: ok.where(F.col("kind") == kind).select("row_key").distinct().count()
    assert by.get(("products", "INSERT"), 0) == count("insert_product")
    assert by.get(("orders", "INSERT"), 0) == count("insert_order")
    assert by.get(("products", "DELETE"), 0) == rows("delete_product")
    assert by.get(("orders", "DELETE"), 0) == rows("delete_order")
    patched = ok.where(F.col("kind") == "update_product").join(
        ok.where(F.col("kind") == "delete_product").select("row_key"), "row_key", "left_anti")
    assert by.get(("products", "UPDATE"), 0) == patched.select("row_key").distinct().count()
    deleted = ok.where(F.col("kind") == "delete_order").select(F.col("row_key").alias("order_id")).distinct()
    items = stored.items.join(deleted, "order_id", "left_semi").count()
    assert by.get(("order_items", "DELETE"), 0) == items
    rejected_keys = assessed.where(F.col("reason").isNotNull() & (F.col("kind") == "delete_product")).select("row_key")
    assert entries.join(rejected_keys.withColumnRenamed("row_key", "row_id"), "row_id", "left_semi").where(
        "operation = 'DELETE' AND table_name = 'products'").count() == 0
