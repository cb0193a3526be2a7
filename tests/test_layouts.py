"""Layouts: write, scan per layout, registry reads and the validated load job."""

import pytest
from pyspark.sql import functions as F
from tenantspark.plans import layouts as layout_jobs
from tenantspark.session import prepare
from tenantspark.sources.tables import read_table
from tests.oracle import assert_same


def test_load_tenant_layouts_matches_sql(spark, sf_mid):
    assert_same(layout_jobs.load_tenant_layouts(spark, sf_mid), sf_mid, layout_jobs.LOAD_TENANT_LAYOUTS_SQL)


def test_negative_order_totals_are_quarantined(spark, sf_small):
    tenants = read_table(spark, sf_small, "tenants")
    orders = read_table(spark, sf_small, "shop_orders").limit(3).withColumn("total_amount", F.lit(-1).cast("decimal(12,2)"))
    found = layout_jobs.validate_rows(orders, "shop_orders", tenants, {}).select("_violations").collect()
    assert len(found) == 3 and all(r[0] == ["rule:total_amount"] for r in found)


def test_listing_many_tenants_takes_few_tasks(spark, tmp_out):
    prepare(spark)
    spark.range(70).selectExpr("id", "id AS tenant_id").write.partitionBy("tenant_id").parquet(f"{tmp_out}/rows")
    context = spark.sparkContext
    context.setJobGroup("listing", "lists folders")
    assert spark.read.schema("id long, tenant_id long").parquet(f"{tmp_out}/rows").columns == ["id", "tenant_id"]
    context.setLocalProperty("spark.jobGroup.id", None)
    tracker = context.statusTracker()
    stages = [s for job in tracker.getJobIdsForGroup("listing") for s in tracker.getJobInfo(job).stageIds]
    assert stages and sum(tracker.getStageInfo(s).numTasks for s in stages) <= 4 * context.defaultParallelism
