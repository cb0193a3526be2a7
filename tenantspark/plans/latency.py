"""Latency statistics jobs over the ``latency_samples`` table under ``root``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tenantspark.operators import latency as ops
from tenantspark.session import add_part, fresh_dir, prepare, read_parts
from tenantspark.sources.exports import write_csv
from tenantspark.sources.tables import read_table

import pyspark.sql.functions as F
import pyspark.sql.types as T


def _samples(spark: SparkSession, root: str) -> DataFrame:
    return read_table(prepare(spark), root, "latency_samples")


def duration_stats(spark: SparkSession, root: str) -> DataFrame:
    """Count, median, p95, min and max of latency per operation, to one place."""
    return ops.duration_stats(_samples(spark, root))


DURATION_STATS_SQL = """
SELECT operation, count(*) AS n, round(quantile_cont(latency_ms, 0.5), 1) AS median,
       round(quantile_cont(latency_ms, 0.95), 1) AS p95, round(min(latency_ms), 1) AS min,
       round(max(latency_ms), 1) AS max
FROM latency_samples GROUP BY operation
"""


def latency_summary(spark: SparkSession, root: str) -> DataFrame:
    """p50, p95, p99 and throughput of successful uncached samples per group."""
    return ops.latency_summary(_samples(spark, root))


LATENCY_SUMMARY_SQL = """
SELECT model, tenant_count, operation,
       round(quantile_cont(latency_ms, 0.5), 2) AS p50_ms,
       round(quantile_cont(latency_ms, 0.95), 2) AS p95_ms,
       round(quantile_cont(latency_ms, 0.99), 2) AS p99_ms,
       CASE WHEN sum(latency_ms) = 0 THEN NULL ELSE round(count(*) / (sum(latency_ms) / 1000.0), 1) END AS throughput
FROM latency_samples WHERE success AND NOT cached
GROUP BY model, tenant_count, operation
"""


def cache_speedup(spark: SparkSession, root: str) -> DataFrame:
    """Ratio of uncached to cached median latency per group."""
    return ops.cache_speedup(_samples(spark, root))


CACHE_SPEEDUP_SQL = """
WITH m AS (
  SELECT model, tenant_count, operation,
         quantile_cont(latency_ms, 0.5) FILTER (WHERE cached) AS c,
         quantile_cont(latency_ms, 0.5) FILTER (WHERE NOT cached) AS u
  FROM latency_samples WHERE success GROUP BY model, tenant_count, operation)
SELECT model, tenant_count, operation, coalesce(c, 0.0) AS cached_p50, u AS uncached_p50,
       CASE WHEN c IS NULL OR c = 0 THEN 1.0 ELSE u / c END AS speedup
FROM m
"""


def latency_rank_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per model, rank-picked percentiles with mean, min, max and queries per second."""
    return ops.latency_rank_summary(_samples(spark, root))


LATENCY_RANK_SUMMARY_SQL = """
WITH s AS (
  SELECT model, latency_ms, row_number() OVER (PARTITION BY model ORDER BY latency_ms) - 1 AS i,
         count(*) OVER (PARTITION BY model) AS n
  FROM latency_samples WHERE success)
SELECT model, max(n) AS n,
       round(max(latency_ms) FILTER (WHERE i = CAST(floor(0.5 * n) AS BIGINT)), 3) AS p50,
       round(max(latency_ms) FILTER (WHERE i = greatest(CAST(floor(0.95 * n) AS BIGINT) - 1, 0)), 3) AS p95,
       round(max(latency_ms) FILTER (WHERE i = least(CAST(floor(0.99 * n) AS BIGINT), n - 1)), 3) AS p99,
       round(avg(latency_ms), 3) AS mean, round(min(latency_ms), 3) AS min, round(max(latency_ms), 3) AS max,
       CASE WHEN avg(latency_ms) = 0 THEN NULL ELSE round(1000 / avg(latency_ms), 1) END AS qps
FROM s GROUP BY model
"""


def latency_matrix(spark: SparkSession, root: str, metric: str = "p50_ms") -> DataFrame:
    """A summary metric by model and tenant count against operation, 0 where missing."""
    samples = _samples(spark, root)
    return ops.latency_matrix(ops.latency_summary(samples), samples, metric)


LATENCY_MATRIX_SQL = f"""
WITH s AS ({LATENCY_SUMMARY_SQL}),
g AS (SELECT DISTINCT model, tenant_count FROM latency_samples)
SELECT g.model, g.tenant_count,
  coalesce(max(s.p50_ms) FILTER (WHERE s.operation = 'select_orders'), 0.0) AS select_orders,
  coalesce(max(s.p50_ms) FILTER (WHERE s.operation = 'select_products'), 0.0) AS select_products,
  coalesce(max(s.p50_ms) FILTER (WHERE s.operation = 'count_orders'), 0.0) AS count_orders,
  coalesce(max(s.p50_ms) FILTER (WHERE s.operation = 'filter_by_status'), 0.0) AS filter_by_status
FROM g LEFT JOIN s ON s.model = g.model AND s.tenant_count = g.tenant_count
GROUP BY g.model, g.tenant_count
"""


def best_model(spark: SparkSession, root: str) -> DataFrame:
    """The model with the lowest p50 and the one with the highest throughput."""
    return ops.best_model(ops.latency_summary(_samples(spark, root)))


BEST_MODEL_SQL = f"""
WITH s AS ({LATENCY_SUMMARY_SQL})
SELECT (SELECT model FROM s WHERE p50_ms IS NOT NULL ORDER BY p50_ms, model LIMIT 1) AS fastest_model,
       (SELECT model FROM s WHERE throughput IS NOT NULL ORDER BY throughput DESC, model LIMIT 1) AS top_throughput_model
"""


def approx_latency_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate p50, p95, p99 of successful uncached latency per group."""
    return ops.approx_latency_percentiles(_samples(spark, root))


SUMMARY_SCHEMA = T.StructType([
    T.StructField("model", T.StringType()), T.StructField("tenant_count", T.IntegerType()),
    T.StructField("operation", T.StringType())] + [
    T.StructField(c, T.DoubleType()) for c in ops.SUMMARY_COLUMNS[3:]])


def export_latency_summary(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Write the ten-field latency summary as one CSV file with a header; return what was written."""
    path = path or fresh_dir(spark, "latency-summary") + "/csv"
    summary = ops.latency_export_summary(_samples(spark, root))
    write_csv(summary, path, single_file=True)
    return spark.read.schema(SUMMARY_SCHEMA).option("header", True).csv(path)


EXPORT_LATENCY_SUMMARY_SQL = """
WITH u AS (
  SELECT model, tenant_count, operation,
         round(quantile_cont(latency_ms, 0.5), 2) AS p50_ms,
         round(quantile_cont(latency_ms, 0.95), 2) AS p95_ms,
         round(quantile_cont(latency_ms, 0.99), 2) AS p99_ms,
         CASE WHEN sum(latency_ms) = 0 THEN NULL ELSE round(count(*) / (sum(latency_ms) / 1000.0), 1) END AS throughput,
         quantile_cont(latency_ms, 0.5) AS uncached_p50
  FROM latency_samples WHERE success AND NOT cached GROUP BY model, tenant_count, operation),
c AS (
  SELECT model, tenant_count, operation, quantile_cont(latency_ms, 0.5) AS cached_p50
  FROM latency_samples WHERE success AND cached GROUP BY model, tenant_count, operation)
SELECT u.model, u.tenant_count, u.operation, p50_ms, p95_ms, p99_ms, throughput,
       coalesce(c.cached_p50, 0.0) AS cached_p50, uncached_p50,
       CASE WHEN coalesce(c.cached_p50, 0.0) = 0 THEN 1.0 ELSE uncached_p50 / c.cached_p50 END AS cache_speedup
FROM u LEFT JOIN c USING (model, tenant_count, operation)
"""


RUN_SKETCHES = "run_id bigint, model string, tenant_count int, operation string, samples bigint, sketch binary"


def latency_run_trend(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Compare each benchmark run's latencies with those of all runs before it.

    ``store`` keeps one small summary per run and group. Only samples of runs after the last stored one
    are read, so a run has to be complete when this job first sees it.
    """
    store = store or fresh_dir(spark, "latency-runs")
    samples = _samples(spark, root)
    last = read_parts(spark, store, RUN_SKETCHES).agg(F.max("run_id")).first()[0]
    add_part(ops.run_sketches(samples if last is None else samples.where(F.col("run_id") > last)), store)
    return ops.run_trend(read_parts(spark, store, RUN_SKETCHES))
