"""Latency statistics over benchmark samples: summaries, rank-picked percentiles,
cache speed-up, a metric matrix and the best model.

Exact percentiles come from :mod:`tenantspark.operators.quantiles`, which never
gathers a whole group in one task; approximate ones use Spark's
``percentile_approx`` with a stated rank-error bound.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from tenantspark.operators.quantiles import percentiles, pick_ranks

GROUP = ["model", "tenant_count", "operation"]
OPERATIONS = ("select_orders", "select_products", "count_orders", "filter_by_status")
SUMMARY_COLUMNS = ["model", "tenant_count", "operation", "p50_ms", "p95_ms", "p99_ms", "throughput",
                   "cached_p50", "uncached_p50", "cache_speedup"]


def duration_stats(samples: DataFrame, by: Sequence[str] = ("operation",),
                   value: str = "latency_ms") -> DataFrame:
    """Count, median, interpolated p95, min and max per group, rounded half up to 1 place."""
    keys = list(by)
    pct = percentiles(samples, keys, value, {"median": 0.5, "p95": 0.95})
    ext = samples.groupBy(*keys).agg(F.min(value).alias("min"), F.max(value).alias("max"))
    out = pct.join(ext, keys)
    return out.select(*keys, "n", *[F.round(c, 1).alias(c) for c in ("median", "p95", "min", "max")])


def _throughput(n, total_ms):
    return F.when(total_ms == 0, F.lit(None).cast("double")).otherwise(n / (total_ms / 1000.0))


def latency_summary(samples: DataFrame) -> DataFrame:
    """p50, p95, p99 (2 places) and throughput (1 place) of successful uncached samples per group."""
    ok = samples.where(F.col("success") & ~F.col("cached"))
    pct = percentiles(ok, GROUP, "latency_ms", {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99})
    tot = ok.groupBy(*GROUP).agg(F.sum("latency_ms").alias("_sum"))
    out = pct.join(tot, GROUP)
    return out.select(*GROUP, *[F.round(c, 2).alias(c) for c in ("p50_ms", "p95_ms", "p99_ms")],
                      F.round(_throughput(F.col("n"), F.col("_sum")), 1).alias("throughput"))


def cache_medians(samples: DataFrame) -> DataFrame:
    """Interpolated medians of cached and uncached successful samples per group.

    Groups are all with a successful sample; a side without samples has a null median.
    """
    ok = samples.where(F.col("success")).withColumn("_side", F.col("cached").cast("int"))
    med = percentiles(ok, [*GROUP, "_side"], "latency_ms", {"p50": 0.5})
    wide = med.groupBy(*GROUP).agg(
        F.max(F.when(F.col("_side") == 1, F.col("p50"))).alias("cached_p50"),
        F.max(F.when(F.col("_side") == 0, F.col("p50"))).alias("uncached_p50"))
    return wide


def _speedup(uncached, cached):
    return F.when(cached.isNull() | (cached == 0), F.lit(1.0)).otherwise(uncached / cached)


def cache_speedup(samples: DataFrame) -> DataFrame:
    """Uncached over cached median per group; 1 when there is no cached sample or its median is 0."""
    wide = cache_medians(samples)
    return wide.select(*GROUP, F.coalesce("cached_p50", F.lit(0.0)).alias("cached_p50"),
                       "uncached_p50",
                       _speedup(F.col("uncached_p50"), F.col("cached_p50")).alias("speedup"))


def latency_export_summary(samples: DataFrame) -> DataFrame:
    """The ten-field summary: latency_summary plus cached and uncached medians and speed-up,
    for groups with at least one successful uncached sample."""
    summ = latency_summary(samples)
    med = cache_medians(samples)
    out = summ.join(med, GROUP, "left")
    cached = F.coalesce("cached_p50", F.lit(0.0))
    return out.select(*GROUP, "p50_ms", "p95_ms", "p99_ms", "throughput",
                      cached.alias("cached_p50"), "uncached_p50",
                      _speedup(F.col("uncached_p50"), cached).alias("cache_speedup"))


def latency_rank_summary(samples: DataFrame) -> DataFrame:
    """Per model, values at sorted positions int(.5n), int(.95n)-1 and min(int(.99n), n-1),
    with mean, min, max (3 places) and 1000 / mean as queries per second (1 place)."""
    ok = samples.where(F.col("success"))
    n = F.col("n")
    picked = pick_ranks(ok, ["model"], "latency_ms", {
        "p50": (F.lit(0.5) * n).cast("long"),
        "p95": F.greatest((F.lit(0.95) * n).cast("long") - 1, F.lit(0).cast("long")),
        "p99": F.least((F.lit(0.99) * n).cast("long"), n - 1),
    })
    ext = ok.groupBy("model").agg(F.avg("latency_ms").alias("mean"), F.min("latency_ms").alias("min"),
                                  F.max("latency_ms").alias("max"))
    out = picked.join(ext, "model")
    qps = F.when(F.col("mean") == 0, F.lit(None).cast("double")).otherwise(1000.0 / F.col("mean"))
    return out.select("model", "n", *[F.round(c, 3).alias(c) for c in ("p50", "p95", "p99", "mean", "min", "max")],
                      F.round(qps, 1).alias("qps"))


def latency_matrix(summary: DataFrame, samples: DataFrame, metric: str = "p50_ms") -> DataFrame:
    """One row per model and tenant count seen in the samples, one column per operation
    holding the summary metric, 0 where the cell has no summary."""
    cells = summary.groupBy("model", "tenant_count").pivot("operation", list(OPERATIONS)).agg(
        F.first(metric))
    grid = samples.select("model", "tenant_count").distinct()
    out = grid.join(cells, ["model", "tenant_count"], "left")
    return out.select("model", "tenant_count",
                      *[F.coalesce(F.col(op).cast(T.DoubleType()), F.lit(0.0)).alias(op) for op in OPERATIONS])


def best_model(summary: DataFrame) -> DataFrame:
    """The model with the lowest p50 and the one with the highest throughput (ties: first model)."""
    fast = summary.where(F.col("p50_ms").isNotNull()).agg(
        F.min(F.struct("p50_ms", "model")).alias("_f"))
    top = summary.where(F.col("throughput").isNotNull()).agg(
        F.min(F.struct((-F.col("throughput")).alias("t"), F.col("model"))).alias("_t"))
    both = fast.unionByName(top, allowMissingColumns=True).agg(
        F.max(F.col("_f.model")).alias("fastest_model"), F.max(F.col("_t.model")).alias("top_throughput_model"))
    return both


def approx_latency_percentiles(samples: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p95, p99 of successful uncached samples per group.

    ``percentile_approx`` keeps a bounded summary per group (partial aggregation
    on every task), and each result is a sample value whose rank is within
    n / accuracy of the exact rank.
    """
    ok = samples.where(F.col("success") & ~F.col("cached"))
    q = ok.groupBy(*GROUP).agg(F.percentile_approx("latency_ms", [0.5, 0.95, 0.99], accuracy).alias("_q"))
    return q.select(*GROUP, F.col("_q")[0].alias("p50_ms"), F.col("_q")[1].alias("p95_ms"),
                    F.col("_q")[2].alias("p99_ms"))


# Size of a run's latency sketch. Ranks are off by about 0.25% of the samples, merged or not; a sketch
# takes some 30 KB however many samples it stands for, and keeps all of up to this many.
SKETCH_SIZE = 2000


def run_sketches(samples: DataFrame) -> DataFrame:
    """One mergeable summary of the successful uncached latencies per run and group."""
    return samples.where("success AND NOT cached AND latency_ms IS NOT NULL").groupBy("run_id", *GROUP).agg(
        F.count("latency_ms").alias("samples"), F.kll_sketch_agg_double("latency_ms", SKETCH_SIZE).alias("sketch"))


def run_trend(sketches: DataFrame) -> DataFrame:
    """Each run's latency percentiles beside those of all runs before it taken together.

    Percentiles are latencies that occurred, with the rank error of the sketches; counts are exact.
    """
    before = Window.partitionBy(*GROUP).orderBy("run_id").rowsBetween(Window.unboundedPreceding, -1)
    both = sketches.withColumns({"earlier_samples": F.coalesce(F.sum("samples").over(before), F.lit(0)),
                                 "earlier": F.kll_merge_agg_double("sketch", SKETCH_SIZE).over(before)})
    at = lambda sketch, p: F.kll_sketch_get_quantile_double(sketch, F.lit(p))
    named = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}
    return both.select(
        "run_id", *GROUP, "samples", *[at("sketch", p).alias(name) for name, p in named.items()], "earlier_samples",
        *[F.when(F.col("earlier_samples") > 0, at("earlier", p)).alias(f"earlier_{name}") for name, p in named.items()])
