"""Latency statistics against DuckDB, exact order statistics against NumPy, approximate bounds."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tenantspark.operators import quantiles
from tenantspark.plans import latency
from tests.oracle import assert_same

NAMES = ["duration_stats", "latency_summary", "cache_speedup", "latency_rank_summary",
         "latency_matrix", "best_model", "export_latency_summary"]


@pytest.mark.parametrize("name", NAMES)
def test_matches_sql(spark, sf_mid, name):
    df = getattr(latency, name)(spark, sf_mid)
    assert_same(df, sf_mid, getattr(latency, name.upper() + "_SQL"))


def test_percentiles_match_numpy_with_ties_and_one_hot_group(spark):
    rng = np.random.default_rng(7)
    rows = []
    # One group holds most rows, with many repeated values; others are tiny or single.
    for v in np.round(rng.exponential(20, 5000), 1):
        rows.append(("hot", float(v)))
    rows += [("hot", 0.0)] * 700 + [("one", 3.5), ("two", 1.0), ("two", 2.0)]
    rows += [("nulls", None), ("nulls", 4.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r["g"]: r for r in quantiles.percentiles(df, ["g"], "v", {"p50": .5, "p95": .95, "p99": .99}).collect()}
    for g in ("hot", "one", "two", "nulls"):
        vals = np.array([v for k, v in rows if k == g and v is not None])
        assert got[g]["n"] == len(vals)
        for nm, p in (("p50", .5), ("p95", .95), ("p99", .99)):
            assert got[g][nm] == pytest.approx(float(np.percentile(vals, p * 100)), abs=1e-9)


def test_approx_percentiles_within_rank_bound(spark, sf_mid):
    samples = spark.read.parquet(f"{sf_mid}/latency_samples.parquet")
    approx = {(r[0], r[1], r[2]): r for r in latency.approx_latency_percentiles(spark, sf_mid).collect()}
    ok = samples.where(F.col("success") & ~F.col("cached")).select(
        "model", "tenant_count", "operation", "latency_ms").collect()
    groups = {}
    for r in ok:
        groups.setdefault((r[0], r[1], r[2]), []).append(r[3])
    assert set(groups) == set(approx)
    for key, vals in groups.items():
        vals = sorted(vals)
        n = len(vals)
        for i, p in enumerate((.5, .95, .99)):
            v = approx[key][3 + i]
            lo = sum(1 for x in vals if x < v)
            hi = sum(1 for x in vals if x <= v) - 1
            target = p * n
            assert v in vals
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1
