"""Latency trend over benchmark runs against the full list of samples; the samples are made up."""

import random
from bisect import bisect_left, bisect_right

from tenantspark.plans import latency
from tenantspark.session import fresh_dir
from tenantspark.sources.tables import SCHEMAS


def close(value, samples, p):
    """Whether one of the value's ranks lies within the stated distance of the percentile's."""
    ordered, n = sorted(samples), len(samples)
    low, high = bisect_left(ordered, value) + 1, bisect_right(ordered, value)
    return low <= high and low - 0.01 * n - 1 <= p * n <= high + 0.01 * n + 1


def test_trend_over_stored_runs(spark):
    rng, root, store = random.Random(2), fresh_dir(spark, "runs"), fresh_dir(spark, "summaries")
    runs = {run: [(run, "select", rng.choice(["x", "y"]) if run != 5 else "x", 10, round(rng.expovariate(0.1), rng.choice([0, 3])),
                   rng.random() < 0.1, rng.random() > 0.1) for _ in range(size)] for run, size in {1: 9000, 2: 40, 5: 7000, 9: 12000}.items()}
    for batch in ((1, 2), (5,), (), (9,)):
        new = [r for run in batch for r in runs[run]]
        spark.createDataFrame(new, SCHEMAS["latency_samples"]).write.mode("append").parquet(f"{root}/latency_samples.parquet")
        trend = latency.latency_run_trend(spark, root, store)
    kept = [r for rows in runs.values() for r in rows if r[6] and not r[5]]
    rows = trend.collect()
    assert len(rows) == len({(r[0], r[2]) for r in kept}) == 7
    for row in rows:
        group = [r for r in kept if r[2] == row["model"]]
        own, earlier = [r[4] for r in group if r[0] == row["run_id"]], [r[4] for r in group if r[0] < row["run_id"]]
        assert (row["samples"], row["earlier_samples"]) == (len(own), len(earlier))
        for name, p in (("p50_ms", 0.5), ("p95_ms", 0.95), ("p99_ms", 0.99)):
            assert close(row[name], own, p)
            assert close(row[f"earlier_{name}"], earlier, p) if earlier else row[f"earlier_{name}"] is None
