"""Exact order statistics and interpolated percentiles per group, without holding a group in one task.

Spark's exact ``percentile`` aggregate keeps every distinct value of a group in
one task's memory, which fails when one group holds a third of all rows. Here
values are first counted per distinct value, then range-partitioned by
(group, value): a large group spreads over many partitions. Each partition
computes running counts, and partition totals give each partition's offset inside
its group. The totals also tell which partition holds a wanted 0-based rank, so the
value is found by a join on partition and group.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tenantspark.session import checkpoint_root


def _partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _distribution(values: DataFrame, keys: Sequence[str], value: str) -> tuple[DataFrame, DataFrame]:
    """(counted, totals): each distinct (group, value) with its count ``_c`` and the running count ``_cum``
    inside its partition ``_pid``, and per partition and group how many values it holds (``_pt``),
    lie in partitions before it (``_off``) and make up the whole group (``n``)."""
    keys = list(keys)
    checkpoint_root(values.sparkSession)
    # Checkpointed: the totals and the running counts must see the same partitions.
    counted = values.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(
        F.count(F.lit(1)).alias("_c"))
    ranged = (counted.repartitionByRange(_partitions(values), *[F.col(k) for k in keys], F.col(value))
                     .withColumn("_pid", F.spark_partition_id()).checkpoint(eager=True))
    local = ranged.withColumn("_cum", F.sum("_c").over(
        Window.partitionBy("_pid", *keys).orderBy(value)
              .rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    group = Window.partitionBy(*keys)
    totals = ranged.groupBy("_pid", *keys).agg(F.sum("_c").alias("_pt")).withColumns({
        "_off": F.coalesce(F.sum("_pt").over(group.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
        "n": F.sum("_pt").over(group)})
    return local, totals


def _same_place(local: DataFrame, other: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, Column]:
    """``local`` with renamed keys, and the condition that its rows lie in a row of ``other``'s partition and
    group. Large groups span many partitions, so this join never gathers one; null keys match."""
    renamed = local.withColumnsRenamed({"_pid": "_p"} | {k: f"_k{i}" for i, k in enumerate(keys)})
    same = renamed["_p"] == other["_pid"]
    for i, k in enumerate(keys):
        same = same & renamed[f"_k{i}"].eqNullSafe(other[k])
    return renamed, same


def rank_intervals(values: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Each distinct (group, value) with the rank interval ``[_start, _end)`` it covers
    in the group's ascending order (ranks are 0-based, repeated values share an interval)."""
    local, totals = _distribution(values, keys, value)
    local, same = _same_place(local, totals, keys)
    end = F.col("_off") + F.col("_cum")
    return totals.join(local, same).select(*keys, value, "_c", (end - F.col("_c")).alias("_start"), end.alias("_end"))


def pick_ranks(values: DataFrame, keys: Sequence[str], value: str,
               rank_of: Mapping[str, Column]) -> DataFrame:
    """Group size ``n`` plus one column per named rank (a function of column ``n``) with the value at that rank.

    The totals tell which partition holds each wanted rank, so only that partition's values are searched.
    """
    keys = list(keys)
    local, totals = _distribution(values, keys, value)
    slots = F.array(*[F.struct(F.lit(i).alias("slot"), rank.cast("long").alias("rank")) for i, rank in enumerate(rank_of.values())])
    wanted = totals.select("_pid", *keys, "n", "_off", "_pt", F.explode(slots).alias("_s")).where(
        "_s.rank >= _off AND _s.rank < _off + _pt").select("_pid", *keys, "n", "_s.slot", (F.col("_s.rank") - F.col("_off")).alias("_at"))
    local, same = _same_place(local.withColumnRenamed(value, "_value"), wanted, keys)
    found = wanted.join(local, same & (F.col("_at") < F.col("_cum")) & (F.col("_at") >= F.col("_cum") - F.col("_c")))
    return found.groupBy(*keys).agg(F.max("n").alias("n"), *[
        F.max(F.when(F.col("slot") == i, F.col("_value"))).alias(nm) for i, nm in enumerate(rank_of)])


def percentiles(values: DataFrame, keys: Sequence[str], value: str,
                probs: Mapping[str, float]) -> DataFrame:
    """Linearly interpolated percentiles at position p x (n - 1), as NumPy's default.

    Returns the keys, ``n`` and one column per named probability.
    """
    rank_of: dict[str, Column] = {}
    for nm, p in probs.items():
        pos = F.lit(float(p)) * (F.col("n") - 1)
        rank_of[f"_{nm}_lo"] = F.floor(pos)
        rank_of[f"_{nm}_hi"] = F.ceil(pos)
    picked = pick_ranks(values, keys, value, rank_of)
    cols = [*keys, "n"]
    for nm, p in probs.items():
        frac = F.lit(float(p)) * (F.col("n") - 1) - F.floor(F.lit(float(p)) * (F.col("n") - 1))
        lo, hi = F.col(f"_{nm}_lo"), F.col(f"_{nm}_hi")
        cols.append((lo + (hi - lo) * frac).alias(nm))
    return picked.select(*cols)
