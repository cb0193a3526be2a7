"""Keyed loads: insert-or-ignore and upsert as joins over whole batches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def insert_ignore(target: DataFrame, rows: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """``ON CONFLICT DO NOTHING``: stored rows win, then the first batch row per key in ``order``.

    The first row per key is picked with an aggregation (``min_by``), which is
    combined on every task before the shuffle, so a key repeated by a large part
    of the batch does not land whole in one task. Loading the result again
    with the same batch adds nothing.
    """
    key = list(key)
    cols = [c for c in target.columns]
    rank = F.struct(*[F.col(c) for c in order])
    firsts = rows.groupBy(*key).agg(F.min_by(F.struct(*[F.col(c) for c in cols if c not in key]), rank).alias("_r"))
    fresh = firsts.join(target.select(*key), key, "left_anti").select(*key, "_r.*")
    return target.unionByName(fresh.select(*cols))


def upsert(target: DataFrame, rows: DataFrame, key: Sequence[str], update_cols: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """``ON CONFLICT DO UPDATE``: on a key match only ``update_cols`` change; new keys are inserted.

    A key repeated inside the batch is ambiguous, so all its rows are rejected.
    Returns (new table, rejected batch rows).
    """
    key = list(key)
    counts = rows.groupBy(*key).agg(F.count(F.lit(1)).alias("_n"))
    marked = rows.join(counts, key)
    rejected = marked.where(F.col("_n") > 1).drop("_n")
    good = marked.where(F.col("_n") == 1).drop("_n")
    in_target = target.withColumn("_t", F.lit(True)).alias("t")
    in_batch = good.withColumn("_b", F.lit(True)).alias("b")
    joined = in_target.join(in_batch, key, "full_outer")
    cols = []
    for c in target.columns:
        from_batch = F.col(f"b.{c}") if c in rows.columns else F.lit(None)
        if c in key:
            cols.append(F.col(c))
        elif c in update_cols:
            cols.append(F.when(F.col("b._b").isNotNull(), from_batch).otherwise(F.col(f"t.{c}")).alias(c))
        else:
            cols.append(F.when(F.col("t._t").isNotNull(), F.col(f"t.{c}")).otherwise(from_batch).alias(c))
    return joined.select(*cols), rejected
