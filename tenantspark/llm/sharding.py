"""Shards of near-equal bytes by Karmarkar-Karp differencing over groups of equal texts.

A partial partition is one total per shard. Differencing takes the two partial
partitions with the largest spreads and adds them in opposite order, largest
onto smallest, until one is left. Groups are dealt into blocks that tasks reduce
side by side. The blocks' own partial partitions, a few numbers each, are combined
the same way, in as many levels as it takes, so no task's work grows with the corpus.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantspark.llm.tables import number_within, stored

SHARDS = 24
#: Bytes that a row takes besides its text.
ROW_BYTES = 8
BLOCK_GROUPS = 20_000
#: Blocks whose partial partitions one task combines.
BLOCKS_TOGETHER = 4096


def difference(partials: np.ndarray) -> np.ndarray:
    """Final shard of every entry of ``partials``, one partial partition per row."""
    n, shards = partials.shape
    order = np.argsort(partials, axis=1, kind="stable")
    totals = dict(enumerate(np.take_along_axis(partials, order, axis=1)))
    heap = [(int(t[0] - t[-1]), i) for i, t in totals.items()]
    heapq.heapify(heap)
    merges = []
    while len(heap) > 1:
        (_, a), (_, b) = heapq.heappop(heap), heapq.heappop(heap)
        both = totals.pop(a) + totals.pop(b)[::-1]
        by_size = np.argsort(both, kind="stable")
        new = n + len(merges)
        totals[new] = both = both[by_size]
        merges.append((a, b, by_size))
        heapq.heappush(heap, (int(both[0] - both[-1]), new))
    place = {n + len(merges) - 1 if merges else 0: np.arange(shards)}
    for new in range(len(merges) - 1, -1, -1):
        a, b, by_size = merges[new]
        final = place.pop(n + new)
        place[a], place[b] = np.empty(shards, dtype=int), np.empty(shards, dtype=int)
        place[a][by_size] = final
        place[b][shards - 1 - by_size] = final
    out = np.empty_like(order)
    for i in range(n):
        out[i][order[i]] = place[i]
    return out


def _assign_block(groups: pd.DataFrame, shards: int) -> pd.DataFrame:
    groups = groups.sort_values(["bytes", "text_key"], ignore_index=True)
    partials = np.zeros((len(groups), shards), dtype=np.int64)
    partials[:, 0] = groups["bytes"]
    return pd.DataFrame({"text_key": groups["text_key"], "block": groups["block"],
                         "part": difference(partials)[:, 0].astype("int32"), "bytes": groups["bytes"]})


def _combine_blocks(totals: pd.DataFrame, shards: int) -> pd.DataFrame:
    totals = totals.sort_values(["block", "part"], ignore_index=True)
    names, block = np.unique(totals["block"], return_inverse=True)
    partials = np.zeros((len(names), shards), dtype=np.int64)
    partials[block, totals["part"]] = totals["bytes"]
    totals["into"] = difference(partials)[block, totals["part"]].astype("int32")
    return totals[["above", "into", "block", "part", "bytes"]]


def _final_shards(totals: DataFrame, blocks: int, shards: int) -> DataFrame:
    """The shard that each block's part ends in, from the parts' bytes; blocks are numbered from 0."""
    joined = stored(totals.withColumn("above", F.floor(F.col("block") / BLOCKS_TOGETHER).cast("int")).groupBy("above").applyInPandas(
        lambda t: _combine_blocks(t, shards), "above int, into int, block int, part int, bytes long"), "shard-blocks")
    above = -(-blocks // BLOCKS_TOGETHER)
    if above == 1:
        return joined.select("block", "part", F.col("into").alias("shard"))
    parts = joined.groupBy(F.col("above").alias("block"), F.col("into").alias("part")).agg(F.sum("bytes").alias("bytes"))
    final = _final_shards(parts, above, shards).withColumnsRenamed({"block": "above", "part": "into"})
    return joined.join(final, ["above", "into"]).select("block", "part", "shard")


def shard_by_bytes(documents: DataFrame, shards: int = SHARDS) -> DataFrame:
    """doc_id, size, text_crc32, shard (from 0) and slot (gapless from 0 in each shard) per document.

    Rows with equal texts share a shard. A null text has no bytes and groups with
    the empty text; a row's size is its text's UTF-8 bytes plus 8. Rows that repeat
    a doc_id each get their own slot. Other columns are not read.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = stored(documents.select(
        "doc_id", (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.unhex(F.sha2(text, 256)).alias("text_key"),
        F.monotonically_increasing_id().alias("row")), "shard-rows")
    groups = rows.groupBy("text_key").agg(F.sum("size").alias("bytes"))
    blocks = 1 + rows.count() // BLOCK_GROUPS
    dealt = groups.withColumn("block", F.pmod(F.xxhash64("text_key"), F.lit(blocks)).cast("int"))
    assigned = stored(dealt.groupBy("block").applyInPandas(
        lambda block: _assign_block(block, shards), "text_key binary, block int, part int, bytes long"),
        "shard-groups")
    places = _final_shards(assigned.groupBy("block", "part").agg(F.sum("bytes").alias("bytes")), blocks, shards)
    placed = rows.join(assigned.join(places, ["block", "part"]).select("text_key", "shard"), "text_key").drop("text_key")
    return number_within(stored(placed, "shard-placed"), "shard", ["row"], "slot").drop("row")


def byte_balanced_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents in 24 shards of near-equal bytes, equal texts together."""
    placed = shard_by_bytes(spark.read.parquet(f"{root}/documents.parquet"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
