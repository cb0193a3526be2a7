"""Best-fit packing of token sequences by linear grouping.

Lengths are whole numbers up to the sequence length, so the packing problem is
its histogram, whose size does not grow with the corpus. Long pieces are put in
groups of equal cardinality and rounded up to their group's longest; a linear
programme over the few rounded sizes picks the best configurations; the actual
lengths take the rounded slots; what is left, and all short pieces, go best-fit
into the remaining gaps. Spark counts the histogram and deals every piece its
place from the plan.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantspark.llm.tables import number_within, stored, texts_of
from tenantspark.llm.tokens import encoder, read_definition

SEQUENCE_TOKENS = 2048
END_ID = 0
#: Numbers of groups tried; the plan with the fewest sequences is taken.
GROUPS = (8, 16, 32)
#: Pieces under this share of a sequence fill gaps instead of being grouped.
SHORT_SHARE = 1 / 8


@dataclass
class Run:
    """``count`` sequences with the same contents: (length, pieces of that length)."""
    count: int
    free: int
    contents: dict[int, int] = field(default_factory=dict)


def _best_configuration(sizes: np.ndarray, worth: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """The most valuable multiset of sizes within the capacity (unbounded knapsack)."""
    value, last = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    for room in range(int(sizes.min()), capacity + 1):
        fits = np.flatnonzero(sizes <= room)
        gains = value[room - sizes[fits]] + worth[fits]
        best = int(np.argmax(gains))
        value[room], last[room] = value[room - 1], -2
        if gains.size and gains[best] > value[room] + 1e-12:
            value[room], last[room] = gains[best], fits[best]
    chosen, room = np.zeros(len(sizes), dtype=int), capacity
    while room > 0 and last[room] != -1:
        if last[room] == -2:
            room -= 1
        else:
            chosen[last[room]] += 1
            room -= int(sizes[last[room]])
    return float(value[capacity]), chosen


def configurations(sizes: np.ndarray, demand: np.ndarray, capacity: int) -> list[tuple[int, list[int]]]:
    """How often to use which configuration: the linear programme's optimum, rounded down."""
    basis = np.diag(capacity // sizes).astype(float)
    for _ in range(60 * len(sizes)):
        worth = np.linalg.solve(basis.T, np.ones(len(sizes)))
        value, column = _best_configuration(sizes, np.maximum(worth, 0), capacity)
        if value <= 1 + 1e-7:
            break
        uses, step = np.linalg.solve(basis, demand), np.linalg.solve(basis, column.astype(float))
        ratio = np.where(step > 1e-9, uses / np.where(step > 1e-9, step, 1), np.inf)
        basis[:, int(np.argmin(ratio))] = column
    uses = np.maximum(np.linalg.solve(basis, demand), 0)
    return [(int(u + 1e-9), basis[:, i].astype(int).tolist()) for i, u in enumerate(uses) if u >= 1]


def _substitute(pools: list[list[list[int]]], times: int, slots: list[int], capacity: int) -> Iterator[Run]:
    """Sequences of one configuration with actual lengths, the longest of each group first."""
    while times:
        alike, contents = times, {}
        for group, slot in enumerate(slots):
            pool = pools[group]
            if slot and pool:
                alike = min(alike, max(1, pool[-1][1] // slot))
        for group, slot in enumerate(slots):
            wanted = slot
            while wanted and pools[group]:
                length, left = pools[group][-1]
                each = min(wanted, left // alike)
                if not each:
                    break
                contents[length] = contents.get(length, 0) + each
                pools[group][-1][1] -= each * alike
                wanted -= each
                if not pools[group][-1][1]:
                    pools[group].pop()
        if not contents:
            return
        yield Run(alike, capacity - sum(k * n for k, n in contents.items()), contents)
        times -= alike


def plan_sequences(histogram: dict[int, int], capacity: int = SEQUENCE_TOKENS, groups: int = 16) -> list[Run]:
    """Runs of alike sequences that hold exactly the pieces of ``histogram`` (length: count)."""
    left = {k: n for k, n in histogram.items() if n}
    runs = [Run(left.pop(capacity), 0, {capacity: 1})] if capacity in left else []
    long = sorted(k for k in left if k > capacity * SHORT_SHARE)
    if long:
        counts = np.array([left[k] for k in long])
        group = np.minimum((np.cumsum(counts) - 1) * groups // counts.sum(), groups - 1)
        names = np.unique(group)
        pools = [[[k, left[k]] for k, g in zip(long, group, strict=True) if g == name] for name in names]
        sizes = np.array([pool[-1][0] for pool in pools])
        demand = np.array([sum(n for _, n in pool) for pool in pools], dtype=float)
        for times, slots in configurations(sizes, demand, capacity):
            runs += _substitute(pools, times, slots, capacity)
        for k in long:
            left.pop(k)
        for pool in pools:
            left.update({k: n for k, n in pool if n})
    gaps: list[list[Run]] = [[] for _ in range(capacity + 1)]
    for run in runs:
        gaps[run.free].append(run)
    for length in sorted(left, reverse=True):
        count, room = left[length], length
        while count:
            while room < capacity and not gaps[room]:
                room += 1
            if room == capacity:
                each, run = capacity // length, Run(max(1, count // (capacity // length)), capacity)
                each = min(each, count)
            else:
                run = gaps[room].pop()
                each = min(room // length, count)
            used = min(run.count, count // each)
            if used < run.count:
                gaps[run.free].append(Run(run.count - used, run.free, dict(run.contents)))
            filled = Run(used, run.free - each * length, dict(run.contents))
            filled.contents[length] = filled.contents.get(length, 0) + each
            gaps[filled.free].append(filled)
            count -= used * each
            room = length
    return [run for gap in gaps for run in gap]


def best_plan(histogram: dict[int, int], capacity: int = SEQUENCE_TOKENS) -> list[Run]:
    plans = [plan_sequences(histogram, capacity, groups) for groups in GROUPS]
    return min(plans, key=lambda runs: sum(run.count for run in runs))


def _places(runs: list[Run]) -> Iterator[tuple[int, int, int, int, int, int]]:
    """(length, first rank, end rank, pieces in each sequence, first sequence, offset) for every run."""
    taken: dict[int, int] = {}
    sequence = 0
    for run in runs:
        offset = 0
        for length, each in run.contents.items():
            first = taken.get(length, 0)
            taken[length] = first + each * run.count
            yield length, first, taken[length], each, sequence, offset
            offset += length * each
        sequence += run.count


def cut_pieces(documents: DataFrame, tokenizer_file: str | None = None, capacity: int = SEQUENCE_TOKENS,
               end_id: int = END_ID) -> DataFrame:
    """doc_id, piece, start, length and ids_crc32 of each document's pieces.

    A document is its text's ids and ``end_id``; only one longer than ``capacity`` is cut.
    """
    definition = documents.sparkSession.sparkContext.broadcast(read_definition(tokenizer_file))
    id_type = documents.schema["doc_id"].dataType

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(definition.value).encode
        for batch in batches:
            rows, pieces, starts, lengths, sums = [], [], [], [], []
            for row, text in enumerate(batch.column("text")):
                ids = np.append(encode(text.as_py()), np.uint32(end_id)).astype("<u4")
                for piece, start in enumerate(range(0, len(ids), capacity)):
                    part = ids[start:start + capacity]
                    rows.append(row)
                    pieces.append(piece)
                    starts.append(start)
                    lengths.append(len(part))
                    sums.append(zlib.crc32(part.tobytes()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(rows, pa.int64())), pa.array(pieces, pa.int32()),
                 pa.array(starts, pa.int64()), pa.array(lengths, pa.int64()), pa.array(sums, pa.int64())],
                names=["doc_id", "piece", "start", "length", "ids_crc32"])

    return texts_of(documents, "doc_id", "text").mapInArrow(
        cut, f"doc_id {id_type.simpleString()}, piece int, start long, length long, ids_crc32 long")


def pack_documents(documents: DataFrame, tokenizer_file: str | None = None,
                   capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Every piece of every document with its sequence_id and gapless offset.

    A null or empty text is a piece of its end id alone. Rows that repeat a
    doc_id are packed each. An empty table gives an empty result; other columns
    are not read.
    """
    spark = documents.sparkSession
    pieces = stored(cut_pieces(documents, tokenizer_file, capacity)
                    .withColumn("row", F.monotonically_increasing_id()), "packing-pieces")
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # one row per length
    plan = spark.createDataFrame(
        list(_places(best_plan(histogram, capacity))),
        "_length long, _first long, _end long, _each long, _sequence long, _offset long")
    ranked = number_within(pieces, "length", ["row"], "rank")
    here = F.col("rank") - F.col("_first")
    placed = ranked.join(F.broadcast(plan), (F.col("length") == F.col("_length")) & (F.col("rank") >= F.col("_first"))
                         & (F.col("rank") < F.col("_end")))  # the plan's size depends on the capacity only
    return placed.select("doc_id", "piece", "start", "length", "ids_crc32",
                         (F.col("_sequence") + F.floor(here / F.col("_each"))).cast("long").alias("sequence_id"),
                         (F.col("_offset") + here % F.col("_each") * F.col("length")).cast("long").alias("offset"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into sequences of at most 2048 tokens."""
    return pack_documents(spark.read.parquet(f"{root}/documents.parquet"))
