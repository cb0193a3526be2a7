"""Similarity join of documents' word shingles by their Jaccard index, exact for every pair.

Two sets that are similar enough share one of their first shingles in a common
order, rare ones first. An index lists, per shingle, the sets that have it so
early, sorted by size; a set skips the part of a list where sizes rule a match
out, and pairs that share too few early shingles are dropped. Long lists are not
expanded into pairs: their sets form families. Within a family, a set's overlaps
with all others follow from those of the set before it and the few shingles in
which the two differ, and sets already connected are not linked again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantspark.llm.components import connected
from tenantspark.llm.tables import small, stored, texts_of
from tenantspark.llm.words import WordHasher, mix, shingle_hashes

#: Shingles counted together when frequent ones are looked for. The more documents they cover, the
#: rarer the shingles that are found; those not found link unrelated sets once their lists are long.
COUNTED_TOGETHER = 2_000_000
#: Documents from which on a shingle is frequent, and how many frequent ones are told apart.
#: Both only change the order of shingles, never the result.
FREQUENT_IN = 10
MOST_FREQUENT = 1_000_000
#: Longest list that is expanded into pairs, and entries of a longer one held at a time.
SHORT_LIST = 64
HELD_ENTRIES = 100_000
#: Shingles that one family task holds; larger families are compared block by block.
BLOCK_SHINGLES = 2_000_000
BROADCAST_ROWS = 1_000_000


def _sets(batch: pa.RecordBatch, hasher: WordHasher, words: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingles of each row's whole text."""
    for _, bounds, hashes in hasher.column(batch.column("text")):
        for first, end in zip(bounds[:-1], bounds[1:], strict=True):
            yield np.unique(shingle_hashes(hashes[first:end], words))


def _name(shingles: np.ndarray) -> int:
    """A number that equal sets share."""
    total = np.add.reduce(mix(shingles ^ np.uint64(0xA5A5A5A5A5A5A5A5)), dtype=np.uint64) if len(shingles) else 0
    return int(mix(np.array([total], dtype=np.uint64) + np.uint64(len(shingles))).view(np.int64)[0])


def _early_count(n: int, percent: int) -> int:
    """How many first shingles of a set with ``n`` hold one of every similar set's first ones."""
    return n - (percent * n + 99) // 100 + 1


def _describe(words: int, percent: int):
    """Rows (doc_id, node, n) for documents and (shingle, documents) for shingles that repeat nearby."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, held, count = WordHasher(), [], 0

        def repeated() -> pa.RecordBatch:
            shingles, times = np.unique(np.concatenate(held), return_counts=True)
            shingles, times = shingles[times > 1], times[times > 1]
            nothing = pa.nulls(len(shingles), pa.int64())
            return pa.RecordBatch.from_arrays(
                [nothing, nothing, nothing, pa.array(shingles.view(np.int64)), pa.array(times.astype(np.int64))],
                names=["doc_id", "node", "n", "shingle", "documents"])

        for batch in batches:
            nodes, sizes = [], []
            for shingles in _sets(batch, hasher, words):
                nodes.append(_name(shingles))
                sizes.append(len(shingles))
                # Others come early only where more than half of those before them are frequent.
                held.append(shingles[:2 * _early_count(len(shingles), percent)].copy())
                count += len(held[-1])
                if count >= COUNTED_TOGETHER:
                    yield repeated()
                    held, count = [], 0
            nothing = pa.nulls(len(nodes), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()), pa.array(nodes, pa.int64()), pa.array(sizes, pa.int64()),
                 nothing, nothing], names=["doc_id", "node", "n", "shingle", "documents"])
        if held:
            yield repeated()

    return describe


def _early_shingles(words: int, percent: int, frequent):
    """Rows (shingle, node, n) for the shingles of which similar sets share at least one."""

    def early(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, common = WordHasher(), frequent.value
        for batch in batches:
            keys, nodes, sizes, counts = [], [], [], []
            for shingles in _sets(batch, hasher, words):
                n = len(shingles)
                if not n:
                    continue
                first = _early_count(n, percent)
                at = np.minimum(np.searchsorted(common, shingles), max(len(common) - 1, 0))
                late = common[at] == shingles if len(common) else np.zeros(n, dtype=bool)
                rare = shingles[~late][:first] >> np.uint64(1)
                last = shingles[late][:first - len(rare)] >> np.uint64(1) | np.uint64(1 << 63)
                keys += [rare, last]
                nodes.append(_name(shingles))
                sizes.append(n)
                counts.append(first)
            if nodes:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(keys).view(np.int64)), pa.array(np.repeat(nodes, counts)),
                     pa.array(np.repeat(np.array(sizes, dtype=np.int32), counts))], names=["shingle", "node", "n"])

    return early


def _list_pairs(percent: int):
    """Rows (x, y, shared, needed) from index lists that arrive sorted by shingle, size and node."""

    def missing(n: np.ndarray) -> np.ndarray:
        return (percent * n + 99) // 100 - 1  # shingles after the early ones

    def expand(shingle: np.ndarray, node: np.ndarray, n: np.ndarray, long_list: int | None) -> Iterator[pa.RecordBatch]:
        new = np.concatenate(([True], (shingle[1:] != shingle[:-1]) | (node[1:] != node[:-1])))
        shingle, node, n = shingle[new], node[new], n[new].astype(np.int64)
        starts = np.flatnonzero(np.concatenate(([True], shingle[1:] != shingle[:-1])))
        lengths = np.diff(np.append(starts, len(shingle)))
        long = np.repeat((lengths > SHORT_LIST) | (shingle[starts] == long_list if long_list is not None else False), lengths)
        found = []
        at = np.flatnonzero(~long & np.repeat(lengths > 1, lengths))
        for step in range(1, SHORT_LIST):
            at = at[at + step < len(shingle)]
            at = at[(shingle[at] == shingle[at + step]) & (100 * n[at] >= percent * n[at + step])]
            if not len(at):
                break  # sizes rise along a list, so the rest of it is too large as well
            other = at + step
            overlap = -(-percent * (n[at] + n[other]) // (100 + percent))
            found.append((node[at], node[other], np.ones(len(at), dtype=np.int64),
                          overlap - np.maximum(missing(n[at]), missing(n[other]))))
        if long.any():
            s, v, m = shingle[long], node[long], n[long]
            heads = np.concatenate(([True], (s[1:] != s[:-1]) | (100 * m[:-1] < percent * m[1:])))
            hubs = v[np.maximum.accumulate(np.where(heads, np.arange(len(v)), 0))]
            ones = np.ones(int((~heads).sum()), dtype=np.int64)
            found.append((hubs[~heads], v[~heads], ones, ones))
        if found:
            a, b, shared, needed = map(np.concatenate, zip(*found, strict=True))
            pairs = pd.DataFrame({"x": np.minimum(a, b), "y": np.maximum(a, b), "shared": shared, "needed": needed})
            yield pa.RecordBatch.from_pandas(
                pairs.groupby(["x", "y"], as_index=False, sort=False).agg({"shared": "sum", "needed": "min"}),
                preserve_index=False)

    def pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, long_list = None, None
        for batch in batches:
            columns = [batch.column(c).to_numpy(zero_copy_only=False) for c in ("shingle", "node", "n")]
            if not len(columns[0]):
                continue
            held = columns if held is None else [np.concatenate(x) for x in zip(held, columns, strict=True)]
            open_from = int(np.argmax(held[0] == held[0][-1])) if held[0][0] != held[0][-1] else 0
            if open_from:
                yield from expand(*(x[:open_from] for x in held), long_list)
                held = [x[open_from:] for x in held]
            if len(held[0]) > HELD_ENTRIES:  # the list goes on: connect what is there, keep its last entry
                long_list = int(held[0][0])
                yield from expand(*held, long_list)
                held = [x[-1:] for x in held]
        if held is not None:
            yield from expand(*held, long_list)

    return pair


def _positions(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All positions of the ranges that begin at ``starts``."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - lengths), lengths)


def link_family(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect all sets which a chain of similar pairs connects, at most one per set."""
    n = np.array([len(s) for s in sets])
    order = np.lexsort(([int(s[0]) for s in sets], n))
    shingles, token = np.unique(np.concatenate([sets[i] for i in order]), return_inverse=True)
    owner = np.repeat(np.arange(len(sets)), n[order])
    n = n[order]
    bounds = np.concatenate(([0], np.cumsum(n)))
    holders = owner[np.argsort(token, kind="stable")]
    times = np.bincount(token, minlength=len(shingles))
    first = np.cumsum(times) - times

    def holding(tokens: np.ndarray) -> np.ndarray:
        return np.bincount(holders[_positions(first[tokens], times[tokens])], minlength=len(sets))

    component, links = np.arange(len(sets)), []
    before, overlaps = np.zeros(0, dtype=np.int64), np.zeros(len(sets), dtype=np.int64)
    for x in range(len(sets) - 1):
        own = token[bounds[x]:bounds[x + 1]]
        added, gone = np.setdiff1d(own, before, assume_unique=True), np.setdiff1d(before, own, assume_unique=True)
        overlaps = (overlaps + holding(added) - holding(gone) if len(added) + len(gone) < len(own) else holding(own))
        before = own
        similar = 100 * overlaps[x + 1:] >= percent * (n[x] + n[x + 1:] - overlaps[x + 1:])
        for y in x + 1 + np.flatnonzero(similar & (component[x + 1:] != component[x])):
            if component[y] != component[x]:
                links.append((int(order[x]), int(order[y])))
                component[component == component[y]] = component[x]
    return links


def _link_block(percent: int):
    def link(block: pd.DataFrame) -> pd.DataFrame:
        found = []
        for _, family in block.groupby("family", sort=False):
            family = family.drop_duplicates("node")
            nodes = family["node"].tolist()
            sets = [np.frombuffer(s, dtype=np.uint64) for s in family["shingles"]]
            found += [(nodes[a], nodes[b]) for a, b in link_family(sets, percent)] if len(sets) > 1 else []
        return pd.DataFrame(found, columns=["x", "y"], dtype="int64")

    return link


def similar_documents(documents: DataFrame, words: int = 4, percent: int = 85) -> DataFrame:
    """doc_id, n_shingles and component_id (smallest doc_id that links reach) per row of ``documents``.

    A-Z are lower-cased; words end at blanks. A text with fewer than ``words``
    words is one shingle; one without words, or null, links with nothing. doc_id
    must be a whole number; a null or repeated one gets the result of its text.
    Texts link when 100 * intersection >= percent * union. Other columns are not read.
    """
    spark = documents.sparkSession
    texts = texts_of(documents, "doc_id", "text")
    described = stored(texts.mapInArrow(
        _describe(words, percent), "doc_id long, node long, n long, shingle long, documents long"), "shingle-sets")
    rows = described.where("node is not null").select("doc_id", "node", "n")
    frequent = (described.where("shingle is not null").groupBy("shingle").agg(F.sum("documents").alias("documents"))
                .where(F.col("documents") >= FREQUENT_IN).orderBy(F.desc("documents"), "shingle").limit(MOST_FREQUENT))
    common = np.sort(frequent.select("shingle").toPandas()["shingle"].to_numpy(dtype=np.int64).view(np.uint64))
    index = texts.mapInArrow(_early_shingles(words, percent, spark.sparkContext.broadcast(common)),
                             "shingle long, node long, n int")
    pairs = (index.repartition("shingle").sortWithinPartitions("shingle", "n", "node")
             .mapInArrow(_list_pairs(percent), "x long, y long, shared long, needed long"))
    candidates = pairs.groupBy("x", "y").agg(F.sum("shared").alias("shared"), F.min("needed").alias("needed")).where(
        "shared >= needed")
    families = connected(candidates)

    members = stored(rows.groupBy("node").agg(F.min("doc_id").alias("first_id"), F.first("n").alias("n"))
                     .join(families, "node").withColumnRenamed("root", "family"), "family-members")
    sizes = members.groupBy("family").agg(F.sum("n").alias("total"))
    tasks = 1 + (members.agg(F.sum("n")).first()[0] or 0) // BLOCK_SHINGLES
    blocks = F.ceil(F.col("total") / BLOCK_SHINGLES)
    block = F.pmod(F.xxhash64("node"), blocks)
    each = F.when(blocks > 1, F.transform(F.sequence(F.lit(0).cast("long"), blocks - 1), lambda other: F.concat_ws(
        ":", "family", F.least(block, other), F.greatest(block, other)))).otherwise(
        F.array(F.pmod(F.xxhash64("family"), F.lit(tasks)).cast("string")))
    wanted = members.join(sizes, "family").select("family", "first_id", F.col("node").alias("expected"),
                                                  each.alias("tasks"))

    def rebuild(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            sets = list(_sets(batch, hasher, words))
            nodes = pa.array([_name(s) for s in sets], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("family"), batch.column("expected"), batch.column("tasks"), nodes,
                 pa.array([s.tobytes() for s in sets], pa.binary())],
                names=["family", "expected", "tasks", "node", "shingles"])

    held = (texts.join(small(stored(wanted, "family-tasks"), BROADCAST_ROWS), F.col("doc_id").eqNullSafe(F.col("first_id")))
            .select("family", "expected", "tasks", "text")
            .mapInArrow(rebuild, "family long, expected long, tasks array<string>, node long, shingles binary")
            .where("node = expected").select("family", "node", "shingles", F.explode("tasks").alias("task")))
    links = held.groupBy("task").applyInPandas(_link_block(percent), "x long, y long")
    roots = connected(links)

    labelled = rows.join(roots, "node", "left").withColumn(
        "root", F.when(F.col("n") > 0, F.coalesce("root", "node")))
    least = labelled.where("root is not null").groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return labelled.join(least, "root", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Components of documents whose four-word shingles overlap by 85 % and more."""
    return similar_documents(spark.read.parquet(f"{root}/documents.parquet"))
