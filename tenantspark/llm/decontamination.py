"""Benchmark passages in documents, rated in a latent semantic space.

Texts are weighted by TF-IDF over the benchmark's words, with document counts
taken over the whole corpus. A distributed randomised singular value
decomposition gives a latent space, in which passages are compared with the
benchmark items by cosine. A passage counts if its longest common subsequence of
words with an item covers enough of the item, with its answer, if it has one.
Passages that have too few of an item's words for that are left out beforehand.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantspark.llm.tables import drop_rows, texts_of
from tenantspark.llm.words import WordHasher

#: Every ASCII character but letters and digits ends a word.
SEPARATORS = bytes(c for c in range(128) if not chr(c).isalnum())
#: Words that an item needs to be searched for.
LEAST_WORDS = 5
#: Items searched in one pass over the corpus; more items take more passes.
ITEMS_TOGETHER = 2000
DIMENSIONS = 256
OVERSAMPLING = 8
#: Words of the passages that fit the latent space, and passages multiplied at a time.
PASSAGE_WORDS = 64
ROWS_TOGETHER = 128
#: Rows of a partial matrix that are added up as one piece.
BLOCK_ROWS = 64
#: Least share of an item's words in common order.
COVERED = 0.7
#: The share that is enough where the item's answer stands in the passage too.
COVERED_WITH_ANSWER = 0.5
#: Passages, and entries of the benchmark's word lists, that are looked at together.
PASSAGES_TOGETHER = 1024
ENTRIES_TOGETHER = 1_000_000


def word_hashes(texts: pa.Array, hasher: WordHasher) -> Iterator[np.ndarray]:
    """Lower-cased words of each text as hashes."""
    for _, bounds, hashes in hasher.column(pc.utf8_lower(texts.cast(pa.large_string()))):
        for first, end in zip(bounds[:-1], bounds[1:], strict=True):
            yield hashes[first:end]


def _ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All positions of the ranges that begin at ``starts``."""
    return np.arange(lengths.sum()) + np.repeat(starts - (np.cumsum(lengths) - lengths), lengths)


@dataclass
class Space:
    """The benchmark's words, their weights and their places in the latent space."""
    terms: np.ndarray
    weights: np.ndarray
    places: np.ndarray | None = None

    def ids(self, hashes: np.ndarray) -> np.ndarray:
        """Number of each word; words that the benchmark lacks get the last number."""
        at = np.minimum(np.searchsorted(self.terms, hashes), len(self.terms) - 1)
        return np.where(self.terms[at] == hashes, at, len(self.terms))

    def rows(self, texts: list[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """TF-IDF rows of unit length for all passages of the texts, some at a time, and the words that are their columns."""
        words = np.array([len(t) for t in texts], dtype=np.int64)
        passages = -(-words // PASSAGE_WORDS)
        passage = _ranges(np.zeros_like(words), words) // PASSAGE_WORDS + np.repeat(np.cumsum(passages) - passages, words)
        ids = np.concatenate(texts) if texts else np.zeros(0, dtype=np.int64)
        known = ids < len(self.terms)
        entries, times = np.unique(passage[known] * len(self.terms) + ids[known], return_counts=True)
        passage, ids = np.divmod(entries, len(self.terms))
        cuts = np.searchsorted(passage, np.arange(0, passages.sum() + ROWS_TOGETHER, ROWS_TOGETHER))
        for first, end in zip(cuts[:-1], cuts[1:], strict=True):
            if first < end:
                used, column = np.unique(ids[first:end], return_inverse=True)
                rows = np.zeros((ROWS_TOGETHER, len(used)), dtype=np.float32)
                rows[passage[first:end] % ROWS_TOGETHER, column] = times[first:end] * self.weights[ids[first:end]]
                yield used, rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


def _document_counts(documents: DataFrame, terms: np.ndarray) -> tuple[np.ndarray, int]:
    """In how many documents each term occurs, and the number of documents."""
    space = documents.sparkSession.sparkContext.broadcast(Space(terms, np.zeros(len(terms) + 1)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, found, rows = WordHasher(SEPARATORS), np.zeros(len(terms) + 1, dtype=np.int64), 0
        for batch in batches:
            for hashes in word_hashes(batch.column("text"), hasher):
                found[np.unique(space.value.ids(hashes))] += 1
                rows += 1
        found[-1] = rows
        used = np.flatnonzero(found)
        yield pa.RecordBatch.from_pydict({"term": used.astype(np.int32), "documents": found[used]})

    counts = documents.select("text").mapInArrow(count, "term int, documents long").groupBy("term").agg(
        F.sum("documents").alias("documents")).toPandas()  # one row per benchmark word
    out = np.zeros(len(terms) + 1, dtype=np.int64)
    out[counts["term"]] = counts["documents"]
    return out[:-1], int(out[-1])


def _sum_over(texts: DataFrame, space: Space, shape: tuple[int, int], add) -> np.ndarray:
    """A matrix to which ``add(matrix, words, rows)`` has added the TF-IDF rows of all passages.

    Each task fills a matrix of its own; these are added up block by block in further tasks.
    """
    context = texts.sparkSession.sparkContext
    shared = context.broadcast(space)

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, total = WordHasher(SEPARATORS), np.zeros(shape, dtype=np.float32)
        for batch in batches:
            for words, rows in shared.value.rows([shared.value.ids(h) for h in word_hashes(batch.column("text"), hasher)]):
                add(total, words, rows)
        for first in range(0, shape[0], BLOCK_ROWS):
            yield pa.RecordBatch.from_pydict({"first": pa.array([first], pa.int64()),
                                              "part": [total[first:first + BLOCK_ROWS].tobytes()]})

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for first, part in zip(batch.column("first").to_pylist(), batch.column("part"), strict=True):
                totals[first] = totals.get(first, 0) + np.frombuffer(part.as_buffer(), dtype=np.float32).astype(np.float64)
        for first, total in totals.items():
            yield pa.RecordBatch.from_pydict({"first": pa.array([first], pa.int64()),
                                              "part": [total.astype(np.float32).tobytes()]})

    schema = "first long, part binary"
    parts = texts.coalesce(2 * context.defaultParallelism).mapInArrow(fill, schema).repartition("first").mapInArrow(add_up, schema)
    total = np.zeros(shape, dtype=np.float32)
    for row in parts.collect():  # the blocks of one matrix
        block = np.frombuffer(row["part"], dtype=np.float32).reshape(-1, shape[1])
        total[row["first"]:row["first"] + len(block)] = block
    return total


def latent_places(texts: DataFrame, space: Space, dimensions: int = DIMENSIONS) -> np.ndarray:
    """Right singular vectors of the passages' TF-IDF matrix by a randomised decomposition."""
    terms = len(space.terms)
    wide = min(dimensions + OVERSAMPLING, terms)
    start = np.random.Generator(np.random.PCG64(11)).standard_normal((terms, wide)).astype(np.float32)

    def sketch(total: np.ndarray, words: np.ndarray, rows: np.ndarray) -> None:
        total[words] += rows.T @ (rows @ start[words])

    basis = np.linalg.qr(_sum_over(texts, space, (terms, wide), sketch))[0].astype(np.float32)

    def gram(total: np.ndarray, words: np.ndarray, rows: np.ndarray) -> None:
        placed = rows @ basis[words]
        total += placed.T @ placed

    values = np.linalg.eigh(_sum_over(texts, space, (wide, wide), gram))
    return (basis @ values[1][:, ::-1][:, :dimensions]).astype(np.float32)


def common_subsequence(item: dict[int, int], words: list[int], length: int) -> int:
    """Length of the longest common subsequence; ``item`` maps words to bit masks of their places."""
    state = every = (1 << length) - 1
    for word in words:
        if mask := item.get(word):
            hit = state & mask
            state = (state + hit | state & ~mask) & every
    return length - state.bit_count()


@dataclass
class Item:
    item_id: int
    ids: np.ndarray
    masks: dict[int, int]
    answer: np.ndarray

    def needed(self) -> int:
        """How many of the item's words a passage has at least if it covers enough of the item."""
        least = COVERED_WITH_ANSWER if len(self.answer) else COVERED
        return next(n for n in range(1, len(self.ids) + 1) if n / len(self.ids) >= least)


def _masks(ids: np.ndarray) -> dict[int, int]:
    out: dict[int, int] = {}
    for place, word in enumerate(ids.tolist()):
        out[word] = out.get(word, 0) | 1 << place
    return out


@dataclass
class Level:
    """Items of about one length; passages of one and a half times that length are held against them.

    An item's keys are as many of its rarest words as a passage may lack, and one more, so every passage
    that covers the item has a key. The items with key ``k`` are ``holders[first[k]:first[k + 1]]``.
    ``words_of`` has item * terms + word for each word of each item, sorted.
    """
    words: int
    items: list[Item]
    needed: np.ndarray
    first: np.ndarray
    holders: np.ndarray
    words_of: np.ndarray


def _levels(items: list[Item], weights: np.ndarray) -> list[Level]:
    groups: dict[int, list[Item]] = {}
    for item in items:
        groups.setdefault(1 << (len(item.ids) - 1).bit_length(), []).append(item)
    levels = []
    for words, group in groups.items():
        needed = np.array([i.needed() for i in group])
        keys = [np.unique(i.ids[np.argsort(-weights[i.ids], kind="stable")][:len(i.ids) - n + 1])
                for i, n in zip(group, needed, strict=True)]
        holders = np.repeat(np.arange(len(group)), [len(k) for k in keys])
        keys = np.concatenate(keys)
        first = np.concatenate(([0], np.cumsum(np.bincount(keys, minlength=len(weights)))))
        words_of = np.sort(np.concatenate([at * len(weights) + i.ids for at, i in enumerate(group)]))
        levels.append(Level(words, group, needed, first, holders[np.argsort(keys, kind="stable")], words_of))
    return levels


def _before(ids: np.ndarray) -> np.ndarray:
    """Where each word stood last before its place; -1 if nowhere."""
    order = np.argsort(ids, kind="stable")
    again = np.flatnonzero(ids[order[1:]] == ids[order[:-1]])
    before = np.full(len(ids), -1)
    before[order[again + 1]] = order[again]
    return before


def _candidates(ids: np.ndarray, bounds: np.ndarray, before: np.ndarray, terms: int,
                level: Level) -> Iterator[tuple[int, int, int]]:
    """Start, end and item for passages that have as many of an item's words as cover enough of it.

    A word counts as often as the item has it, however often the passage repeats it.
    """
    step = max(level.words // 2, 1)
    keyed = np.diff(level.first)
    at = np.flatnonzero(keyed[ids])
    for part in np.split(at, np.flatnonzero(np.diff(np.cumsum(keyed[ids[at]]) // ENTRIES_TOGETHER)) + 1):
        times = keyed[ids[part]]
        items = np.tile(level.holders[_ranges(level.first[ids[part]], times)], 3)
        text = np.searchsorted(bounds, part, side="right") - 1
        last = -(-np.maximum(bounds[text + 1] - bounds[text] - level.words, 0) // step)
        passage = (part - bounds[text]) // step - np.arange(3)[:, None]  # the three that the key may stand in
        starts = np.where((passage >= 0) & (passage <= last), bounds[text] + step * passage, -1)
        pairs = np.unique((np.repeat(starts, times, axis=1).ravel() * len(level.items) + items)[
            np.repeat(starts >= 0, times, axis=1).ravel()])
        for some in range(0, len(pairs), PASSAGES_TOGETHER):
            starts, items = np.divmod(pairs[some:some + PASSAGES_TOGETHER], len(level.items))
            ends = np.minimum(starts + level.words + step, bounds[np.searchsorted(bounds, starts, side="right")])
            places, pair = _ranges(starts, ends - starts), np.repeat(np.arange(len(starts)), ends - starts)
            new = (before[places] < starts[pair]) & (ids[places] < terms)
            places, pair = places[new], pair[new]
            words = items[pair] * (terms + 1) + ids[places]
            held = np.searchsorted(level.words_of, words, side="right") - np.searchsorted(level.words_of, words)
            enough = np.bincount(pair, weights=held, minlength=len(starts)) >= level.needed[items]
            yield from zip(*(x[enough].tolist() for x in (starts, ends, items)), strict=True)


def _hits(ids: np.ndarray, bounds: np.ndarray, before: np.ndarray, latent: np.ndarray,
          level: Level) -> Iterator[tuple[int, int, float, float, int]]:
    """Text, item, cosine, covered share and first word for passages that hold an item of the level.

    Text ``i`` has the words ``ids[bounds[i]:bounds[i + 1]]``.
    """
    for start, end, of in _candidates(ids, bounds, before, len(latent) - 1, level):
        item, part = level.items[of], ids[start:end]
        covered = common_subsequence(item.masks, part.tolist(), len(item.ids)) / len(item.ids)
        if covered >= COVERED or (covered >= COVERED_WITH_ANSWER and len(item.answer)
                                  and np.isin(item.answer, part).all()):
            a, b = latent[item.ids].sum(axis=0), latent[part].sum(axis=0)
            cosine = float(a @ b / max(np.linalg.norm(a) * np.linalg.norm(b), 1e-9))
            row = int(np.searchsorted(bounds, start, side="right")) - 1
            yield row, item.item_id, cosine, covered, int(start - bounds[row])


def _search(space: Broadcast, items: list[Item]):
    """Rows (doc_id, item_id, cosine, covered, first_word) for passages that hold an item."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, own = WordHasher(SEPARATORS), space.value
        latent = np.vstack((own.places * own.weights[:-1, None], np.zeros((1, own.places.shape[1])))).astype(np.float32)
        levels = _levels(items, own.weights)
        for batch in batches:
            texts = [own.ids(hashes) for hashes in word_hashes(batch.column("text"), hasher)]
            bounds = np.concatenate(([0], np.cumsum([len(t) for t in texts], dtype=np.int64)))
            ids = np.concatenate(texts) if texts else np.zeros(0, dtype=np.int64)
            before = _before(ids)
            found = [hit for level in levels for hit in _hits(ids, bounds, before, latent, level)]
            if found:
                rows, item_ids, cosines, covered, first = zip(*found, strict=True)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(rows)), pa.array(item_ids, pa.int64()),
                     pa.array(cosines, pa.float64()), pa.array(covered, pa.float64()), pa.array(first, pa.int64())],
                    names=["doc_id", "item_id", "cosine", "covered", "first_word"])

    return search


def find_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """doc_id, item_id, cosine, covered and first_word of the best passage for each item that a document holds.

    ``benchmark`` has item_id, text and, if known, answer. Items and documents
    with a null text or without words match nothing, nor do items of fewer than
    ``LEAST_WORDS`` words, which any text may hold by chance. Rows that repeat a doc_id
    or an item_id are searched each and reported once. Other columns are not read.
    """
    spark = documents.sparkSession
    texts = texts_of(documents, "doc_id", "text")
    answer = F.col("answer") if "answer" in benchmark.columns else F.lit(None).cast("string")
    items = benchmark.where("item_id is not null and text is not null").select("item_id", "text", answer.alias("answer"))
    blocks = 1 + items.count() // ITEMS_TOGETHER
    id_type = documents.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, item_id long, cosine double, covered double, first_word long"
    found = spark.createDataFrame([], schema)
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        local = part.toPandas()  # ITEMS_TOGETHER rows on average
        hasher = WordHasher(SEPARATORS)
        hashes = list(word_hashes(pa.array(local["text"], pa.string()), hasher))
        answers = list(word_hashes(pa.array(local["answer"].where(local["answer"].notna(), None), pa.string()), hasher))
        if not sum(map(len, hashes)):
            continue
        terms = np.unique(np.concatenate(hashes + answers))
        counts, total = _document_counts(texts, terms)
        space = Space(terms, np.append(np.log((total + 1) / (counts + 1)) + 0.01, 0.0))
        space.places = latent_places(texts.select("text").unionByName(part.select("text")), space)
        searched = [Item(int(i), ids, _masks(ids), space.ids(a)) for i, h, a in
                    zip(local["item_id"], hashes, answers, strict=True) if len(ids := space.ids(h)) >= LEAST_WORDS]
        found = found.unionByName(texts.mapInArrow(_search(spark.sparkContext.broadcast(space), searched), schema))
    best = F.max_by(F.struct("cosine", "covered", "first_word"), F.struct("covered", "cosine", -F.col("first_word")))
    return found.groupBy("doc_id", "item_id").agg(best.alias("best")).select("doc_id", "item_id", "best.*")


def drop_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``documents`` without those that hold a benchmark item; all columns stay."""
    return drop_rows(documents, lambda rows: find_leaks(rows, benchmark))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold a benchmark passage, with the passage's place."""
    return find_leaks(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet"))
