"""Words that keep company: frequent phrases of two and three words, rated against chance.

Phrases are counted by dynamic itemset counting. The texts lie in shards that are
scanned in a cycle. Counting starts with single words; a longer phrase joins as
soon as both phrases that it consists of but for one word have turned up often
enough, and leaves after one full cycle, when every shard has been counted once.
So lengths are counted side by side, and most phrases that can't be frequent are
never counted. Which phrases are due is told by tables of a fixed number of slots
that frequent phrases mark; a phrase that shares a marked slot is counted in vain.

The cycles count short keys in place of phrases, packed by the thousand. When all
have ended, a last scan counts the phrases themselves, those that have a marked slot.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantspark.functions.common import top_k_per
from tenantspark.llm.tables import stored, texts_of
from tenantspark.llm.words import mix
from tenantspark.session import fresh_dir

LEAST_TIMES = 10
TOP_PHRASES = 2000
#: A phrase goes if a longer one makes up this share of its occurrences.
COVERED_PERCENT = 50
SHARDS = 2
#: Scans until the cycles of phrases of all three lengths have ended, each starting after the one before at the latest.
SCANS = 3 * SHARDS
#: Slots that tell from which scan on phrases count as frequent; the tables' size bounds what tasks receive.
SLOTS = 1 << 25
NEVER = 255
#: Bytes of text counted together, and longer phrases and words of a language that a task holds.
CHUNK_BYTES = 4 << 20
HELD_PHRASES = 1_000_000
HELD_WORDS = 400_000
#: Groups that keys are counted in, and the highest count of a key that a task hands over.
KEY_GROUPS = 1 << 10
MOST_TIMES = 255
#: Bits of a word's number within a phrase; a chunk can't add more words than they tell apart.
BITS = 21

#: A-Z in lower case, tabs as blanks, and line feeds for the characters that end a piece.
_FOLDED = bytes(10 if b in b".,;:!?\n\v\f\r" else 32 if b == 9 else b for b in range(256)).lower()
_GAP = b"\xff"  # no byte of a text in UTF-8


class Words(dict):
    """Numbers the words of one language from 1 as they turn up; 0 is a gap between pieces."""

    def __init__(self, lang: str):
        super().__init__({_GAP: 0})
        self.start = zlib.crc32(lang.encode())
        self.names, self.hashes = [_GAP], [0]

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self.names)
        self.names.append(word)
        self.hashes.append(zlib.crc32(word, self.start))
        return number


def keys_of(first: np.ndarray, *more: np.ndarray) -> np.ndarray:
    """A number for each phrase whose words have the given hashes; its last two bits are the phrase's length."""
    for other in more:
        first = mix(first) + other
    return (mix(first) & np.uint64(2**64 - 4) | np.uint64(1 + len(more))).view(np.int64)


def slots_of(*hashes: np.ndarray) -> np.ndarray:
    """The slots of phrases whose words have the given hashes."""
    return short_keys(keys_of(*hashes)) % SLOTS


def group_of(keys: np.ndarray) -> np.ndarray:
    """The group that keys are counted in."""
    return keys >> 34 & KEY_GROUPS - 1


def second_slots(slots: np.ndarray, group: np.ndarray) -> np.ndarray:
    """Slots in another table, which phrases of different groups seldom share where they share the first."""
    return (slots ^ mix(np.atleast_1d(group).astype(np.uint64)).view(np.int64) >> 8 & SLOTS - 1) % SLOTS


def short_keys(keys: np.ndarray) -> np.ndarray:
    """The 32 bits of a key that tell phrases of one group apart."""
    return keys >> 2 & 0xFFFFFFFF


def due(scan: int, *ready: np.ndarray) -> np.ndarray:
    """Whether phrases are in their cycle in this scan: it starts when the last of their parts is frequent."""
    latest = np.maximum.reduce(ready).astype(np.int64)
    return (latest < scan) & (scan <= latest + SHARDS)


class PhraseCounter:
    """Counts the phrases of one language that are due in a scan; with ``threes_ready`` and ``second``, all that have marked slots."""

    def __init__(self, lang: str, scan: int, words_ready: np.ndarray, pairs_ready: np.ndarray,
                 threes_ready: np.ndarray | None = None, second: np.ndarray | None = None):
        self.lang, self.scan, self.words_ready, self.pairs_ready = lang, scan, words_ready, pairs_ready
        self.threes_ready, self.second, self.total = threes_ready, second, 0
        self.words = Words(lang)
        self.word_times = np.zeros(1, dtype=np.int64)
        self.found: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {2: [], 3: []}
        self.held = 0

    def add(self, text: bytes) -> None:
        """Counts ``text``, slice by slice; the last two words of a slice start phrases of the next."""
        before, at = np.zeros(0, dtype=np.int64), 0
        while at < len(text):
            end = text.find(b" ", at + CHUNK_BYTES)
            end = len(text) if end < 0 else end
            ids = np.fromiter(map(self.words.__getitem__, text[at:end].split()), dtype=np.int64)
            self._count(np.concatenate((before, ids)), len(before))
            before, at = np.concatenate((before, ids))[-2:], end

    def _count(self, ids: np.ndarray, old: int) -> None:
        """Counts the phrases that end after the first ``old`` words."""
        last = self.threes_ready is not None
        self.total += int(np.count_nonzero(ids[old:]))
        hashes = np.array(self.words.hashes, dtype=np.uint64)
        ready = self.words_ready[slots_of(hashes)][ids]
        ready[ids == 0] = NEVER
        if last:
            self._keep_words(ids[old:][ready[old:] != NEVER])
        elif self.scan < SHARDS:
            self._keep_words(ids[old:][ids[old:] > 0])
        marked = ready != NEVER
        at = np.flatnonzero(marked[:-1] & marked[1:] if last else due(self.scan, ready[:-1], ready[1:]))
        at = at[at + 1 >= old]
        if last:
            at = at[self._marked(self.pairs_ready, hashes[ids[at]], hashes[ids[at + 1]])]
        self._keep(2, ids[at] << BITS | ids[at + 1])
        at = np.flatnonzero(marked[:-2] & marked[1:-1] & marked[2:]) if len(ids) > 2 else at[:0]
        at = at[at + 2 >= old]
        pairs = [self.pairs_ready[slots_of(hashes[ids[at + i]], hashes[ids[at + i + 1]])] for i in (0, 1)]
        latest = np.maximum.reduce((*pairs, ready[at], ready[at + 1], ready[at + 2]))
        if last:
            at = at[latest != NEVER]
            at = at[self._marked(self.threes_ready, *(hashes[ids[at + i]] for i in range(3)))]
        else:
            at = at[due(self.scan, latest)]
        self._keep(3, ids[at] << 2 * BITS | ids[at + 1] << BITS | ids[at + 2])

    def _marked(self, ready: np.ndarray, *hashes: np.ndarray) -> np.ndarray:
        """Whether phrases have marked slots in both tables."""
        keys = keys_of(*hashes)
        slots = short_keys(keys) % SLOTS
        return (ready[slots] != NEVER) & (self.second[second_slots(slots, group_of(keys))] != NEVER)

    def _keep_words(self, ids: np.ndarray) -> None:
        times = np.bincount(ids, minlength=len(self.words.names))
        times[:len(self.word_times)] += self.word_times
        self.word_times = times

    def _keep(self, length: int, phrases: np.ndarray) -> None:
        if len(phrases):
            self.found[length].append(np.unique(phrases, return_counts=True))
            self.held += len(self.found[length][-1][0])

    def full(self) -> bool:
        if self.held > HELD_PHRASES:
            self.held = sum(len(phrases) for length, phrases, _ in self._merged() if length > 1)
        return self.held > HELD_PHRASES // 2 or len(self.words) > HELD_WORDS

    def _merged(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Length, distinct phrases and their counts so far."""
        if self.word_times.any():
            words = np.flatnonzero(self.word_times)
            yield 1, words, self.word_times[words]
        for length, found in self.found.items():
            if len(found) > 1:
                phrases, places = np.unique(np.concatenate([p for p, _ in found]), return_inverse=True)
                found[:] = [(phrases, np.bincount(places, np.concatenate([n for _, n in found])).astype(np.int64))]
            if found:
                yield length, *found[0]

    def counts(self) -> Iterator[pa.RecordBatch]:
        """All phrases so far with their length and count; after the last scan, also the number of all words, as length 0."""
        names = pa.array(self.words.names, pa.binary())

        def batch(length: int, texts: pa.Array, times: np.ndarray) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array([self.lang] * len(texts), pa.string()), texts, pa.array(np.full(len(texts), length, dtype=np.int32)),
                 pa.array(times)], names=["lang", "phrase", "words", "n"])

        for length, phrases, times in self._merged():
            parts = self._parts(length, phrases)
            yield batch(length, pc.binary_join_element_wise(*(names.take(pa.array(p)) for p in parts), b" ").cast(pa.string()), times)
        if self.threes_ready is not None and self.total:
            yield batch(0, pa.array([""]), np.array([self.total]))

    def keys(self) -> Iterator[pa.RecordBatch]:
        """The keys of all phrases so far and their counts, a row for each group of keys."""
        hashes = np.array(self.words.hashes, dtype=np.uint64)
        for length, phrases, times in self._merged():
            parts = self._parts(length, phrases)
            keys = keys_of(*(hashes[p] for p in parts))
            group = group_of(keys)
            # The scan that their cycle follows, the group, the key and the count, in one number for a quick sort.
            latest = np.maximum.reduce([self.words_ready[slots_of(hashes[p])] for p in parts]).astype(np.int64) if length == 2 else 0
            rows = np.sort((latest << 10 | group) << 40 | short_keys(keys) << 8 | np.minimum(times, MOST_TIMES))
            heads = rows >> 40
            starts = np.flatnonzero(np.concatenate(([True], heads[1:] != heads[:-1])))
            bounds = np.append(starts, len(rows)).astype(np.int32)

            def packed(values: np.ndarray, bounds: np.ndarray = bounds) -> pa.Array:
                return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [
                    None, pa.py_buffer(bounds * np.int32(values.itemsize)), pa.py_buffer(values)])

            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(starts), length, dtype=np.int32)), pa.array((heads[starts] >> 10).astype(np.int32)),
                 pa.array((heads[starts] & 1023).astype(np.int32)), packed((rows >> 8).astype("<u4")), packed(rows.astype(np.uint8))],
                names=["words", "latest", "key_group", "keys", "times"])

    def _parts(self, length: int, phrases: np.ndarray) -> list[np.ndarray]:
        return [phrases >> BITS * i & (1 << BITS) - 1 for i in reversed(range(length))]


def count_texts(spark: SparkSession, scan: int, *tables: np.ndarray):
    """Counts phrases of texts: the keys of those due in one scan or, with further tables, phrases with marked slots."""
    # Mostly empty tables shrink to little.
    sent = spark.sparkContext.broadcast([pa.compress(table, codec="zstd", asbytes=True) for table in tables])
    result = PhraseCounter.counts if len(tables) > 2 else PhraseCounter.keys

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marks = [np.frombuffer(pa.decompress(table, SLOTS, codec="zstd"), np.uint8) for table in sent.value]
        counters: dict[str, PhraseCounter] = {}
        waiting: dict[str, list[bytes]] = {}

        def add(lang: str) -> Iterator[pa.RecordBatch]:
            if lang not in counters:
                counters[lang] = PhraseCounter(lang, scan, *marks)
            counters[lang].add(b"\n".join(waiting.pop(lang)).replace(b"\n", b" \xff "))
            if counters[lang].full():
                yield from result(counters.pop(lang))

        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").cast(pa.large_binary()), strict=True):
                texts = waiting.setdefault(lang, [])
                texts.append(text.as_py().translate(_FOLDED))
                if len(texts[-1]) > CHUNK_BYTES or sum(map(len, texts)) > CHUNK_BYTES:
                    yield from add(lang)
        for lang in list(waiting):
            yield from add(lang)
        for counter in counters.values():
            yield from result(counter)

    return count


def frequent_slots(least: int):
    """The slots of one group's keys that were counted ``least`` times or more."""

    def find(group: pa.Table) -> pa.Table:
        keys, times = (np.frombuffer(b"".join(group[c].to_pylist()), kind) for c, kind in (("keys", "<u4"), ("times", np.uint8)))
        rows = np.sort(keys.astype(np.int64) << 8 | times)
        starts = np.flatnonzero(np.concatenate(([True], rows[1:] >> 8 != rows[:-1] >> 8)))
        often = np.add.reduceat(rows & 255, starts) >= min(least, MOST_TIMES)
        slots = np.unique((rows[starts][often] >> 8) % SLOTS).astype("<u4")
        return pa.table({"words": group["words"][:1], "key_group": group["key_group"][:1], "slots": pa.array([slots.tobytes()], pa.binary())})

    return find


def count_phrases(documents: DataFrame, least: int) -> tuple[DataFrame, DataFrame]:
    """lang, phrase, words and n of every phrase of up to three words with ``least`` occurrences or
    more, and lang and n for all words of each language."""
    spark = documents.sparkSession
    folder = fresh_dir(spark, "phrases")
    texts = texts_of(documents, F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    shard = F.pmod(F.xxhash64("text"), F.lit(SHARDS))
    columns = "words int, latest int, key_group int, keys binary, times binary"
    ready = {words: np.full(SLOTS, NEVER, dtype=np.uint8) for words in (1, 2, 3)}
    second = np.full(SLOTS, NEVER, dtype=np.uint8)

    def mark(counts: DataFrame, scan: int) -> None:
        """Marks the slots of frequent keys. Phrases with equal keys only let more of them be counted: texts decide."""
        found = counts.groupBy("words", "key_group").applyInArrow(
            frequent_slots(least), "words int, key_group int, slots binary").toArrow()
        for words, group, slots in zip(found["words"].to_pylist(), found["key_group"].to_pylist(), found["slots"], strict=True):
            slots = np.frombuffer(slots.as_py(), "<u4").astype(np.int64)
            ready[words][slots[ready[words][slots] == NEVER]] = scan
            if words > 1:
                second[second_slots(slots, group)] = 0

    for scan in range(SCANS):
        due_now = count_texts(spark, scan, ready[1], ready[2])
        texts.where(shard == scan % SHARDS).mapInArrow(due_now, columns).write.parquet(f"{folder}/keys/scan={scan}")
        counts = spark.read.schema(columns).parquet(f"{folder}/keys")
        if scan < 2 * SHARDS:  # by then the cycles of all words and pairs have ended
            mark(counts.where(f"words = 1 AND {scan} < {SHARDS} OR words = 2 AND {scan} <= latest + {SHARDS}"), scan)
    mark(counts.where("words = 3"), 0)
    marked = count_texts(spark, SCANS, *ready.values(), second)
    totals = stored(texts.mapInArrow(marked, "lang string, phrase string, words int, n long")
                    .groupBy("lang", "phrase", "words").agg(F.sum("n").alias("n"))
                    .where((F.col("n") >= least) | (F.col("words") == 0)), "frequent-phrases")
    return totals.where("words > 0"), totals.where("words = 0").select("lang", "n")


def collocations(documents: DataFrame, least: int = LEAST_TIMES, top: int = TOP_PHRASES) -> DataFrame:
    """lang, rank, phrase, a, l, r, n and score of each language's ``top`` phrases in ``documents`` (text, lang).

    ``a`` counts the phrase, ``l`` and ``r`` the two parts of its weakest cut, ``n``
    all words of the language; the score is a million times a * a / (l * r), rounded
    down. Phrases that a longer one covers are left out. A null text counts as empty,
    a null lang as ``und``; repeated rows count each time; an empty table gives no
    rows; other columns are not read. Ties go to more occurrences, then by phrase.
    """
    frequent, languages = count_phrases(documents, least)
    phrases = frequent.where("words > 1").select("lang", "phrase", "words", F.col("n").alias("a"))
    cuts = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1))).withColumn(
        "first", F.expr("substring_index(phrase, ' ', k)")).withColumn("rest", F.expr("substring(phrase, char_length(first) + 2)"))
    parts = {side: frequent.select("lang", F.col("phrase").alias(of), F.col("n").alias(side)) for side, of in (("l", "first"), ("r", "rest"))}
    square, chance = ("CAST(1000000 AS DECIMAL(7,0)) * (CAST(a AS DECIMAL(14,0)) * CAST(a AS DECIMAL(14,0)))",
                      "(CAST(l AS DECIMAL(14,0)) * CAST(r AS DECIMAL(14,0)))")
    rated = cuts.join(parts["l"], ["lang", "first"]).join(parts["r"], ["lang", "rest"]).withColumn(
        "score", F.expr(f"{square} div {chance}"))
    weakest = rated.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    covered = (phrases.where("words = 3").select("lang", F.col("a").alias("longer"), F.explode(F.array(
        F.expr("substring_index(phrase, ' ', 2)"), F.expr("substring_index(phrase, ' ', -2)"))).alias("phrase"))
        .groupBy("lang", "phrase").agg(F.max("longer").alias("longer")).where("longer IS NOT NULL"))
    kept = weakest.join(covered, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (100 * F.col("longer") < COVERED_PERCENT * F.col("a")))
    best = top_k_per(kept.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score"), "lang", top,
                     [F.desc("score"), F.desc("a"), F.asc("phrase")])
    return best.join(languages, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def phrase_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The collocations of every language of the documents table."""
    return collocations(spark.read.parquet(f"{root}/documents.parquet")).withColumns(
        {c: F.col(c).cast("long") for c in ("rank", "score")})


COLLOCATIONS_SQL = r"""
WITH pieces AS (
  SELECT coalesce(lang, 'und') AS lang, unnest(regexp_split_to_array(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\x0A-\x0D]')) AS piece
  FROM documents),
w AS (SELECT lang, list_filter(regexp_split_to_array(piece, '[\x20\x09]+'), lambda x: x <> '') AS words FROM pieces),
grams AS (
  SELECT lang, k, unnest(list_transform(range(1, len(words) - k + 2), lambda i: array_to_string(words[i:i + k - 1], ' '))) AS phrase
  FROM w, (VALUES (1), (2), (3)) lengths(k) WHERE len(words) >= k),
f AS (SELECT lang, k, phrase, count(*)::HUGEINT AS n FROM grams GROUP BY ALL),
totals AS (SELECT lang, sum(n) AS n FROM f WHERE k = 1 GROUP BY lang),
cuts AS (
  SELECT lang, k, phrase, n AS a, c, array_to_string(string_split(phrase, ' ')[:c], ' ') AS first,
    array_to_string(string_split(phrase, ' ')[c + 1:], ' ') AS rest
  FROM f, (VALUES (1), (2)) cut(c) WHERE k > 1 AND c < k AND n >= 10),
rated AS (
  SELECT x.lang, x.k, x.phrase, x.a, l.n AS l, r.n AS r, 1000000 * x.a * x.a // (l.n * r.n) AS score
  FROM cuts x JOIN f l ON l.lang = x.lang AND l.phrase = x.first JOIN f r ON r.lang = x.lang AND r.phrase = x.rest
  QUALIFY row_number() OVER (PARTITION BY x.lang, x.phrase ORDER BY score, x.c) = 1),
longer AS (
  SELECT lang, unnest([array_to_string(string_split(phrase, ' ')[:2], ' '), array_to_string(string_split(phrase, ' ')[2:], ' ')]) AS phrase, a
  FROM rated WHERE k = 3),
kept AS (SELECT * FROM rated x WHERE NOT EXISTS (
  SELECT 1 FROM longer y WHERE y.lang = x.lang AND y.phrase = x.phrase AND 100 * y.a >= 50 * x.a))
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, encode(phrase)) AS rank, phrase,
  a::BIGINT AS a, l::BIGINT AS l, r::BIGINT AS r, totals.n::BIGINT AS n, score::BIGINT AS score
FROM kept JOIN totals USING (lang) QUALIFY rank <= 2000
"""
