"""Source divergence and phrase collocations against SQL over small tables made up for these tests."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tenantspark.llm import phrases, source_divergence
from tests.oracle import assert_same

ODD_TEXTS = [None, "", " \t\n", "ÉTÉ été Été", "a.b;c a b", "\x00 \x01x x\x0by", "ß " * 50, "99 42", "one two three " * 30,
             "one  two\tthree", "ONE TWO, three"]


@pytest.fixture(scope="module")
def made_up(tmp_path_factory):
    """A folder with a documents table: random words, odd texts, repeated rows, null columns and extra ones."""
    deal = random.Random(5)
    words = [f"w{i}" for i in range(12)] + ["Zoë", "ümlaut", "end.", "stop!", "don't"]
    texts = [" ".join(deal.choices(words, range(len(words), 0, -1), k=deal.randint(1, 60))) for _ in range(300)]
    texts += ODD_TEXTS * 4
    rows = {"doc_id": [None if i % 50 == 7 else i // 2 for i in range(len(texts))], "text": texts,
            "lang": [deal.choice(["en", "en", "fr", None, ""]) for _ in texts],
            "source": [deal.choice(["a", "b", "c", "é", None]) for _ in texts], "n": list(range(len(texts))), "term": texts}
    rows["lang"][-1], rows["source"][-1] = "alone", "only"
    folder = tmp_path_factory.mktemp("word-use")
    pq.write_table(pa.table(rows), folder / "documents.parquet")
    return str(folder)


def test_divergence_equals_sql(spark, made_up):
    assert_same(source_divergence.diverging_sources(spark, made_up), made_up, source_divergence.SOURCE_DIVERGENCE_SQL)


def test_divergence_in_many_blocks(spark, made_up, monkeypatch):
    monkeypatch.setattr(source_divergence, "BLOCK_TERMS", 2)
    monkeypatch.setattr(source_divergence, "HELD_TERMS", 5)
    assert_same(source_divergence.diverging_sources(spark, made_up), made_up, source_divergence.SOURCE_DIVERGENCE_SQL)


def test_galloping_and_price_differences():
    deal = np.random.default_rng(3)
    for _ in range(50):
        sides, terms = [], int(deal.integers(1, 3000))
        for _ in "ab":
            ids = np.flatnonzero(deal.random(terms) < deal.random())
            sides.append((ids, deal.integers(1, 100, len(ids)), int(deal.integers(1, 9))))
        full = []
        for ids, prices, rest in sides:
            full.append(np.full(terms, rest))
            full[-1][ids] = prices
        assert source_divergence.price_difference(*sides, terms) == np.abs(full[0] - full[1]).sum()
        assert (source_divergence.gallop(sides[0][0], sides[1][0]) == np.searchsorted(sides[1][0], sides[0][0])).all()


def test_collocations_equal_sql(spark, made_up):
    assert_same(phrases.phrase_collocations(spark, made_up), made_up, phrases.COLLOCATIONS_SQL)


def test_collocations_with_full_tables_and_short_slices(spark, made_up, monkeypatch):
    """Shared slots let more phrases be counted; slices and early hand-over split the counts. Neither changes a result."""
    for name, value in (("SLOTS", 3), ("CHUNK_BYTES", 40), ("HELD_PHRASES", 20), ("HELD_WORDS", 5)):
        monkeypatch.setattr(phrases, name, value)
    counter = phrases.PhraseCounter("en", 1, np.zeros(3, np.uint8), np.zeros(3, np.uint8))
    text = b"a b c a b c a b c a b c a b c a b c a b c a b c"
    counter.add(text)
    found = {r["phrase"]: r["n"] for batch in counter.counts() for r in batch.to_pylist()}
    assert found == {"a": 8, "b": 8, "c": 8, "a b": 8, "b c": 8, "c a": 7, "a b c": 8, "b c a": 7, "c a b": 7}


def test_last_scan_leaves_rare_phrases_of_late_pairs():
    """Phrases of three words are counted before the last scan, also where their pairs turned out frequent last."""
    words, pairs, threes = (np.full(phrases.SLOTS, ready, np.uint8) for ready in (1, 3, phrases.NEVER))
    marked = np.array([[zlib.crc32(w, zlib.crc32(b"en"))] for w in (b"a", b"b", b"c")], dtype=np.uint64)
    threes[phrases.slots_of(*marked)] = 0
    counter = phrases.PhraseCounter("en", 3 * phrases.SHARDS, words, pairs, threes, np.zeros(phrases.SLOTS, np.uint8))
    counter.add(b"a b c d e")
    assert [r["phrase"] for batch in counter.counts() for r in batch.to_pylist() if r["words"] == 3] == ["a b c"]


def test_frequent_phrases_sharing_a_slot_are_told_apart():
    """In the last scan a rare phrase isn't handed over for sharing one slot with a frequent one."""
    ready, second = np.zeros(phrases.SLOTS, np.uint8), np.full(phrases.SLOTS, phrases.NEVER, np.uint8)
    counter = phrases.PhraseCounter("en", 3 * phrases.SHARDS, ready, ready, ready, second)
    counter.add(b"a b c")
    assert {r["phrase"] for batch in counter.counts() for r in batch.to_pylist() if r["words"]} == {"a", "b", "c"}


def test_words_take_no_room_of_longer_phrases(monkeypatch):
    """Words are counted beside the words themselves, so a task with many of them doesn't hand over its phrases early."""
    monkeypatch.setattr(phrases, "HELD_PHRASES", 100)
    counter = phrases.PhraseCounter("en", 0, *np.full((2, phrases.SLOTS), phrases.NEVER, np.uint8))
    counter.add(b" ".join(b"word%d" % i for i in range(500)))
    assert not counter.full()
    assert sum(len(r["times"]) for batch in counter.keys() for r in batch.to_pylist()) == 500


def test_phrases_of_late_pairs_are_found(spark):
    """Words that are frequent only in all shards together make pairs and longer phrases frequent as late as possible."""
    texts = spark.createDataFrame([(f"a b c x{i}", "en") for i in range(12)], "text string, lang string")
    counted = {r["phrase"]: r["n"] for r in phrases.count_phrases(texts, 12)[0].collect()}
    assert counted == dict.fromkeys(["a", "b", "c", "a b", "b c", "a b c"], 12)


def test_rare_phrases_are_held_as_short_keys():
    """Before phrases are known to be frequent, a task hands over five bytes for each, not its text."""
    counter = phrases.PhraseCounter("en", 1, np.zeros(phrases.SLOTS, np.uint8), np.zeros(phrases.SLOTS, np.uint8))
    counter.add(b" ".join(b"word%d" % i for i in range(5000)) + b" word1" * 300)
    rows = [r for batch in counter.keys() for r in batch.to_pylist()]
    assert sum(len(r["keys"]) + len(r["times"]) for r in rows) == 5 * (5000 + 5001 + 5001)
    for words in (1, 2, 3):
        slots = [phrases.frequent_slots(10)(pa.Table.from_pylist([r])) for r in rows if r["words"] == words]
        assert sum(len(s["slots"][0].as_py()) for s in slots) == 4


def test_empty_tables(spark):
    nothing = spark.createDataFrame([], "doc_id long, text string, lang string, source string")
    assert source_divergence.source_divergence(nothing).count() == 0
    assert phrases.collocations(nothing).count() == 0
