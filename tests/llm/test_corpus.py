"""Corpus operators on small rows made up for these tests, against plain Python."""

import hashlib
import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tenantspark.llm import (
    chat_format,
    decontamination,
    exact_dedup,
    jaccard_join,
    language_id,
    packing,
    secret_scan,
    sharding,
    token_files,
    url_lists,
)

LONG = " ".join(f"word{i}" for i in range(3000))
#: Made-up texts: copies, near copies, nulls, empty and very long ones, a made-up key.
TEXTS = [
    "one two three four five six seven", "one two three four five six seven", None, "", "   \n", LONG, LONG + " end",
    LONG + "!", "short", "short", "été à l'école", "password = abcdef123 and token:xyz", "AKIA" + "B" * 16 + " " + "0a" * 15,
    "😀 secret: \"s3cr3tvalue\" 😀", "a b c d", "A B C D",
]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, t, "en" if i % 2 else None, -i) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, kept int").repartition(3)


@pytest.fixture(scope="module")
def nothing(documents):
    return documents.limit(0)


def test_exact_copies(documents, nothing):
    got = {r["doc_id"]: (r["keep_id"], r["group_size"], r["kept"]) for r in exact_dedup.copy_groups(documents).collect()}
    same = defaultdict(list)
    for i, text in enumerate(TEXTS):
        same[text or ""].append(i)
    assert got == {i: (max(g), len(g), i == max(g)) for g in same.values() for i in g}
    left = exact_dedup.drop_copies(documents)
    assert left.columns == documents.columns and left.count() == len(same)
    assert exact_dedup.copy_groups(nothing).count() == 0


def test_one_row_of_each_text_stays(spark):
    # Made-up rows with repeated and null ids.
    rows = [(1, "a"), (1, "a"), (2, "b"), (2, "c"), (3, "b"), (None, "d"), (None, "c"), (None, "e"), (None, "e")]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    left = [tuple(r) for r in exact_dedup.drop_copies(documents).collect()]
    assert sorted(left, key=lambda r: r[1]) == [(1, "a"), (3, "b"), (2, "c"), (None, "d"), (None, "e")]
    marked = exact_dedup.copy_groups(documents).collect()
    assert len(marked) == len(rows) and sum(r["kept"] for r in marked) == 5


def test_near_copies_equal_brute_force(documents, nothing):
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in jaccard_join.similar_documents(documents).collect()}
    sets = []
    for text in TEXTS:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i:i + 4]) for i in range(max(1, len(words) - 3))} if words else set())
    root = list(range(len(sets)))
    for b, y in enumerate(sets):
        for a, x in enumerate(sets[:b]):
            if x and y and 100 * len(x & y) >= 85 * len(x | y):
                root = [min(root[a], root[b]) if r in (root[a], root[b]) else r for r in root]
    assert got == {i: (len(s), root[i]) for i, s in enumerate(sets)}
    assert jaccard_join.similar_documents(nothing).count() == 0


def test_family_links_need_no_direct_pair():
    rng = np.random.default_rng(3)
    base = np.unique(rng.integers(0, 2**63, 400, dtype=np.uint64))
    sets = [np.unique(np.concatenate((base[i * 12:], rng.integers(0, 2**63, 5, dtype=np.uint64)))) for i in range(12)]
    want = {(a, b) for a in range(12) for b in range(a) if 100 * len(np.intersect1d(sets[a], sets[b]))
            >= 85 * len(np.union1d(sets[a], sets[b]))}
    links = jaccard_join.link_family(sets, 85)
    assert len(links) == 11 and {(max(x), min(x)) for x in links} <= want


def test_secrets_and_ledger(spark, documents, tmp_out):
    ledger = secret_scan.create_ledger(spark, tmp_out + "/ledger")
    assert secret_scan.scan_versions(documents.limit(0), ledger).count() == 0
    first = secret_scan.scan_versions(documents, ledger).collect()
    got = {r["doc_id"]: [(s["kind"], s["start"], s["end"]) for s in r["spans"]] for r in first}
    assert got[11] == [("assign", 0, 20)]
    assert got[12] == [("access", 0, 20), ("hex", 21, 51)]
    assert got[13] == [("assign", 2, 22)]
    assert sum(map(len, got.values())) == 4
    scanned = spark.read.parquet(ledger).count()
    assert scanned == len({t or "" for t in TEXTS})
    again = secret_scan.scan_versions(documents.withColumn("doc_id", F.col("doc_id") + 100), ledger)
    assert {r["doc_id"] - 100: len(r["spans"]) for r in again.collect()} == {k: len(v) for k, v in got.items()}
    assert spark.read.parquet(ledger).count() == scanned


def test_transcripts_parse_back(spark):
    # Made-up turns full of the template's own markers.
    texts = ["<|end|>\n", r"<\|x|>", r"a<\\|b|\>", "<", "|>", "\\", None, "<|user|>\nhi<|end|>\n<|assistant|>\n", "plain"]
    rows = [(1, i, "assistant" if i % 2 else "odd|>\nrole", t) for i, t in enumerate(texts)] + [(2, None, None, None)] * 2
    talks = chat_format.format_conversations(spark.createDataFrame(rows, "conv_id int, turn int, role string, text string"))
    back = {r["conv_id"]: [tuple(t) for t in r["turns"]] for r in
            talks.select("conv_id", chat_format.parse_turns(F.col("formatted")).alias("turns")).collect()}
    assert back == {1: [(r[2], r[3] or "") for r in rows[:-2]], 2: [("", ""), ("", "")]}
    trained = "".join(t or "" for i, t in enumerate(texts) if i % 2)
    read = {r["conv_id"]: r for r in chat_format.read_back(talks).collect()}
    assert read[1]["loss_sha256"] == hashlib.sha256(trained.encode()).hexdigest() and read[2]["loss_chars"] == 0


def test_token_files_round_trip(documents, tmp_out):
    rng = np.random.default_rng(5)
    ids = [rng.integers(0, high, n).astype("<u4") for high, n in ((50, 700), (2**32 - 1, 513), (5, 0), (40_000, 1), (1, 2000))]
    ids[0][::100] = 4_000_000_000
    data, first = token_files.write_file([3, 1, 2, 9, 4], ids), 0
    for part in ids:
        assert (token_files.read_ids(data, first, len(part)) == part).all()
        first += len(part)
    manifest = token_files.write_token_files(documents, tmp_out)
    got = token_files.read_token_files(manifest).orderBy("doc_id").collect()
    assert [r["doc_id"] for r in got] == list(range(len(TEXTS))) and got[2]["n_tokens"] == 1
    assert [r["start"] for r in got] == [sum(r["n_tokens"] for r in got[:i]) for i in range(len(got))]


def test_packing_is_whole_and_gapless(documents, nothing):
    rows = packing.pack_documents(documents, capacity=256).collect()
    by_sequence, by_document = defaultdict(list), defaultdict(int)
    for r in rows:
        by_sequence[r["sequence_id"]].append((r["offset"], r["length"]))
        by_document[r["doc_id"]] += r["length"]
    assert set(by_document) == set(range(len(TEXTS)))
    for places in by_sequence.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 256
    assert packing.pack_documents(nothing).count() == 0


@pytest.mark.parametrize("seed", range(6))
def test_plans_hold_the_histogram(seed):
    rng = np.random.default_rng(seed)
    lengths = np.minimum(rng.lognormal(5.5 + seed / 3, 1, 5000).astype(int) + 1, 2048)
    histogram = dict(zip(*map(np.ndarray.tolist, np.unique(lengths, return_counts=True)), strict=True))
    runs, held = packing.best_plan(histogram), defaultdict(int)
    for run in runs:
        assert sum(k * n for k, n in run.contents.items()) + run.free == 2048 and run.free >= 0
        for k, n in run.contents.items():
            held[k] += n * run.count
    assert dict(held) == histogram
    bound = max(-(-int(lengths.sum()) // 2048), int((lengths > 1024).sum()))
    assert sum(run.count for run in runs) <= 1.06 * bound + 2


def test_shards(documents, nothing):
    rows = sharding.shard_by_bytes(documents, 3).collect()
    assert sorted(r["doc_id"] for r in rows) == list(range(len(TEXTS)))
    shard = {r["doc_id"]: r["shard"] for r in rows}
    assert shard[0] == shard[1] and shard[2] == shard[3] and shard[8] == shard[9]
    for number in set(shard.values()):
        slots = sorted(r["slot"] for r in rows if r["shard"] == number)
        assert slots == list(range(len(slots)))
    assert sharding.shard_by_bytes(nothing).count() == 0


def test_differencing_balances_bytes():
    partials = np.zeros((3000, 8), dtype=np.int64)
    partials[:, 0] = np.random.default_rng(2).lognormal(7, 1, 3000)
    totals = np.bincount(sharding.difference(partials)[:, 0], weights=partials[:, 0], minlength=8)
    assert totals.max() - totals.min() <= 10


def test_languages(spark):
    # Made-up sentences in two languages.
    texts = [("the cat sat on the mat and the dog ran with them", "en"), ("this is that and those are the other things", "en"),
             ("der Hund und die Katze sind nicht auf der Straße", "de"), ("ich habe eine schöne Wohnung und einen Garten", "de")]
    labelled = spark.createDataFrame([(i, *t) for i, t in enumerate([*texts, (None, "en"), ("x", None)])],
                                     "doc_id int, text string, lang string")
    identify = language_id.identify_language(language_id.learn_profiles(labelled))
    asked = ["the other dog and the cat", "die Katze und der Garten", None, "12 34 !?"]
    found = spark.createDataFrame([(i, t) for i, t in enumerate(asked)], "i int, text string").select("i", identify("text").alias("f"))
    assert [r["f"]["lang_pred"] for r in found.orderBy("i").collect()] == ["en", "de", "und", "und"]


def test_unlabelled_texts_stay(spark):
    rows = [(1, "some words", None), (2, "12 34 !?", None), (3, None, None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert [r["doc_id"] for r in corpus_pipeline.keep_languages(spark, documents, "").collect()] == [1]
    labelled = documents.withColumn("lang", F.lit("und"))
    assert [r["doc_id"] for r in corpus_pipeline.keep_languages(spark, labelled, "").collect()] == [1]


def test_benchmark_passages(spark, sf_small):
    benchmark = spark.read.parquet(f"{sf_small}/benchmark.parquet")
    documents = spark.read.parquet(f"{sf_small}/documents.parquet")
    got = {(r["doc_id"], r["item_id"]) for r in decontamination.find_leaks(documents, benchmark).collect()}
    texts = {r["doc_id"]: (r["text"] or "").lower() for r in documents.collect()}
    want = {(d, b["item_id"]) for b in benchmark.collect() for d, text in texts.items() if b["text"].lower() in text}
    assert got >= want and len(got) <= len(want) + 1
    assert decontamination.find_leaks(documents.limit(0), benchmark).count() == 0


def test_paraphrases_equal_brute_force(spark):
    # Made-up items of ten common and ten rare words each; documents keep some of the words in order.
    rng = np.random.default_rng(4)
    common = [f"common{i}" for i in range(40)]
    items = []
    for i in range(12):
        words = [*rng.choice(common, 10, replace=False), *(f"rare{i}x{k}" for k in range(10))]
        items.append((i, [str(w) for w in rng.permutation(words)], f"answer{i}" if i % 3 == 0 else None))
    texts = []
    for _, words, answer in items:
        for rare in (3, 4, 5, 0):
            kept = {w for w in words if w.startswith("common")} | set([w for w in words if w.startswith("rare")][:rare])
            texts.append([*rng.choice(common, 30), *(w for w in words if w in kept), *([answer] if answer else []),
                          *rng.choice(common, 30)])
    texts += [list(rng.choice(common, 60)) for _ in range(150)]

    def common_words(a, b):
        row = [0] * (len(b) + 1)
        for x in a:
            last = row
            row = [0]
            for k, y in enumerate(b):
                row.append(last[k] + 1 if x == y else max(last[k + 1], row[k]))
        return row[-1]

    want = set()
    for d, text in enumerate(texts):
        for i, words, answer in items:
            for first in range(0, max(len(text) - 32, 0) + 16, 16):
                part = text[first:first + 48]
                if common_words(words, part) >= (10 if answer in part else 14):
                    want.add((d, i))
    documents = spark.createDataFrame([(d, " ".join(t)) for d, t in enumerate(texts)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(i, " ".join(w), a) for i, w, a in items], "item_id long, text string, answer string")
    got = {(r["doc_id"], r["item_id"]) for r in decontamination.find_leaks(documents, benchmark).collect()}
    assert got == want and len(want) >= 28


def test_passages_between_repeated_words(spark):
    # Made-up texts: an item between repeats of one of its words.
    item = " ".join(f"term{i}" for i in range(17))
    texts = [" ".join(["term3"] * 60 + [item] + ["term3"] * 60)] + [f"other text {i}" for i in range(50)]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, item)], "item_id long, text string")
    found = decontamination.find_leaks(documents, benchmark).collect()
    assert [(r["doc_id"], r["item_id"], r["covered"]) for r in found] == [(0, 7, 1.0)]


def test_latent_space_fits_all_documents(spark, monkeypatch):
    rng = np.random.default_rng(6)
    texts = [" ".join(f"w{k}" for k in rng.integers(0, 40, 100)) for _ in range(1200)]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    benchmark = spark.createDataFrame([(1, " ".join(f"w{k}" for k in range(30)))], "item_id long, text string")
    fitted, fit = [], decontamination.latent_places

    def places(passages, space):
        found = fit(passages, space, 30)
        rows = [[int(w[1:]) for w in r["text"].split()] for r in passages.collect()]
        order = {h: k for k, h in enumerate(space.terms.tolist())}
        names = [order[h[0]] for h in (list(decontamination.word_hashes(pa.array([f"w{k}"]), decontamination.WordHasher(
            decontamination.SEPARATORS)))[0].tolist() for k in range(30))]
        matrix = []
        for row in rows:
            for first in range(0, len(row), decontamination.PASSAGE_WORDS):
                line = np.zeros(30)
                for word in row[first:first + decontamination.PASSAGE_WORDS]:
                    if word < 30:
                        line[names[word]] += space.weights[names[word]]
                matrix.append(line / (np.linalg.norm(line) or 1))
        right = np.linalg.svd(np.array(matrix), full_matrices=False)[2]
        fitted.append((len(rows), abs(right[0] @ found[:, 0])))
        return found

    monkeypatch.setattr(decontamination, "latent_places", places)
    decontamination.find_leaks(documents, benchmark)
    assert fitted[0][0] == 1201 and fitted[0][1] > 0.999


def test_lists_hold_between_their_dates(spark):
    entries = spark.sql("""select 'spam' list_name, 'bad.example' domain, a action, timestamp(d) changed_at from values
        ('add', '2025-02-10'), ('add', '2025-03-01'), ('remove', '2025-05-01'), ('add', '2026-01-01') as t(a, d)""")
    captures = spark.sql("""select i page_id, u url, timestamp(d) fetched_at from values
        (1, 'http://x.bad.example/a', '2025-02-09'), (2, 'HTTPS://u@X.Bad.example:80/a', '2025-02-10'),
        (3, 'http://bad.example', '2025-04-30'), (4, 'http://bad.example', '2025-05-01'),
        (5, 'http://bad.example', '2026-07-01'), (6, 'http://notbad.example', '2025-04-01'), (7, null, '2025-04-01'),
        (8, 'http://bad.example', null) as t(i, u, d)""")
    got = url_lists.judge_captures(captures, entries).where("blocked").select("page_id").collect()
    assert sorted(r["page_id"] for r in got) == [2, 3, 5]
