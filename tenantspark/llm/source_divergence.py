"""How far the word use of each source differs from every other source of its language.

Per language, terms found in enough documents form the vocabulary. Each source
gives every term a price: its smoothed share of the source's terms, in parts per
billion. Two sources' distance is the sum of their price differences over the
whole vocabulary. One task compares the sorted (term id, price) arrays of an
unordered pair: shared terms are found by galloping through the longer array,
and terms that only one side or neither side has are priced without being listed.
Arrays are cut into blocks of the vocabulary, so none grows with the corpus.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tenantspark.functions.common import top_k_per
from tenantspark.llm.tables import stored, texts_of

#: Documents of a language that must have a term.
LEAST_DOCUMENTS = 30
TOP_TERMS = 50
#: Added to every count, so that absent terms have a price too.
SMOOTHING = 5
#: Vocabulary terms per array on average.
BLOCK_TERMS = 65_536
#: Distinct terms that a counting task holds before it passes them on.
HELD_TERMS = 500_000
#: Ids that gallop together.
RUN = 256

#: ASCII letters in lower case, bytes of other characters as they are, blanks for the rest.
_LETTERS = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256)).lower()


def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each source's terms; a row without a term keeps every source."""
    held: dict[tuple[str, str], tuple[Counter, Counter]] = {}
    size = 0

    def totals() -> Iterator[pa.RecordBatch]:
        for (lang, source), (times, documents) in held.items():
            terms = [None, *times]
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(terms)), pa.array([source] * len(terms)),
                 pa.array([t and t.decode() for t in terms], pa.string()), pa.array([0, *times.values()], pa.int64()),
                 pa.array([0, *(documents[t] for t in times)], pa.int64())],
                names=["lang", "source", "term", "n", "documents"])

    for batch in batches:
        texts = batch.column("text").cast(pa.large_binary())
        for lang, source, text in zip(batch.column("lang").to_pylist(), batch.column("source").to_pylist(), texts,
                                      strict=True):
            times, documents = held.setdefault((lang, source), (Counter(), Counter()))
            terms = text.as_py().translate(_LETTERS).split()
            size -= len(times)
            times.update(terms)
            documents.update(set(terms))
            size += len(times)
            if size > HELD_TERMS:
                yield from totals()
                held, size = {}, 0
    yield from totals()


def price(n: str, total: str, terms: str) -> Column:
    """A term's smoothed share of a source's terms in parts per billion, rounded down, plus one; exact."""
    share = f"CAST(1000000000 AS DECIMAL(10,0)) * CAST({n} + {SMOOTHING} AS DECIMAL(20,0))"
    return F.expr(f"1 + ({share}) div nullif(CAST({total} + {SMOOTHING} * {terms} AS DECIMAL(20,0)), 0)")


def gallop(ids: np.ndarray, longer: np.ndarray) -> np.ndarray:
    """The place in ``longer`` of each of ``ids`` (both sorted), by doubling strides from the place before."""
    places, start = np.zeros(len(ids), dtype=np.int64), 0
    for at in range(0, len(ids), RUN):
        run, stride = ids[at:at + RUN], RUN
        while start + stride < len(longer) and longer[start + stride] < run[-1]:
            stride *= 2
        places[at:at + RUN] = start + np.searchsorted(longer[start:start + stride + 1], run)
        start = int(places[at + len(run) - 1])
    return places


def price_difference(a: tuple[np.ndarray, np.ndarray, int], b: tuple[np.ndarray, np.ndarray, int], terms: int) -> int:
    """Sum of price differences over ``terms`` terms; each side has its ids, their prices and the price of others."""
    (ids, prices, rest), (longer, longer_prices, longer_rest) = sorted((a, b), key=lambda side: len(side[0]))
    places = gallop(ids, longer)
    shared = places < len(longer)
    shared[shared] = longer[places[shared]] == ids[shared]
    alone = np.ones(len(longer), dtype=bool)
    alone[places[shared]] = False
    absent = terms - len(longer) - int((~shared).sum())
    return int(np.abs(prices[shared] - longer_prices[places[shared]]).sum() + np.abs(prices[~shared] - longer_rest).sum()
               + np.abs(longer_prices[alone] - rest).sum() + absent * abs(rest - longer_rest))


def compare_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The price difference of each pair of sources in one block of the vocabulary."""
    for batch in batches:
        sides = [[(np.array(ids, dtype=np.int64), np.array(prices, dtype=np.int64), rest) for ids, prices, rest in zip(
            *(batch.column(f"{c}_{side}").to_pylist() for c in ("ids", "prices", "rest")), strict=True)] for side in "ab"]
        values = [price_difference(a, b, n) for a, b, n in zip(*sides, batch.column("terms").to_pylist(), strict=True)]
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(c) for c in ("lang", "source_a", "source_b")), pa.array(values, pa.int64())],
            names=["lang", "source_a", "source_b", "value"])


def source_divergence(documents: DataFrame, least_documents: int = LEAST_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """lang, source, part, item, value and rank for each source of each language in ``documents``.

    Part ``pair`` lists all other sources of the language by their distance; part
    ``term`` the ``top_terms`` terms that the source uses more than its language
    does. A null text, lang or source counts as empty; equal values are ranked by
    item. Sources without any term are listed too, an empty table gives no rows, and
    other columns are not read.
    """
    columns = [F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("text", "lang", "source")]
    counted = stored(texts_of(documents, *columns).mapInArrow(
        count_terms, "lang string, source string, term string, n long, documents long")
        .groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents")), "term-counts")
    kept = stored(counted.where("term IS NOT NULL").groupBy("lang", "term").agg(
        F.sum("n").alias("lang_n"), F.sum("documents").alias("documents")).where(F.col("documents") >= least_documents)
        .select("lang", "term", "lang_n", F.monotonically_increasing_id().alias("id")), "vocabulary")
    blocks = 1 + kept.count() // BLOCK_TERMS
    kept = kept.withColumn("block", F.pmod(F.xxhash64("term"), F.lit(blocks)))

    langs = kept.groupBy("lang").agg(F.count(F.lit(1)).alias("vocabulary"), F.sum("lang_n").alias("lang_total"))
    used = stored(counted.select("lang", "source", "term", "n").join(kept, ["lang", "term"]), "used-terms")
    totals = used.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    sources = (counted.where("term IS NULL").select("lang", "source").join(totals, ["lang", "source"], "left")
               .join(langs, "lang", "left").fillna(0, ["total", "vocabulary", "lang_total"]))
    sources = stored(sources.withColumn("rest", price("0", "total", "vocabulary")).fillna(0, ["rest"]), "sources")
    priced = used.join(sources, ["lang", "source"]).withColumn("price", price("n", "total", "vocabulary"))

    typical = priced.withColumn("value", F.col("price") - price("lang_n", "lang_total", "vocabulary")).where("value > 0")
    terms = top_k_per(typical.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), "value"),
                      ["lang", "source"], top_terms, [F.desc("value"), F.asc("item")])

    arrays = (priced.groupBy("lang", "source", "block").agg(F.array_sort(F.collect_list(F.struct("id", "price"))).alias("terms"))
              .select("lang", "source", "block", F.col("terms.id").alias("ids"), F.col("terms.price").alias("prices")))
    parts = (sources.select("lang").distinct().join(kept.groupBy("lang", "block").agg(F.count(F.lit(1)).alias("terms")), "lang",
                                                    "left").fillna(0, ["block", "terms"]))
    nothing = F.array().cast("array<long>")
    sides = stored(sources.select("lang", "source", "rest").join(parts, "lang").join(arrays, ["lang", "source", "block"], "left")
                   .withColumns({c: F.coalesce(c, nothing) for c in ("ids", "prices")}), "priced-terms")

    def side(name: str) -> DataFrame:
        return sides.select("lang", "block", *(["terms"] if name == "a" else []),
                            *[F.col(c).alias(f"{c}_{name}") for c in ("source", "rest", "ids", "prices")])
    pairs = stored(side("a").join(side("b"), ["lang", "block"]).where("source_a < source_b")
                   .mapInArrow(compare_pairs, "lang string, source_a string, source_b string, value long")
                   .groupBy("lang", "source_a", "source_b").agg(F.sum("value").alias("value")), "source-pairs")
    ways = [pairs.select("lang", F.col(own).alias("source"), F.lit("pair").alias("part"), F.col(other).alias("item"), "value")
            for own, other in (("source_a", "source_b"), ("source_b", "source_a"))]
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), F.asc("item"))).cast("int")
    return ways[0].unionByName(ways[1]).withColumn("rank", rank).unionByName(terms)


def diverging_sources(spark: SparkSession, root: str) -> DataFrame:
    """The distances between all sources of the documents table, and each source's typical terms."""
    return source_divergence(spark.read.parquet(f"{root}/documents.parquet"))


SOURCE_DIVERGENCE_SQL = r"""
WITH d AS (
  SELECT row_number() OVER () AS row_no, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
    regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                       '[^\x00-\x40\x5B-\x60\x7B-\x7F]+') AS terms
  FROM documents),
w AS (SELECT row_no, lang, source, unnest(terms) AS term FROM d),
kept AS (SELECT lang, term, count(*)::HUGEINT AS n FROM w GROUP BY ALL HAVING count(DISTINCT row_no) >= 30),
langs AS (SELECT lang, count(*) AS v, sum(n) AS total FROM kept GROUP BY lang),
uses AS (SELECT lang, source, term, count(*)::HUGEINT AS n FROM w SEMI JOIN kept USING (lang, term) GROUP BY ALL),
groups AS (
  SELECT lang, source, coalesce(sum(n), 0) AS total
  FROM (SELECT DISTINCT lang, source FROM d) LEFT JOIN uses USING (lang, source) GROUP BY ALL),
p AS (
  SELECT g.lang, g.source, k.term, coalesce(u.n, 0) AS n, 1 + 1000000000 * (coalesce(u.n, 0) + 5) // (g.total + 5 * l.v) AS p,
    1 + 1000000000 * (k.n + 5) // (l.total + 5 * l.v) AS lang_p
  FROM groups g JOIN kept k USING (lang) JOIN langs l USING (lang)
  LEFT JOIN uses u ON u.lang = g.lang AND u.source = g.source AND u.term = k.term),
found AS (
  SELECT a.lang, a.source, 'pair' AS part, b.source AS item, coalesce(f.value, 0) AS value
  FROM groups a JOIN groups b ON a.lang = b.lang AND a.source <> b.source
  LEFT JOIN (SELECT x.lang, x.source, y.source AS other, sum(abs(x.p - y.p)) AS value
             FROM p x JOIN p y ON x.lang = y.lang AND x.term = y.term GROUP BY ALL) f
    ON f.lang = a.lang AND f.source = a.source AND f.other = b.source
  UNION ALL
  SELECT lang, source, 'term', term, p - lang_p FROM p WHERE n > 0 AND p > lang_p)
SELECT lang, source, part, item, value::BIGINT AS value,
  row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, encode(item))::INTEGER AS rank
FROM found QUALIFY part = 'pair' OR rank <= 50
"""
