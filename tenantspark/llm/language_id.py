"""Language identification with hyperdimensional letter profiles.

Every letter has a random vector of +1 and -1. A run of three letters is the
product of its letters' vectors, each rotated by its place; a text is the sum of
its runs; a language is the sum of its training texts at unit length. A text's
language is the profile with the largest cosine.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantspark.llm.tables import texts_of

DIMENSIONS = 1024
#: Labelled texts that a language's profile is learned from on average, picked by a hash of their id.
TRAINING_TEXTS = 1500
UNKNOWN = "und"
#: Runs of letters multiplied together; bounds the memory that a text with many different runs takes.
RUNS_TOGETHER = 4096
#: Letter slots: 0 is a gap between words, 1-26 are a-z, other letters share the rest.
SLOTS = 64
#: Code points above hold no letters.
LAST_LETTER = 0x323B0


@cache
def _slots() -> np.ndarray:
    table = np.zeros(LAST_LETTER, dtype=np.int32)
    for code in range(LAST_LETTER):
        if (letter := chr(code)).isalpha():
            lower = ord(letter.lower()[0])
            table[code] = lower - 96 if 97 <= lower <= 122 else 27 + lower * 2654435761 % 2**32 % (SLOTS - 27)
    return table


@cache
def _letters() -> tuple[np.ndarray, ...]:
    values = np.random.Generator(np.random.PCG64(7)).integers(0, 2, (SLOTS, DIMENSIONS), dtype=np.int8) * 2 - 1
    return tuple(np.roll(values, 2 - place, axis=1).astype(np.int8) for place in range(3))


def text_vector(text: str | None) -> np.ndarray | None:
    """A whole text's unit vector; None if it has no letter."""
    codes = np.frombuffer((text or "").encode("utf-32-le", "surrogatepass"), dtype="<u4")
    slots = _slots()[np.where(codes < LAST_LETTER, codes, 0)]
    slots = np.concatenate(([0], slots[(slots > 0) | np.concatenate(([False], slots[:-1] > 0))], [0]))
    if len(slots) < 3:
        return None
    runs, counts = np.unique((slots[:-2] * SLOTS + slots[1:-1]) * SLOTS + slots[2:], return_counts=True)
    first, second, third = _letters()
    total = np.zeros(DIMENSIONS, dtype=np.float32)
    for at in range(0, len(runs), RUNS_TOGETHER):
        part = runs[at:at + RUNS_TOGETHER]
        bound = first[part // SLOTS**2] * second[part // SLOTS % SLOTS] * third[part % SLOTS]
        total += counts[at:at + RUNS_TOGETHER].astype(np.float32) @ bound.astype(np.float32)
    length = np.linalg.norm(total)
    return total / length if length else total


def learn_profiles(labelled: DataFrame, texts: int = TRAINING_TEXTS) -> dict[str, np.ndarray]:
    """A unit profile for each lang of ``labelled`` (doc_id, text, lang), from about ``texts`` texts each.

    Rows with a null text or lang, or with ``und`` for a lang, are not used.
    """
    usable = texts_of(labelled, "doc_id", "text", "lang").where(F.col("text").isNotNull() & (F.col("lang") != UNKNOWN))
    counts = usable.groupBy("lang").agg(F.count(F.lit(1)).alias("_texts"))  # one row per language
    share = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) / (1 << 20)
    sample = usable.join(F.broadcast(counts), "lang").where(share * F.col("_texts") < texts)

    def bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text"), strict=True):
                if (vector := text_vector(text.as_py())) is not None:
                    sums[lang] = sums.get(lang, 0) + vector
        yield pa.RecordBatch.from_pydict(
            {"lang": pa.array(sums, pa.string()),
             "vector": pa.array([v.astype(np.float64) for v in sums.values()], pa.list_(pa.float64()))})

    parts = sample.select("lang", "text").mapInArrow(bundle, "lang string, vector array<double>")
    sums = parts.select("lang", F.posexplode("vector").alias("place", "value")).groupBy("lang", "place").agg(
        F.sum("value").alias("value"))
    profiles: dict[str, np.ndarray] = {}
    for row in sums.collect():  # one row per language and dimension
        profiles.setdefault(row["lang"], np.zeros(DIMENSIONS))[row["place"]] = row["value"]
    return {lang: vector / (np.linalg.norm(vector) or 1) for lang, vector in sorted(profiles.items())}


def identify_language(profiles: dict[str, np.ndarray]):
    """A function from a text column to struct<lang_pred string, score double>.

    A null text and one without letters give ``und`` with score 0. Without
    profiles, a text with letters gives a null language with score 0. Equal
    cosines go to the first language by name.
    """
    names, matrix = list(profiles), np.array(list(profiles.values()), dtype=np.float32).reshape(-1, DIMENSIONS)

    @F.pandas_udf("lang_pred string, score double")
    def identify(texts):
        import pandas as pd
        found = []
        for text in texts:
            vector = text_vector(text)
            if vector is None:
                found.append((UNKNOWN, 0.0))
            elif not names:
                found.append((None, 0.0))
            else:
                cosines = matrix @ vector
                best = int(np.argmax(cosines))
                found.append((names[best], float(min(1.0, max(0.0, cosines[best])))))
        return pd.DataFrame(found, columns=["lang_pred", "score"])

    return identify


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept out of training: a third of all, by the checksum of its id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The predicted language of every document, learned from two thirds of the labelled ones."""
    documents = spark.read.parquet(f"{root}/documents.parquet")
    identify = identify_language(learn_profiles(documents.where(~held_out(F.col("doc_id")))))
    return documents.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                            identify("text").alias("found")).select("doc_id", "held_out", "found.*")
