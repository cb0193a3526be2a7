"""From raw documents to packed training sequences: five stages over one documents table.

Each stage takes the session, what the stage before it kept, and the folder of
the other tables, and returns a DataFrame; ``run`` writes each result as Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tenantspark.llm.decontamination import drop_leaks
from tenantspark.llm.exact_dedup import drop_copies
from tenantspark.llm.jaccard_join import similar_documents
from tenantspark.llm.language_id import UNKNOWN, identify_language, learn_profiles
from tenantspark.llm.packing import pack_documents
from tenantspark.llm.tables import drop_rows, stored

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 80


def keep_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language, known or not; texts without letters go."""
    identify = identify_language(learn_profiles(docs))
    return docs.where(~identify("text")["lang_pred"].eqNullSafe(UNKNOWN))


def keep_distinct(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each set of equal texts."""
    return drop_copies(docs)


def keep_dissimilar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each group whose five-word shingles overlap by 80 % and more."""
    return drop_rows(docs, lambda rows: similar_documents(rows, SHINGLE_WORDS, SIMILAR_PERCENT)
                     .where("doc_id <> component_id"))


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a benchmark passage."""
    return drop_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of the documents' tokens with their places in training sequences."""
    return pack_documents(docs)


STAGES = [
    ("language", keep_languages),
    ("exact_copies", keep_distinct),
    ("near_copies", keep_dissimilar),
    ("benchmark", keep_uncontaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table; returns the packed pieces."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"stage-{name}")
    return docs
