"""Rows of stored tables are told apart without another copy of their texts; rows here are made up."""

import os

import corpus_pipeline
from pyspark.sql import functions as F

from tenantspark.llm.tables import numbered
from tenantspark.session import checkpoint_root


def copies(spark) -> int:
    return sum(name.startswith("numbered-rows") for name in os.listdir(checkpoint_root(spark).removeprefix("file:")))


def test_stored_tables_are_not_copied(spark, tmp_path):
    rows = [(i % 7, f"text {i % 30} " * 9, "en") for i in range(90)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string").repartition(3).write.parquet(str(tmp_path / "docs"))
    docs, before = spark.read.parquet(str(tmp_path / "docs")), copies(spark)
    assert numbered(docs, "n").select("n").distinct().count() == 90
    distinct = corpus_pipeline.keep_distinct(spark, docs, "")
    assert distinct.columns == docs.columns and sorted(r["text"] for r in distinct.collect()) == sorted({r[1] for r in rows})
    assert corpus_pipeline.keep_dissimilar(spark, docs, "").count() == 30
    assert copies(spark) == before


def test_multiplied_rows_get_numbers_of_their_own(spark, tmp_path):
    spark.range(5).write.parquet(str(tmp_path / "few"))
    doubled = spark.read.parquet(str(tmp_path / "few")).withColumn("copy", F.explode(F.array(F.lit(1), F.lit(2))))
    assert numbered(doubled, "n").select("n").distinct().count() == 10
