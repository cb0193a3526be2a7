"""Values that must not be rounded, trimmed or depend on how Spark shares exchanges."""

from pyspark.sql import functions as F

from tenantspark.functions.json import json_contains, json_field
from tenantspark.operators.quantiles import rank_intervals
from tenantspark.sources.exports import write_csv


def test_large_integers_and_malformed_documents(spark):
    docs = spark.createDataFrame([('{"n": 9007199254740993}',), ('{"n": 7.0}',), ('{"n": "x"} trash',)], "doc string")
    got = docs.select(json_contains("doc", {"n": 9007199254740992}), json_contains("doc", {"n": 9007199254740993}),
                      json_contains("doc", {"n": 7}), json_field("doc", "n").isNull()).collect()
    assert [tuple(r) for r in got] == [(False, True, False, False), (False, False, True, False), (False, False, False, True)]


def test_fields_keep_numbers_as_written(spark):
    texts = ["129.90", "1e3", "-0.50", "12345678901234567890123", '"007"', "true", "null", '{"b":1}']
    docs = spark.createDataFrame([(i, '{"a": 1, "1, 2": "say \\"3\\" -4", "n": %s}' % t) for i, t in enumerate(texts)], "i int, doc string")
    got = [r[0] for r in docs.orderBy("i").select(json_field("doc", "n")).collect()]
    assert got == ["129.90", "1e3", "-0.50", "12345678901234567890123", "007", "true", None, '{"b":1}']


def test_csv_keeps_outer_blanks_and_line_breaks(spark, tmp_out):
    rows = spark.createDataFrame([(1, " u1 "), (2, "a\nb")], "id int, name string")
    write_csv(rows, tmp_out + "/csv")
    back = spark.read.schema("id int, name string").option("header", True).option("multiLine", True).csv(tmp_out + "/csv")
    assert sorted(tuple(r) for r in back.collect()) == [(1, " u1 "), (2, "a\nb")]


def test_ranks_do_not_depend_on_exchange_reuse(spark):
    values = spark.range(200_000).select(F.lit("g").alias("g"), (F.col("id") * 7919 % 200_003).cast("double").alias("v"))
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        got = rank_intervals(values, ["g"], "v").agg(F.min("_start"), F.max("_end"), F.countDistinct("_start")).first()
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    assert tuple(got) == (0, 200_000, 200_000)


def test_json_field_of_two_documents_is_malformed(spark):
    docs = spark.createDataFrame([('{"n": 1},{"x": 2}',), ('{"n": 1}, null',), ('{"n": 1} ',)], "doc string")
    assert [r[0] for r in docs.select(json_field("doc", "n")).collect()] == [None, None, "1"]
