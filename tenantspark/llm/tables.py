"""Stored intermediate tables, size-checked broadcasts and gapless numbering."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tenantspark.session import fresh_dir

#: Rows that one numbering bucket holds on average.
BUCKET_ROWS = 100_000
#: Most rows and bytes of a text column that a Python task gets at a time; one longer text still comes whole.
TEXT_ROWS = 500
TEXT_BYTES = 8 << 20
#: Most row numbers that are broadcast.
BROADCAST_ROWS = 1_000_000
#: Most rows of one file, which set apart the numbers of different files' rows.
FILE_ROWS = 1 << 40


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it back.

    Later steps then start from files that every executor reaches, so a lost
    executor costs no recomputation and generated values stay as they are.
    """
    path = fresh_dir(df.sparkSession, name) + "/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def texts_of(documents: DataFrame, *columns: str | Column) -> DataFrame:
    """The given columns, handed to Python tasks in small batches, as texts may be long."""
    conf = documents.sparkSession.conf
    conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(TEXT_ROWS))
    conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(TEXT_BYTES))
    return documents.select(*columns)


def small(df: DataFrame, most_rows: int) -> DataFrame:
    """``df`` marked for broadcast if it has at most ``most_rows`` rows; beyond that it is shuffled."""
    return F.broadcast(df) if df.count() <= most_rows else df


def free_name(documents: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``documents`` has it."""
    while name.lower() in map(str.lower, documents.columns):
        name += "_"
    return name


def numbered(documents: DataFrame, number: str) -> DataFrame:
    """``documents`` with a number of its own for each row, the same whenever it is read.

    Rows of a table in Parquet files are numbered by file and place, so their texts are
    not stored again. Where that is not possible, or rows of a file were multiplied since,
    the numbered rows are stored.
    """
    file, place = free_name(documents, "_file"), free_name(documents, "_place")
    try:
        placed = documents.select("*", F.col("_metadata.file_path").alias(file), F.col("_metadata.row_index").alias(place))
        paths = sorted(row[0] for row in placed.select(file).distinct().collect())
    except AnalysisException:  # not read from Parquet files
        paths = []
    if paths:
        files = documents.sparkSession.createDataFrame([(path, i * FILE_ROWS) for i, path in enumerate(paths)],
                                                       f"{file} string, {number} long")
        rows = placed.join(F.broadcast(files), file).select(
            *(placed[f"`{c}`"] for c in documents.columns), (F.col(number) + F.col(place)).alias(number))
        if rows.groupBy(number).count().where("count > 1").isEmpty():
            return rows
    return stored(documents.withColumn(number, F.monotonically_increasing_id()), "numbered-rows")


def drop_rows(documents: DataFrame, unwanted: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``documents`` without the rows that ``unwanted`` picks; all columns stay.

    ``unwanted`` gets each row's text with a number of its own in place of doc_id, and
    returns the ``doc_id`` of the rows to drop. So rows that share a doc_id, or have
    none, are decided one by one.
    """
    number = free_name(documents, "_row")
    rows = numbered(documents, number)
    dropped = unwanted(rows.select(F.col(number).alias("doc_id"), "text")).select(F.col("doc_id").alias(number)).distinct()
    return rows.join(small(stored(dropped, "dropped-rows"), BROADCAST_ROWS), number, "left_anti").drop(number)


def number_within(df: DataFrame, key: str, order: list[str], name: str) -> DataFrame:
    """Adds ``name``: 0, 1, 2, ... within each ``key``, without one task per key.

    Rows fall into hash buckets of ``order`` (a unique column set); each bucket is
    numbered alone and starts after the rows of the key's earlier buckets. ``df``
    should be a stored table, as it is read twice.
    """
    buckets = 1 + df.count() // BUCKET_ROWS * 4
    dealt = df.withColumn("_bucket", F.pmod(F.xxhash64(*order), F.lit(buckets)))
    sizes = dealt.groupBy(key, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(F.col(key).alias("_key"), F.col("_bucket").alias("_of"),
                          F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    own = Window.partitionBy(key, "_bucket").orderBy(*order)
    ranked = dealt.withColumn("_rank", F.row_number().over(own))
    return (ranked.join(starts, F.col(key).eqNullSafe(F.col("_key")) & (F.col("_bucket") == F.col("_of")))
            .withColumn(name, F.col("_start") + F.col("_rank") - 1)
            .drop("_bucket", "_rank", "_key", "_of", "_start"))
