"""Exact copies by most-significant-digit radix partitioning of the texts' bytes.

A text is read as its length followed by its bytes. Each pass splits every group
by the next run of bytes; groups of one leave, groups whose texts have ended are
copies of each other. Equality rests on the bytes themselves, not on a digest.
The runs widen from pass to pass, so texts of any length take few passes, and
only texts that still share all their bytes so far are carried on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantspark.llm.tables import free_name, numbered, small, stored

FIRST_RUN = 16
WIDEN = 64
#: Most bytes of group keys that are broadcast; larger key tables are joined by a shuffle.
BROADCAST_BYTES = 32 << 20


def _shared_texts(documents: DataFrame) -> DataFrame:
    """_row, keep (the doc_id and _row that stay) and group_size for each row whose text other rows have too."""
    data = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    rows = documents.select("_row", "doc_id", F.octet_length(data).alias("length"), F.lit(0).cast("long").alias("part"),
                           data.alias("rest"))
    width, read, members = FIRST_RUN, 0, None
    while True:
        run = rows.withColumn("run", F.substring("rest", 1, width))
        keys = ["part", "length", "run"]
        groups = (run.groupBy(*keys).agg(F.count(F.lit(1)).alias("group_size"), F.max(F.struct("doc_id", "_row")).alias("keep"))
                  .where("group_size > 1").withColumn("next", F.monotonically_increasing_id()))
        groups = small(stored(groups, "radix-groups"), BROADCAST_BYTES // (64 + width))
        read += width
        rest = F.when(F.col("length") > read, F.expr(f"substring(rest, {width + 1})"))
        split = stored(run.join(groups, keys).select(
            "_row", "doc_id", "length", F.col("next").alias("part"), rest.alias("rest"), "keep", "group_size"),
            "radix-pass")
        ended = split.where("rest is null").select("_row", "keep", "group_size")
        members = ended if members is None else members.unionByName(ended)
        rows = split.where("rest is not null").select("_row", "doc_id", "length", "part", "rest")
        if rows.isEmpty():
            return members
        width *= WIDEN


def _marked(rows: DataFrame, shared: DataFrame) -> DataFrame:
    """``rows`` with keep_id, group_size and kept in place of _row."""
    alone = F.col("keep").isNull()
    return (rows.join(shared, "_row", "left")
            .withColumn("keep_id", F.when(alone, F.col("doc_id")).otherwise(F.col("keep.doc_id")))
            .withColumn("group_size", F.coalesce("group_size", F.lit(1)))
            .withColumn("kept", alone | (F.col("keep._row") == F.col("_row"))).drop("_row", "keep"))


def copy_groups(documents: DataFrame) -> DataFrame:
    """One row per row of ``documents``: doc_id, keep_id, group_size, kept.

    Of the rows with equal texts one stays, that with the largest doc_id; of several
    with that doc_id, any one. A null text equals an empty one; a null doc_id counts
    as the smallest. Other columns are not read. An empty table gives an empty result.
    """
    number = free_name(documents, "_row")
    rows = numbered(documents, number).select("doc_id", "text", F.col(number).alias("_row"))
    return _marked(rows.select("_row", "doc_id"), _shared_texts(rows)).select("doc_id", "keep_id", "group_size", "kept")


def drop_copies(documents: DataFrame) -> DataFrame:
    """One row of ``documents`` for each text, that with the largest doc_id; all columns stay."""
    number = free_name(documents, "_row")
    rows = numbered(documents, number)
    shared = _shared_texts(rows.select("doc_id", "text", F.col(number).alias("_row")))
    dropped = stored(shared.where("keep._row <> _row").select(F.col("_row").alias(number)), "radix-dropped")
    return rows.join(small(dropped, BROADCAST_BYTES // 16), number, "left_anti").drop(number)


def exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """Which documents are exact copies, which one stays, and each text's SHA-256."""
    rows = numbered(spark.read.parquet(f"{root}/documents.parquet"), "_row")
    digests = rows.select("_row", "doc_id", F.sha2(F.coalesce("text", F.lit("")), 256).alias("text_sha256"))
    return _marked(digests, _shared_texts(rows)).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
