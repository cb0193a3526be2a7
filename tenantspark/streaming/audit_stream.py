"""Streaming jobs over the audit feed: capture into a clean monthly table, and
running hourly activity counts.

The feed is a folder where batches of audit rows land as Parquet files, in
log id order and delivered at least once. Both jobs keep their progress in a
checkpoint folder, so a stopped job resumes where it left off.

Capture is exactly-once by construction: each micro-batch drops repeated log
ids inside itself and, with an anti-join, every log id already stored. The
stored side is read only for the batch's months (partition pruning) and log id
range (Parquet statistics, since ids rise with arrival). A micro-batch that is
run again after a failure therefore adds nothing twice.

Activity counts use a one-hour watermark on ``created_at``: events more than an
hour behind the newest event seen may be dropped, which bounds the state to the
open hours. Each micro-batch writes the updated counts under its batch id
(rewritten if the batch runs again); the current count of an hour is the one
from the latest batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantspark.sources.tables import SCHEMAS

AUDIT_COLUMNS = [f.name for f in SCHEMAS["audit_log"].fields if f.name != "ip_address"]


def read_feed(spark: SparkSession, feed: str, files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(SCHEMAS["audit_log"])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(feed)


def with_month(df: DataFrame) -> DataFrame:
    return df.withColumn("month", F.trunc(F.col("created_at"), "month"))


def _append_new(batch: DataFrame, batch_id: int, target: str) -> None:
    spark = batch.sparkSession
    fresh = with_month(batch.select(*AUDIT_COLUMNS).dropDuplicates(["log_id"]))
    months = [r[0] for r in fresh.select("month").distinct().collect()]
    if not months:
        return
    low, high = fresh.agg(F.min("log_id"), F.max("log_id")).first()
    try:
        # Only stored ids that this batch also holds matter: prune to the batch's months
        # and log id range (ids rise with arrival, so Parquet statistics skip nearly every
        # row group), then keep the ids the batch names.
        seen = (spark.read.parquet(target)
                     .where(F.col("month").isin(months) & F.col("log_id").between(low, high))
                     .select("log_id").join(fresh.select("log_id"), "log_id", "left_semi"))
        fresh = fresh.join(seen, "log_id", "left_anti")
    except Exception as e:  # the first batch finds no table yet
        if "PATH_NOT_FOUND" not in str(e) and "Path does not exist" not in str(e):
            raise
    fresh.write.mode("append").partitionBy("month").parquet(target)


def capture_audit(spark: SparkSession, feed: str, target: str, checkpoint: str,
                  files_per_batch: int | None = None) -> None:
    """Run the capture over everything in the feed now, then stop (resumable)."""
    query = (read_feed(spark, feed, files_per_batch).writeStream
             .foreachBatch(lambda df, bid: _append_new(df, bid, target))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def read_captured(spark: SparkSession, target: str) -> DataFrame:
    schema = SCHEMAS["audit_log"]
    cols = [f for f in schema.fields if f.name != "ip_address"]
    from pyspark.sql import types as T
    full = T.StructType(cols + [T.StructField("month", T.DateType(), True)])
    return spark.read.schema(full).parquet(target)


def hourly_counts(events: DataFrame, lateness: str = "1 hour") -> DataFrame:
    """Running event counts per tenant, operation and UTC clock hour of a stream of audit rows."""
    once = (events.withWatermark("created_at", lateness)
                  .dropDuplicatesWithinWatermark(["log_id"]))
    counts = once.groupBy("tenant_id", "operation", F.window("created_at", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("n"))
    return counts.select("tenant_id", "operation", F.col("w.start").alias("hour_start"), "n")


def _write_counts(batch: DataFrame, batch_id: int, target: str) -> None:
    batch.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").parquet(f"{target}/batch_id={batch_id}")


def audit_activity(spark: SparkSession, feed: str, target: str, checkpoint: str,
                   files_per_batch: int | None = 1, lateness: str = "1 hour",
                   state_partitions: int | None = None) -> None:
    """Run the hourly counts over everything in the feed now, then stop (resumable).

    The state of the watermarked operators is split into ``state_partitions``
    parts (default: the cluster's parallelism). The stream runs in its own
    session sharing the cluster, so the caller's settings stay untouched; the
    number is fixed in the checkpoint when the query first starts.
    """
    stream_session = spark.newSession()
    stream_session.conf.set("spark.sql.session.timeZone", "UTC")
    stream_session.conf.set("spark.sql.shuffle.partitions",
                            str(state_partitions or spark.sparkContext.defaultParallelism))
    counts = hourly_counts(read_feed(stream_session, feed, files_per_batch), lateness)
    query = (counts.writeStream.outputMode("update")
             .foreachBatch(lambda df, bid: _write_counts(df.drop("batch_id"), bid, target))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def read_activity(spark: SparkSession, target: str) -> DataFrame:
    """Current counts: per tenant, operation and hour, the count of the latest batch."""
    rows = spark.read.schema(
        "tenant_id string, operation string, hour_start timestamp, n long, batch_id long").parquet(target)
    latest = rows.groupBy("tenant_id", "operation", "hour_start").agg(F.max_by("n", "batch_id").alias("n"))
    return latest.select("tenant_id", "operation", "hour_start", "n")
