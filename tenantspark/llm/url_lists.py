"""URL filters by dated lists: each capture is judged by the entries active when it was fetched.

A list's dated additions and removals become validity intervals. A capture looks
up its host and every domain above it; the join is on the name and the month, so
an entry with a long history meets a capture only with the intervals of its month.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tenantspark.llm.tables import small, stored

BROADCAST_INTERVALS = 1_000_000


def host_of(url: Column) -> Column:
    """Lower-cased host without user, port and final dot; null without one."""
    authority = F.regexp_extract(url, r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//([^/?#\\]*)", 1)
    host = F.regexp_replace(F.regexp_replace(F.lower(authority), r"^.*@", ""), r"\.?(:\d*)?$", "")
    return F.when(host != "", host)


def domains_of(host: Column) -> Column:
    """The host and every domain above it but the last label alone, the host first."""
    labels = F.split(host, r"\.")
    return F.when(F.size(labels) < 2, F.array(host)).otherwise(F.transform(
        F.sequence(F.lit(1), F.size(labels) - 1),
        lambda i: F.array_join(F.slice(labels, i, F.size(labels)), ".")))


def validity_intervals(entries: DataFrame) -> DataFrame:
    """list_name, domain, valid_from and valid_to (null: still active) from dated changes.

    ``entries`` has list_name, domain, action (``add`` or ``remove``) and changed_at.
    A repeated addition changes nothing; of changes at one time a removal wins.
    Rows with a null domain, action or time are not used.
    """
    changes = (entries.where("domain is not null and action is not null and changed_at is not null")
               .groupBy("list_name", F.lower("domain").alias("domain"), "changed_at").agg(F.max("action").alias("action")))
    history = Window.partitionBy("list_name", "domain").orderBy("changed_at")
    turns = changes.withColumn("before", F.lag("action").over(history)).where(
        F.col("action") != F.coalesce("before", F.lit("remove")))
    return turns.withColumn("valid_to", F.lead("changed_at").over(history)).where(F.col("action") == "add").select(
        "list_name", "domain", F.col("changed_at").alias("valid_from"), "valid_to")


def judge_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """page_id, url, fetched_at, blocked, domain (the longest listed one) and its lists per capture.

    An entry holds from its addition on and up to, not at, its removal. Captures
    without a host or time are not blocked; rows that repeat a page_id are judged
    each. Other columns are not read.
    """
    rows = stored(captures.select("page_id", "url", "fetched_at", F.monotonically_increasing_id().alias("row")), "captures")
    month = F.trunc("fetched_at", "month")
    names = rows.select("row", "fetched_at", month.alias("month"), F.explode(domains_of(host_of(F.col("url")))).alias("name"))
    last = rows.agg(F.max("fetched_at")).first()[0]
    spans = validity_intervals(entries).where(F.col("valid_from") <= F.lit(last)).withColumn("active_in", F.explode(
        F.sequence(F.trunc("valid_from", "month"), F.trunc(F.least("valid_to", F.lit(last)), "month"),
                   F.expr("interval 1 month"))))
    active = small(stored(spans, "list-months"), BROADCAST_INTERVALS)
    hits = names.join(active, (F.col("name") == F.col("domain")) & (F.col("month") == F.col("active_in"))
                      & (F.col("fetched_at") >= F.col("valid_from"))
                      & (F.col("valid_to").isNull() | (F.col("fetched_at") < F.col("valid_to"))))
    by_row = hits.groupBy("row", "domain").agg(F.array_sort(F.collect_set("list_name")).alias("lists"))
    best = by_row.groupBy("row").agg(F.max_by(F.struct("domain", "lists"), F.length("domain")).alias("best"))
    return rows.join(best, "row", "left").select(
        "page_id", "url", "fetched_at", F.col("best").isNotNull().alias("blocked"),
        F.col("best.domain").alias("domain"), F.col("best.lists").alias("lists"))
