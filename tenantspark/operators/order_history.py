"""How tenants' orders developed over time, from the audit log's images.

A change concerns the order that its new image names, or its old one if there is no
new image; entries without a readable order id are left out. An order's changes
follow one another by created_at, then log_id, however late they arrived.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tenantspark.functions.common import SUM_MONEY
from tenantspark.operators.quantiles import percentiles

ORDER = ["tenant_id", "order_id"]


def order_changes(audit: DataFrame) -> DataFrame:
    """What each logged change left of its order: ``status`` and ``amount``, null where it is ``gone``."""
    field = lambda image, name: F.get_json_object(image, f"$.{name}")
    gone = (F.col("operation") == "DELETE") | F.col("new_value").isNull()
    return audit.where("table_name = 'orders'").select(
        "tenant_id", field(F.coalesce("new_value", "old_value"), "order_id").alias("order_id"), "created_at", "log_id",
        gone.alias("gone"), F.when(~gone, field("new_value", "status")).alias("status"),
        F.when(~gone, F.coalesce(field("new_value", "total_amount").try_cast("decimal(12,2)"), F.lit(0))).cast("decimal(12,2)").alias("amount"),
    ).where("order_id IS NOT NULL")


def day_ends(changes: DataFrame) -> DataFrame:
    """Each order as its last change of every (UTC) day left it."""
    last = changes.groupBy(*ORDER, F.to_date("created_at").alias("day")).agg(
        F.max_by(F.struct("created_at", "log_id", "status", "amount"), F.struct("created_at", "log_id")).alias("last"))
    return last.select(*ORDER, "day", "last.*")


def daily_moves(ends: DataFrame, sign: int = 1) -> DataFrame:
    """By tenant, status and day, how many orders came (or left, if negative) and the revenue they brought."""
    before = Window.partitionBy(*ORDER).orderBy("day")
    pairs = ends.withColumns({"old_status": F.lag("status").over(before), "old_amount": F.lag("amount").over(before)})
    move = lambda status, amount, by: F.struct(F.col(status).alias("status"), F.lit(by).alias("orders"),
                                               (F.col(amount) * by).cast(SUM_MONEY).alias("revenue"))
    steps = pairs.select("tenant_id", "day", F.explode(F.array(
        move("status", "amount", sign), move("old_status", "old_amount", -sign))).alias("move"))
    return steps.where("move.status IS NOT NULL").groupBy("tenant_id", "move.status", "day").agg(
        F.sum("move.orders").alias("orders"), F.sum("move.revenue").cast(SUM_MONEY).alias("revenue"))


def running_totals(moves: DataFrame) -> DataFrame:
    """Orders and revenue by tenant and status at the end of every day on which one of them changed."""
    days = moves.groupBy("tenant_id", "status", "day").agg(F.sum("orders").alias("orders"), F.sum("revenue").alias("revenue"))
    so_far = Window.partitionBy("tenant_id", "status").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return days.where("orders <> 0 OR revenue <> 0").select(
        "tenant_id", "status", "day", F.sum("orders").over(so_far).alias("orders"), F.sum("revenue").over(so_far).cast(SUM_MONEY).alias("revenue"))


def status_durations(audit: DataFrame) -> DataFrame:
    """Per tenant and status, how many stays of orders ended or are still open, and the ended ones' median seconds.

    A stay begins with a change to a status that the order didn't have just before and ends with
    its next change to another one or its removal. Changes that leave no status are ignored.
    """
    changes = order_changes(audit).where("gone OR status IS NOT NULL").dropDuplicates(["log_id"])
    order = Window.partitionBy(*ORDER).orderBy("created_at", "log_id")
    turns = changes.withColumn("before", F.lag("status").over(order)).where("NOT status <=> before")
    stays = turns.withColumn("until", F.lead("created_at").over(order)).where("status IS NOT NULL").select(
        "tenant_id", "status", (F.unix_micros("until") - F.unix_micros("created_at")).alias("micros")).checkpoint(eager=True)
    counts = stays.groupBy("tenant_id", "status").agg(F.count("micros").alias("ended"), F.count_if(F.col("micros").isNull()).alias("open"))
    median = percentiles(stays, ["tenant_id", "status"], "micros", {"median": 0.5})
    return counts.join(median, ["tenant_id", "status"], "left").select("tenant_id", "status", "ended", "open", (F.col("median") / 1e6).alias("median_seconds"))
