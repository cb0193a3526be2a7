"""Jobs on the history of tenants' orders: stored daily totals and time spent in each status."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantspark.operators import order_history as ops
from tenantspark.session import add_part, checkpoint_root, fresh_dir, prepare, read_parts
from tenantspark.sources.tables import read_table

# A part holds the day ends of changed orders (with order_id) and the moves of the totals (without).
PART = ("tenant_id string, order_id string, day date, created_at timestamp, log_id bigint, status string, "
        "amount decimal(12,2), orders bigint, revenue decimal(22,2)")


def update_kpi_history(spark: SparkSession, store: str, entries: DataFrame) -> None:
    """Add audit entries, late and repeated ones included, to the history stored in ``store``.

    Only the orders that the entries concern are looked at: the totals move by the difference between
    these orders' day ends before and after. Each update is one new part, so one that was stopped left
    nothing and can run again, and one that runs twice moves nothing the second time. Updates of
    one store run one after another.
    """
    checkpoint_root(prepare(spark))
    new = ops.day_ends(ops.order_changes(entries)).checkpoint(eager=True)
    stored = read_parts(spark, store, PART).where("order_id IS NOT NULL").select(new.columns)
    old = ops.day_ends(stored.join(new.select(*ops.ORDER).distinct(), ops.ORDER, "left_semi")).checkpoint(eager=True)
    moves = ops.daily_moves(ops.day_ends(old.unionByName(new))).unionByName(ops.daily_moves(old, -1))
    moves = moves.groupBy("tenant_id", "status", "day").agg(F.sum("orders").alias("orders"), F.sum("revenue").cast("decimal(22,2)").alias("revenue"))
    add_part(new.unionByName(moves.where("orders <> 0 OR revenue <> 0"), allowMissingColumns=True), store)


def read_kpi_history(spark: SparkSession, store: str) -> DataFrame:
    """The stored history: orders and revenue by tenant and status after each day that changed them."""
    return ops.running_totals(read_parts(prepare(spark), store, PART).where("order_id IS NULL"))


def tenant_kpi_history(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Each tenant's order count and value per status from day to day, brought up to date from the
    audit entries that arrived since the last run on ``store`` (all of them for a new one)."""
    store = store or fresh_dir(spark, "kpi-history")
    audit = read_table(prepare(spark), root, "audit_log")
    last = read_parts(spark, store, PART).agg(F.max("log_id")).first()[0]
    update_kpi_history(spark, store, audit if last is None else audit.where(F.col("log_id") > last))
    return read_kpi_history(spark, store)


TENANT_KPI_HISTORY_SQL = """
WITH c AS (
  SELECT DISTINCT log_id, tenant_id, created_at, CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS day,
    json_extract_string(coalesce(new_value, old_value), '$.order_id') AS order_id,
    CASE WHEN operation <> 'DELETE' THEN json_extract_string(new_value, '$.status') END AS status,
    coalesce(TRY_CAST(json_extract_string(new_value, '$.total_amount') AS DECIMAL(12,2)), 0) AS amount
  FROM audit_log WHERE table_name = 'orders'),
e AS (SELECT * FROM c WHERE order_id IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY tenant_id, order_id, day ORDER BY created_at DESC, log_id DESC) = 1),
p AS (SELECT *, lag(status) OVER w AS s0, lag(amount) OVER w AS a0 FROM e WINDOW w AS (PARTITION BY tenant_id, order_id ORDER BY day)),
m AS (SELECT tenant_id, status, day, 1 AS n, amount FROM p WHERE status IS NOT NULL
      UNION ALL SELECT tenant_id, s0, day, -1, -a0 FROM p WHERE s0 IS NOT NULL),
d AS (SELECT tenant_id, status, day, sum(n) AS n, sum(amount) AS amount FROM m GROUP BY ALL HAVING sum(n) <> 0 OR sum(amount) <> 0)
SELECT tenant_id, status, day, CAST(sum(n) OVER w AS BIGINT) AS orders, CAST(sum(amount) OVER w AS DECIMAL(22,2)) AS revenue
FROM d WINDOW w AS (PARTITION BY tenant_id, status ORDER BY day)
"""


def order_status_durations(spark: SparkSession, root: str) -> DataFrame:
    """How long each tenant's orders stay in each status, and how many are still in it."""
    checkpoint_root(prepare(spark))
    return ops.status_durations(read_table(spark, root, "audit_log"))


ORDER_STATUS_DURATIONS_SQL = """
WITH c AS (
  SELECT DISTINCT log_id, tenant_id, created_at, operation = 'DELETE' OR new_value IS NULL AS gone,
    json_extract_string(coalesce(new_value, old_value), '$.order_id') AS order_id,
    CASE WHEN operation <> 'DELETE' THEN json_extract_string(new_value, '$.status') END AS status
  FROM audit_log WHERE table_name = 'orders'),
t AS (SELECT *, lag(status) OVER w AS before FROM c WHERE order_id IS NOT NULL AND (gone OR status IS NOT NULL)
      WINDOW w AS (PARTITION BY tenant_id, order_id ORDER BY created_at, log_id)),
s AS (SELECT *, lead(created_at) OVER (PARTITION BY tenant_id, order_id ORDER BY created_at, log_id) AS until
      FROM t WHERE status IS DISTINCT FROM before)
SELECT tenant_id, status, count(until) AS ended, count(*) - count(until) AS open,
  quantile_cont(epoch_us(until) - epoch_us(created_at), 0.5) / 1e6 AS median_seconds
FROM s WHERE status IS NOT NULL GROUP BY tenant_id, status
"""
